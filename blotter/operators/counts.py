"""Record counts: the dashboard summaries and their simple relatives.

Counts are of records, not distinct incidents: repeated rows and repeated IDs
each count; a null key is one group; text keys compare exactly.  Every count
is a hash aggregate with a map-side partial step, so a key holding a large
share of the rows is pre-reduced in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Number of rows per distinct key combination, as ``name`` (never null)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def stack_summaries(type_counts: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Both dashboard summaries in one table: (summary, key, count), days printed yyyy-MM-dd."""
    by_type = type_counts.select(F.lit("type").alias("summary"), F.col("Primary_Type").alias("key"), "count")
    by_day = daily_counts.select(
        F.lit("day").alias("summary"), F.date_format("New_Date", "yyyy-MM-dd").alias("key"), "count"
    )
    return by_type.unionByName(by_day)


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows of the table, for a quick look; the limit is pushed into the scan."""
    return df.limit(n)
