"""Rankings, shares, pivots and multi-level subtotals over record counts.

Every ranking is computed on aggregated counts (one row per group), never on
records; per-group windows therefore hold at most the number of groups of
one partition key.  Global top-k uses ``orderBy().limit()``, which Spark runs
as a per-task top-k followed by a merge of the partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import flag


def top_blocks(df: DataFrame, block, n: int = 25) -> DataFrame:
    """The ``n`` blocks with the most records, ordered by records then block, with their position."""
    per = df.where(block.isNotNull()).groupBy(block.alias("block")).agg(F.count(F.lit(1)).alias("records"))
    top = per.orderBy(F.col("records").desc(), F.col("block").asc()).limit(n)
    w = Window.orderBy(F.col("records").desc(), F.col("block").asc())
    return top.withColumn("position", F.row_number().over(w))


def top_per_group(counts: DataFrame, group: str, item: str, n: int) -> DataFrame:
    """The ``n`` most frequent items per group (count descending, item ascending) with their position."""
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col(item).asc())
    return counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def type_rank_by_year(df: DataFrame, n: int = 10) -> DataFrame:
    """Offense types ranked by records within each year; ties share a rank; ranks up to ``n`` kept."""
    per = (
        df.where(F.col("Year").isNotNull() & F.col("Primary_Type").isNotNull())
        .groupBy("Year", "Primary_Type")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("Year").orderBy(F.col("count").desc())
    return per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)


def share_of_year(df: DataFrame) -> DataFrame:
    """Records per year and type with the year's total and the type's share of it."""
    per = df.groupBy("Year", "Primary_Type").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("Year"))
    return per.select("Year", "Primary_Type", "count", total.alias("year_total"), F.try_divide(F.col("count"), total).alias("share"))


def type_year_pivot(df: DataFrame, first_year: int = 2001, last_year: int = 2022) -> DataFrame:
    """One row per type with a record-count column per year (``y2001`` ...) and their total.

    A single conditional aggregation: each year column counts rows of that
    year, so types whose rows all fall outside the span still get a row of zeros.
    """
    years = list(range(first_year, last_year + 1))
    cols = [F.count(F.when(F.col("Year") == y, 1)).alias(f"y{y}") for y in years]
    out = df.groupBy("Primary_Type").agg(*cols)
    total = sum((F.col(f"y{y}") for y in years), F.lit(0)).cast("bigint")
    return out.withColumn("total", total)


def flag_rates(df: DataFrame, flag_col: str, keys: list[str], hits: str, rate: str) -> DataFrame:
    """Records, rows with the flag true and the share true among rows where it is known."""
    f = flag(flag_col)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(f, 1)).alias(hits),
        F.try_divide(F.count(F.when(f, 1)), F.count(f)).cast("double").alias(rate),
    )


def domestic_share_by_type(df: DataFrame) -> DataFrame:
    """Domestic share per offense type with its rank among types (ties share, next rank skips)."""
    per = flag_rates(df, "Domestic", ["Primary_Type"], "domestic", "domestic_share")
    ranked = per.where(F.col("domestic_share").isNotNull()).withColumn(
        "share_rank", F.rank().over(Window.orderBy(F.col("domestic_share").desc()))
    )
    unranked = per.where(F.col("domestic_share").isNull()).withColumn("share_rank", F.lit(None).cast("int"))
    return ranked.unionByName(unranked)


def district_beat_rollup(df: DataFrame, district, beat) -> DataFrame:
    """Record counts per (district, beat), per district and for the city, labelled by level."""
    g = df.select(district.alias("district"), beat.alias("beat")).rollup("district", "beat").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "beat").when(F.col("_gid") == 1, "district").otherwise("all")
    return g.select(level.alias("level"), "district", "beat", "count")


def arrest_domestic_cube(df: DataFrame) -> DataFrame:
    """Counts for every grouping of (arrest, domestic, Year), with a mask of the rolled-up columns."""
    g = df.select(flag("Arrest").alias("arrest"), flag("Domestic").alias("domestic"), "Year").cube(
        "arrest", "domestic", "Year"
    ).agg(F.grouping_id().cast("int").alias("grouping_mask"), F.count(F.lit(1)).alias("count"))
    return g.select("arrest", "domestic", "Year", "grouping_mask", "count")
