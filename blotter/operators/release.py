"""Counts for publication that never stand for only a few records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CITY = "CITY"


def release_counts(df: DataFrame, least: int = 10) -> DataFrame:
    """Records by type in the finest detail at which each figure stands for at least ``least`` records.

    ``df`` has ``canonical_type``, ``block``, ``district`` and ``month``.  Level 1 counts by block and month, 2 by district
    and month, 3 by district and year, 4 by year.  A record counts at the first level where its group of records not yet
    counted is large enough; those without block or district skip the levels that need it.  Rows without type or month
    are left out.  Rows are counted once; all levels work on these counts.
    """
    year = F.trunc("month", "year")
    cells = df.where("canonical_type is not null and month is not null").groupBy("canonical_type", "block", "district", "month").agg(
        F.count(F.lit(1)).alias("records")
    )
    cells = cells.withColumn("level", F.lit(None).cast("int"))
    levels = [(F.col("block"), F.col("month")), (F.col("district"), F.col("month")), (F.col("district"), year), (F.lit(CITY), year)]
    for number, (place, period) in enumerate(levels, 1):
        group = Window.partitionBy("canonical_type", place, period)
        left = F.sum(F.when(F.col("level").isNull(), F.col("records"))).over(group)
        reached = F.col("level").isNull() & place.isNotNull() & (left >= least)
        cells = cells.withColumn("level", F.when(reached, number).otherwise(F.col("level")))
    place, period = (F.element_at(F.array(*column), F.col("level")) for column in zip(*levels))
    counted = cells.where("level is not null")
    return counted.groupBy("level", "canonical_type", place.alias("place"), period.alias("period_start")).agg(F.sum("records").alias("records"))
