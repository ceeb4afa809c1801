"""A table stored so that a section of the map and a period are found by reading a small part of it.

Rows are ordered along a space-filling curve over latitude, longitude and day
and written in small row groups.  Each group then covers a small box and a
short period, and the reader skips all groups whose value ranges miss the ones
asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CURVE_BITS = 10
ROW_GROUP_BYTES = 1 << 20


def curve_place(*steps: Column, bits: int = CURVE_BITS) -> Column:
    """Place on a Z-shaped curve: the bits of all steps in turn, highest first."""
    found = F.lit(0).cast("long")
    for bit in range(bits):
        for i, step in enumerate(steps):
            found = found.bitwiseOR(F.shiftleft(F.shiftright(step.cast("long"), bit).bitwiseAND(F.lit(1).cast("long")), bit * len(steps) + i))
    return found


def write_along_curve(df: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Stores dated rows at ``path``, a new folder.

    Each measure is cut into 1024 steps between its 1st and 99th percentile, so that a few places far outside do
    not widen the steps; rows beyond, or with a null, lie at the ends.
    """
    measures = {"Latitude": F.col("Latitude"), "Longitude": F.col("Longitude"), "New_Date": F.unix_date("New_Date").cast("double")}
    bounds = df.agg(*[F.percentile_approx(c, F.array(F.lit(0.01), F.lit(0.99))).alias(name) for name, c in measures.items()]).first()
    last = (1 << CURVE_BITS) - 1

    def step(name: str) -> Column:
        low, high = bounds[name] or (0.0, 1.0)
        return F.coalesce(F.least(F.greatest(F.floor((measures[name] - low) / ((high - low) or 1.0) * last), F.lit(0)), F.lit(last)), F.lit(0))

    placed = df.withColumn("_curve", curve_place(*map(step, measures)))
    ordered = placed.repartitionByRange("_curve").sortWithinPartitions("_curve").drop("_curve")
    ordered.write.option("parquet.block.size", row_group_bytes).parquet(path)


def in_box_and_period(
    spark: SparkSession, path: str, latitude: tuple[float, float], longitude: tuple[float, float], days: tuple[dt.date, dt.date]
) -> DataFrame:
    """The stored rows within all three ranges, bounds included; rows with a null in one of them are left out."""
    ranges = F.col("Latitude").between(*latitude) & F.col("Longitude").between(*longitude) & F.col("New_Date").between(*days)
    return spark.read.parquet(path).where(ranges)
