"""Exact percentiles of large groups from counts, without sorting a group's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import shared_root


def distribution(df: DataFrame, group: str, value: str, percentiles: dict[str, int], width: float) -> DataFrame:
    """``n``, ``low``, ``high``, ``mean`` and the named ``percentiles`` of the non-null values of each group.

    Percentile p is the value at position ceil(n * p / 100) in ascending order.  Equal values are counted first.  Running
    sums over ranges of ``width`` then name the range that holds a position, and only that range's values are ranked.
    Choose ``width`` so that both the ranges of a group and the distinct values of a range are few.
    """
    # Stored once, since the steps below read the counts three times.  Ranges are named and nulls dropped only then, so
    # that a value that is dear to work out is worked out once.
    shared_root(df.sparkSession)
    counts = df.groupBy(F.col(group).alias("g"), F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = counts.where("v is not null").select("g", F.floor(F.col("v") / width).alias("part"), "v", "n")
    whole = Window.partitionBy("g")
    ranges = counts.groupBy("g", "part").agg(F.sum("n").alias("n")).select(
        "g", "part", "n", (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("total")
    )
    positions = [F.struct(F.lit(k).alias("name"), F.floor((F.col("total") * p + 99) / 100).alias("at")) for k, p in percentiles.items()]
    asked = ranges.select(F.col("g").alias("ag"), F.col("part").alias("ap"), "before", "n", F.inline(F.array(*positions)))
    asked = asked.where((F.col("at") > F.col("before")) & (F.col("at") <= F.col("before") + F.col("n"))).drop("n")
    held = counts.join(asked, F.col("g").eqNullSafe(F.col("ag")) & (F.col("part") == F.col("ap")))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("g", "name").orderBy("v"))
    reached = held.select("g", "name", "v", (upto >= F.col("at")).alias("reached")).where("reached")
    found = reached.groupBy(F.col("g").alias("fg")).agg(*[F.min(F.when(F.col("name") == k, F.col("v"))).alias(k) for k in percentiles])
    plain = counts.groupBy("g").agg(
        F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"), (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean")
    )
    return plain.join(found, F.col("g").eqNullSafe(F.col("fg"))).select(F.col("g").alias(group), "n", "low", "high", "mean", *percentiles)
