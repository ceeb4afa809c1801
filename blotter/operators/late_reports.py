"""Estimating the final counts of recent months from how earlier months filled up with late reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SETTLED_AGE = 6


def complete_recent_months(known: DataFrame, settled_age: int = SETTLED_AGE) -> DataFrame:
    """Counts of recent months as known at each month end, and what they will probably grow to.

    ``known`` has ``as_of`` (a month end), ``Month`` and ``records``.  Between the age of j and j + 1 months, counts grow by
    a factor: the sum over all months seen at both ages by then.  A recent count is multiplied by the factors that it
    still has before it; only what was known at ``as_of`` takes part.

    Returns ``as_of``, ``Month``, ``known``, ``completed`` and ``settled``, the count at the age of ``settled_age`` if that is known.
    """
    number = F.year("as_of") * 12 + F.month("as_of")
    ends = known.select(number.alias("found"), "as_of").distinct()
    span = ends.agg(F.min("found").alias("low"), F.max("found").alias("high")).where("low is not null")
    calendar = span.select(F.explode(F.sequence("low", "high")).alias("end"), "high")
    # A missing month end repeats the one before.
    by_time = Window.orderBy("end")
    calendar = calendar.join(ends, F.col("end") == F.col("found"), "left").withColumn("source", F.last("found", True).over(by_time))

    months = known.select((F.year("Month") * 12 + F.month("Month")).alias("nth"), "Month", number.alias("source"), "records")
    filled = calendar.select("end", "source", "high").join(months, "source").withColumn("age", F.col("end") - F.col("nth"))
    counts = filled.where(F.col("age").between(0, settled_age)).select("end", "nth", "Month", "age", "records", "high")

    # A count takes part in the factor of its own age as divisor one month later, and of the age before at once.
    steps = counts.select(
        F.explode(F.array(
            F.struct(F.col("end").alias("at"), (F.col("age") - 1).alias("step"), F.col("records").alias("after"), F.lit(0).cast("long").alias("before")),
            F.struct((F.col("end") + 1).alias("at"), F.col("age").alias("step"), F.lit(0).cast("long").alias("after"), F.col("records").alias("before")),
        )).alias("s")
    ).select("s.*").where(F.col("step").between(0, settled_age - 1))
    sums = steps.groupBy("step", "at").agg(F.sum("after").alias("after"), F.sum("before").alias("before"))
    grid = calendar.select(F.col("end").alias("at"), F.explode(F.sequence(F.lit(0), F.lit(settled_age - 1))).alias("step"))
    running = Window.partitionBy("step").orderBy("at")
    factors = grid.join(sums, ["step", "at"], "left").select(
        "step", "at", (F.sum("after").over(running) / F.nullif(F.sum("before").over(running), F.lit(0))).alias("factor")
    )
    by_end = factors.groupBy("at").agg(F.transform(F.sort_array(F.collect_list(F.struct("step", "factor"))), lambda s: s["factor"]).alias("factors"))

    ahead = F.slice("factors", F.col("age") + 1, settled_age)
    recent = counts.where((F.col("age") < settled_age) & (F.col("records") > 0)).join(by_end, F.col("end") == F.col("at"))
    later = counts.where(F.col("age") == settled_age).select(F.col("nth").alias("m"), F.col("records").alias("settled_count"))
    settled = F.when(F.col("nth") + settled_age <= F.col("high"), F.coalesce("settled_count", F.lit(0)))
    return recent.join(later, F.col("nth") == F.col("m"), "left").select(
        F.last_day(F.make_date(F.floor((F.col("end") - 1) / 12).cast("int"), F.pmod(F.col("end") - 1, F.lit(12)) + 1, F.lit(1))).alias("as_of"),
        "Month",
        F.col("records").alias("known"),
        F.aggregate(ahead, F.col("records").cast("double"), lambda product, factor: product * factor).alias("completed"),
        settled.alias("settled"),
    )
