"""Distinct values of any period from one stored sketch for each day.

A theta sketch keeps the least hashes of a day's values.  Sketches of days
unite into that of a period, and one can be subtracted from another, so a new
period needs no record to be read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**15 hashes: a standard error of about half a percent.
LOG_SIZE = 15


def sketch_days(df: DataFrame, day: str, value: Column) -> DataFrame:
    """One row for each ``day`` with the sketch of its non-null values.  New days can be appended to stored ones."""
    used = df.select(F.col(day).alias("day"), value.alias("value")).where("day is not null and value is not null")
    return used.groupBy("day").agg(F.theta_sketch_agg("value", F.lit(LOG_SIZE)).alias("sketch"))


def distinct_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (columns ``first`` and ``last``, days included) with estimates of ``distinct`` values and of ``new`` ones.

    A value is new in a period if no earlier day has it.  Days are united into months first, so that a period meets
    its months and only the days at its edges.  Both tables are as short as the calendar, whatever the number of records.
    """
    month = F.trunc("day", "month")
    months = sketches.groupBy(month.alias("day")).agg(F.theta_union_agg("sketch", F.lit(LOG_SIZE)).alias("sketch"), F.lit(True).alias("whole"))
    parts = months.withColumn("end", F.last_day("day")).unionByName(
        sketches.select("day", "sketch", F.lit(False).alias("whole"), F.col("day").alias("end"))
    )
    keys = periods.select("first", "last").distinct()
    # A month counts as a whole unless a period begins or ends inside it.
    split = (F.trunc("first", "month") == F.trunc("day", "month")) & (F.dayofmonth("first") > 1)
    split = split | ((F.trunc("last", "month") == F.trunc("day", "month")) & (F.col("last") < F.last_day("last")))
    met = parts.join(keys, (F.col("day") <= F.col("last")) & (F.col("whole") != split))
    inside = F.col("day") >= F.col("first")
    united = met.groupBy("first", "last").agg(
        F.theta_union_agg(F.when(inside, F.col("sketch")), F.lit(LOG_SIZE)).alias("now"),
        F.theta_union_agg(F.when(~inside, F.col("sketch")), F.lit(LOG_SIZE)).alias("before"),
    )
    return united.select(
        "first",
        "last",
        F.theta_sketch_estimate("now").cast("double").alias("distinct"),
        F.theta_sketch_estimate(F.theta_difference("now", "before")).cast("double").alias("new"),
    )
