"""Daily and monthly time series of record counts: gap filling, rolling sums, changes, anomalies.

Records are first reduced to one count per (group, period) with a partially
aggregated shuffle.  Calendars are then generated per group with
``sequence`` + ``explode`` from each group's first and last period, which is
bounded by the calendar, not by the number of records, and joined to the
counts.  Windows run over those small per-group series only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _calendar(counts: DataFrame, keys: list[str], period: str, step: str) -> DataFrame:
    """Every period from each group's first to last one (``step`` is a SQL interval)."""
    bounds = counts.groupBy(*keys).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    return bounds.select(*keys, F.explode(F.expr(f"sequence(_lo, _hi, interval {step})")).alias(period))


def filled_series(counts: DataFrame, keys: list[str], period: str, step: str, value: str = "count") -> DataFrame:
    """``counts`` with every missing period between each group's first and last filled with 0."""
    cal = _calendar(counts, keys, period, step)
    c = counts.select(
        *[F.col(k).alias(f"_c{i}") for i, k in enumerate(keys)], F.col(period).alias("_cp"), F.col(value).alias("_cv")
    )
    cond = [cal[k].eqNullSafe(c[f"_c{i}"]) for i, k in enumerate(keys)] + [cal[period] == c["_cp"]]
    joined = cal.join(c, cond, "left")
    return joined.select(*keys, period, F.coalesce(F.col("_cv"), F.lit(0)).cast("bigint").alias(value))


def daily_counts_gap_filled(dated: DataFrame) -> DataFrame:
    """Records per day from the first to the last day with records, 0 for days without."""
    per = (
        dated.where(F.col("New_Date").isNotNull())
        .groupBy(F.col("New_Date").alias("day"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return filled_series(per.withColumn("_all", F.lit(1)), ["_all"], "day", "1 day").drop("_all")


def rolling_7day(dated: DataFrame, district) -> DataFrame:
    """Per district, daily records with 7-day rolling total and average (gaps count as zero)."""
    per = (
        dated.where(F.col("New_Date").isNotNull())
        .groupBy(district.alias("district"), F.col("New_Date").alias("day"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    series = filled_series(per, ["district"], "day", "1 day")
    w = Window.partitionBy("district").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    total = F.sum("count").over(w)
    return series.select("district", "day", "count", total.alias("total_7d"), (total / F.lit(7.0)).alias("avg_7d"))


def month_over_month(dated: DataFrame, area) -> DataFrame:
    """Per area, monthly records from first to last month with the change from the previous month."""
    per = (
        dated.where(F.col("Month").isNotNull())
        .groupBy(area.alias("Community_Area"), "Month")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    series = filled_series(per, ["Community_Area"], "Month", "1 month")
    w = Window.partitionBy("Community_Area").orderBy("Month")
    prev = F.lag("count").over(w)
    return series.select("Community_Area", "Month", "count", prev.alias("prev_count"), (F.col("count") - prev).alias("change"))


def daily_anomalies(dated: DataFrame, threshold: float = 3.0, lookback: int = 28) -> DataFrame:
    """Days whose count is at least ``threshold`` standard deviations above the previous ``lookback`` days."""
    per = (
        dated.where(F.col("New_Date").isNotNull() & F.col("Primary_Type").isNotNull())
        .groupBy("Primary_Type", F.col("New_Date").alias("day"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    series = filled_series(per, ["Primary_Type"], "day", "1 day")
    w = Window.partitionBy("Primary_Type").orderBy("day").rowsBetween(-lookback, -1)
    scored = series.select(
        "Primary_Type",
        "day",
        "count",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("count").over(w).alias("mean_28d"),
        F.stddev_samp("count").over(w).alias("sd_28d"),
    )
    z = F.try_divide(F.col("count") - F.col("mean_28d"), F.col("sd_28d"))
    return (
        scored.where((F.col("_n") == lookback) & (F.col("sd_28d") > 0))
        .withColumn("z", z)
        .where(F.col("z") >= threshold)
        .drop("_n")
    )


def yearly_trend(dated: DataFrame, first_year: int = 2001, last_year: int = 2022) -> DataFrame:
    """Records per type and incident year over a fixed span, with year-over-year change."""
    # Rows outside the span are dropped after the count: a filter before it would parse each date several times.
    yr = F.year("New_Date")
    spanned = dated.select("Primary_Type", F.when(yr.between(first_year, last_year), yr).alias("year"))
    per = spanned.groupBy("Primary_Type", "year").agg(F.count("year").alias("count")).where("count > 0")
    # A type's counts are gathered, at most one per year, so the records are read once.
    types = per.groupBy("Primary_Type").agg(F.map_from_entries(F.collect_list(F.struct("year", "count"))).alias("_counts"))
    years = types.select("*", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    found = F.coalesce(F.try_element_at("_counts", F.col("year")), F.lit(0)).cast("bigint")
    series = years.select("Primary_Type", "year", found.alias("count"))
    w = Window.partitionBy("Primary_Type").orderBy("year")
    prev = F.lag("count").over(w)
    change = F.col("count") - prev
    pct = F.when(prev.isNotNull() & (prev != 0), F.try_divide(change, prev).cast("double"))
    return series.select(
        "Primary_Type", "year", "count", prev.alias("prev_count"), change.alias("change"), pct.alias("pct_change")
    )


def hour_weekday_profile(timed: DataFrame) -> DataFrame:
    """Records per type, weekday (1 Monday .. 7 Sunday) and hour, with the share of the type."""
    ts = F.col("_ts")
    weekday = (F.dayofweek(ts) + 5) % 7 + 1
    per = (
        timed.where(ts.isNotNull())
        .groupBy("Primary_Type", weekday.cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("Primary_Type")
    return per.withColumn("share_of_type", F.try_divide(F.col("count"), F.sum("count").over(w)).cast("double"))
