"""Reports answered from tables stored for the purpose: by place and time, and by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import block_key
from blotter.functions.datetimes import day_of, try_parse_12h
from blotter.operators.day_sketches import distinct_in_periods, sketch_days
from blotter.operators.late_reports import complete_recent_months
from blotter.operators.nearby import in_box_and_period, write_along_curve
from blotter.queries import duck
from blotter.queries.changes import monthly_counts_as_known
from blotter.queries.sources import incidents
from blotter.session import run_folder

BOX = {"latitude": (41.80, 41.90), "longitude": (-87.80, -87.70), "days": (dt.date(2012, 1, 1), dt.date(2014, 12, 31))}


def _dated(spark: SparkSession, root: str) -> DataFrame:
    return incidents(spark, root).select(day_of(try_parse_12h("Date")).alias("New_Date"), "*")


def box_and_period_scan(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of a section of the west side in 2012 to 2014, from a table ordered by place and time."""
    path = f"{run_folder(spark, 'nearby')}/incidents"
    write_along_curve(_dated(spark, root), path)
    return in_box_and_period(spark, path, **BOX).select("New_Date", "ID", "Primary_Type", "Latitude", "Longitude")


BOX_AND_PERIOD_SCAN_SQL = f"""
SELECT CAST({duck.parsed('Date')} AS DATE) AS New_Date, ID, Primary_Type, Latitude, Longitude FROM incident_records
WHERE Latitude BETWEEN 41.80 AND 41.90 AND Longitude BETWEEN -87.80 AND -87.70
  AND CAST({duck.parsed('Date')} AS DATE) BETWEEN DATE '2012-01-01' AND DATE '2014-12-31'
"""


def distinct_blocks_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Estimated blocks with incidents in the twelve months up to each month, and those seen for the first time."""
    path = f"{run_folder(spark, 'blocks')}/days"
    sketch_days(_dated(spark, root), "New_Date", block_key("Block")).write.parquet(path)
    days = spark.read.parquet(path)
    months = days.select(F.trunc("day", "month").alias("month")).distinct()
    periods = months.select(F.add_months("month", -11).alias("first"), F.last_day("month").alias("last"))
    found = distinct_in_periods(days, periods)
    return found.select(F.trunc("last", "month").alias("last_month"), F.col("distinct").alias("blocks"), F.col("new").alias("new_blocks"))


def recent_months_completed(spark: SparkSession, root: str) -> DataFrame:
    """Final counts of recent months, estimated at each month end from how earlier months filled up."""
    return complete_recent_months(monthly_counts_as_known(spark, root))
