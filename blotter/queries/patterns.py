"""Patterns in time and place: lasting changes of level, offense types that follow one another, counts fit to publish."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import block_key, zero_pad
from blotter.functions.datetimes import day_of, month_of, try_parse_12h
from blotter.functions.unicode import with_canonical_type
from blotter.operators.level_shifts import level_shifts
from blotter.operators.release import release_counts
from blotter.operators.repeats import frequent_patterns
from blotter.queries import duck
from blotter.queries.sources import current, incidents


def count_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days from 2001 to 2022 on which an offense type's daily count moved to a lasting new level."""
    dated = with_canonical_type(incidents(spark, root)).select("canonical_type", day_of(try_parse_12h("Date")).alias("day"))
    return level_shifts(dated, "canonical_type", "day", dt.date(2001, 1, 1), dt.date(2022, 12, 31))


def offense_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Offense types that tend to follow one another on the same block within 30 days."""
    events = with_canonical_type(current(spark, root), labels=incidents(spark, root)).select(
        block_key("Block").alias("block"), try_parse_12h("Date").alias("at"), F.col("canonical_type").alias("kind")
    )
    return frequent_patterns(events)


def public_release_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incident counts in the finest detail at which no figure stands for fewer than ten records."""
    return release_counts(
        with_canonical_type(current(spark, root)).select(
            "canonical_type",
            block_key("Block").alias("block"),
            zero_pad("District", 3).alias("district"),
            month_of(day_of(try_parse_12h("Date"))).alias("month"),
        )
    )


# Each level counts the records that the levels before it left over.
PUBLIC_RELEASE_COUNTS_SQL = f"""
WITH r0 AS (
  SELECT {duck.canonical_label('Primary_Type')} AS t, upper({duck.trimmed('Block')}) AS b, {duck.padded('District', 3)} AS d,
    {duck.month()} AS m, CAST(date_trunc('year', {duck.month()}) AS DATE) AS y
  FROM ({duck.CURRENT_RECORDS}) WHERE Primary_Type IS NOT NULL AND {duck.month()} IS NOT NULL),
c1 AS (SELECT *, count(*) OVER (PARTITION BY t, b, m) AS n FROM r0),
c2 AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY t, d, m) AS n FROM c1 WHERE b IS NULL OR n < 10),
c3 AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY t, d, y) AS n FROM c2 WHERE d IS NULL OR n < 10),
c4 AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY t, y) AS n FROM c3 WHERE d IS NULL OR n < 10)
SELECT 1 AS level, t AS canonical_type, b AS place, m AS period_start, count(*) AS records
FROM c1 WHERE b IS NOT NULL AND n >= 10 GROUP BY ALL
UNION ALL SELECT 2, t, d, m, count(*) FROM c2 WHERE d IS NOT NULL AND n >= 10 GROUP BY ALL
UNION ALL SELECT 3, t, d, y, count(*) FROM c3 WHERE d IS NOT NULL AND n >= 10 GROUP BY ALL
UNION ALL SELECT 4, t, 'CITY', y, count(*) FROM c4 WHERE n >= 10 GROUP BY ALL
"""
