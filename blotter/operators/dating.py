"""Deriving calendar columns and typed views of incident rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import flag, strict_double, strict_int
from blotter.functions.datetimes import day_of, month_of, padded_12h_instant, parse_12h, try_parse_12h
from blotter.schema import RAW_COLUMNS


def with_dates(df: DataFrame, source: str = "Date") -> DataFrame:
    """Put ``New_Date`` and ``Month`` ahead of all input columns; the text time stays as it is.

    ``New_Date`` is the calendar date of the parsed time and ``Month`` the
    first day of its month; both are null for a null time.  A non-null time
    that does not parse fails the job.  The parse is written once and shared
    by both columns.
    """
    day = day_of(parse_12h(F.col(source), source))
    return df.select(day.alias("New_Date"), month_of(day).alias("Month"), "*")


def incident_times(df: DataFrame, source: str = "Date") -> DataFrame:
    """ID, zoneless time ``ts``, its ``day`` and ``month`` for every row (strict parse)."""
    ts = parse_12h(F.col(source), source)
    return df.select("ID", ts.alias("ts")).select(
        "ID", "ts", day_of(F.col("ts")).alias("day"), month_of(day_of(F.col("ts"))).alias("month")
    )


def typed(df: DataFrame) -> DataFrame:
    """All 22 columns with the flag, time, area and coordinate columns given proper types.

    Flags become booleans, times zoneless timestamps (null when they do not
    parse), ward and community area integers, projected coordinates doubles.
    Code columns keep their text, leading zeros included.
    """
    replaced = {
        "Date": try_parse_12h("Date"),
        "Updated_On": try_parse_12h("Updated_On"),
        "Arrest": flag("Arrest"),
        "Domestic": flag("Domestic"),
        "Ward": strict_int("Ward"),
        "Community_Area": strict_int("Community_Area"),
        "X_Coordinate": strict_double("X_Coordinate"),
        "Y_Coordinate": strict_double("Y_Coordinate"),
    }
    return df.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in RAW_COLUMNS])


def with_session_timestamp(df: DataFrame, source: str = "Date", name: str = "timestamp", zone: str | None = None) -> DataFrame:
    """Append the instant of the padded text time read in ``zone`` (session zone by default).

    Unlike :func:`with_dates` nothing is trimmed and bad text gives null.
    """
    return df.withColumn(name, padded_12h_instant(F.col(source), zone))
