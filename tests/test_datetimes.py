"""Parsing of the 12-hour month-first text times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.datetimes import padded_12h_instant, parse_12h, try_parse_12h
from blotter.operators.dating import with_dates, with_session_timestamp

GOOD = [
    ("01/01/2001 12:00:00 AM", dt.datetime(2001, 1, 1, 0, 0, 0)),
    ("01/01/2001 12:00:00 PM", dt.datetime(2001, 1, 1, 12, 0, 0)),
    ("02/29/2020 11:59:59 PM", dt.datetime(2020, 2, 29, 23, 59, 59)),
    ("1/5/2001 1:02:03 PM", dt.datetime(2001, 1, 5, 13, 2, 3)),
    ("01/05/2001 01:02:03 pm", dt.datetime(2001, 1, 5, 13, 2, 3)),
    ("03/14/2021 02:30:00 AM", dt.datetime(2021, 3, 14, 2, 30, 0)),
    ("  07/18/2001 10:00:13 PM\t", dt.datetime(2001, 7, 18, 22, 0, 13)),
    (None, None),
]

BAD = [
    "02/29/2021 01:00:00 AM",
    "01/05/2001 13:02:03 PM",
    "01/05/2001 00:02:03 AM",
    "01/05/2001 01:02:03 PMx",
    "2001-01-05",
    "",
    "13/01/2001 01:00:00 AM",
    "01/05/2001 01:60:00 AM",
]


def test_parses_good_texts(spark):
    df = spark.createDataFrame([(t,) for t, _ in GOOD], "d string")
    got = [r[0] for r in df.select(parse_12h("d")).collect()]
    assert got == [e for _, e in GOOD]


@pytest.mark.parametrize("text", BAD)
def test_bad_text_is_null_when_lenient(spark, text):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(try_parse_12h("d")).first()[0] is None


@pytest.mark.parametrize("text", BAD)
def test_bad_text_fails_when_strict(spark, text):
    df = spark.createDataFrame([(text,)], "d string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(parse_12h("d")).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_independent_of_ansi_mode(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in GOOD] + [(b,) for b in BAD], "d string")
        got = [r[0] for r in df.select(try_parse_12h("d")).collect()]
        assert got == [e for _, e in GOOD] + [None] * len(BAD)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_dates_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("03/14/2021 02:30:00 AM",), ("12/31/2020 11:59:59 PM",)], "Date string")
        rows = with_dates(df).collect()
        assert [r["New_Date"] for r in rows] == [dt.date(2021, 3, 14), dt.date(2020, 12, 31)]
        assert [r["Month"] for r in rows] == [dt.date(2021, 3, 1), dt.date(2020, 12, 1)]
        ts = df.select(parse_12h("Date").alias("t")).first()["t"]
        assert ts == dt.datetime(2021, 3, 14, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_month_is_first_day_of_new_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in GOOD if t], "Date string")
    for r in with_dates(df).collect():
        assert r["Month"] == r["New_Date"].replace(day=1)


def test_padded_instant_reads_utc_wall_clock(spark):
    rows = [
        ("07/18/2001 10:00:13 PM",),
        ("07/18/2001 10:00:13 pm",),
        (" 07/18/2001 10:00:13 PM",),
        ("7/18/2001 10:00:13 PM",),
        ("02/29/2021 01:00:00 AM",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "d string")
    got = df.select(F.unix_timestamp(padded_12h_instant("d", "UTC")).alias("s")).collect()
    expect = int(dt.datetime(2001, 7, 18, 22, 0, 13, tzinfo=dt.timezone.utc).timestamp())
    assert [r["s"] for r in got] == [expect, expect, None, None, None, None]


def test_session_timestamp_in_a_zone_with_daylight_saving(spark):
    # Made-up times: a plain one, one that clocks skip and one that they show twice.
    texts = ["07/01/2020 01:00:00 PM", "03/08/2020 02:30:00 AM", "11/01/2020 01:30:00 AM"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = with_session_timestamp(spark.createDataFrame([(t,) for t in texts], "Date string"))
        seconds = [r[0] for r in df.select(F.unix_seconds("timestamp")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 18:00, 08:30 (3:30 by the clock) and 06:30 (still summer time) in UTC.
    assert seconds == [1593626400, 1583656200, 1604212200]
