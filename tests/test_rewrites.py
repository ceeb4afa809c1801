"""Tables that are rewritten: what a failure leaves behind, and months that lose their last record."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.datetimes import try_parse_12h
from blotter.plans.changes import incremental_month_refresh
from blotter.schema import RAW_SCHEMA, REVISION_SCHEMA


def _rows(spark, rows: list[dict], schema):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_a_record_that_gets_its_date_leaves_the_null_month(spark, scratch):
    old = {"ID": 1, "Updated_On": "01/01/2021 01:00:00 PM"}
    new = old | {"Date": "05/06/2020 01:00:00 PM", "Updated_On": "01/02/2021 01:00:00 PM"}
    feed = _rows(spark, [new | {"received_at": dt.datetime(2021, 2, 1), "change_kind": "upsert"}], REVISION_SCHEMA)
    found = incremental_month_refresh(spark, _rows(spark, [old], RAW_SCHEMA), feed, f"{scratch}/refresh").collect()
    assert [(r.ID, r.Month) for r in found] == [(1, dt.date(2020, 5, 1))]


def test_a_trailing_line_break_is_no_part_of_a_time(spark):
    from blotter.functions.datetimes import LENIENT_12H, PADDED_12H

    text = spark.createDataFrame([("01/02/2020 10:00:13 PM\n",)], "t string")
    row = text.select(F.col("t").rlike(LENIENT_12H).alias("a"), F.col("t").rlike(PADDED_12H).alias("b"), try_parse_12h("t").alias("c")).first()
    assert (row.a, row.b, row.c) == (False, False, dt.datetime(2020, 1, 2, 22, 0, 13))
