"""Queries without an exact statement: checked against brute force, tolerances or held-out quality."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.operators import sketches
from blotter.queries import pipeline
from blotter.schema import RAW_COLUMNS


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    return folder


def test_stratified_sample_handles_a_hot_stratum_and_repeats(spark):
    # Made-up rows: one stratum holds most rows, and rows repeat exactly.
    rows = [("HOT", i % 50) for i in range(3000)] + [("COLD", 1)] * 3 + [(None, 7)] * 250
    df = spark.createDataFrame(rows, "Primary_Type string, v int")
    out = sketches.stratified_sample(df, "Primary_Type", ["Primary_Type", "v"], 0.01, 17, buckets=64).collect()
    sizes = Counter(r["Primary_Type"] for r in out)
    assert sizes == {"HOT": 30, "COLD": 1, None: 3}


def test_preview_is_a_sub_multiset(spark, odd):
    out = pipeline.preview_limit(spark, odd).collect()
    table = Counter(tuple(r) for r in spark.read.parquet(f"{odd}/incident_records.parquet").collect())
    assert len(out) == 100
    assert all(table[k] >= v for k, v in Counter(tuple(r) for r in out).items())
    assert list(out[0].asDict()) == RAW_COLUMNS


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(lbl for _, lbl in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_forecast_repeats_a_weekly_pattern_on_held_out_weeks(spark):
    import datetime as dt

    from blotter.operators.models import weekday_profile_forecast

    # Made-up district A: as many records as the day's number in the week; B falls silent after a day.
    start = dt.date(2020, 1, 6)
    days = [start + dt.timedelta(d) for d in range(140)]
    rows = [("A", d) for d in days for _ in range(d.isoweekday())] + [("B", start)]
    out = weekday_profile_forecast(spark.createDataFrame(rows, "District string, New_Date date"), F.col("District")).collect()
    assert {r.day for r in out if r.district == "B"} == {r.day for r in out if r.district == "A"} == {
        days[-1] + dt.timedelta(d) for d in range(1, 29)
    }
    assert all(abs(r.forecast - r.day.isoweekday()) < 1e-9 for r in out if r.district == "A")
    assert all(r.forecast < 0.1 for r in out if r.district == "B")
