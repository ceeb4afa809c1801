"""Lasting changes in daily counts, repaired spellings and counts fit to publish, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np

from blotter.operators.level_shifts import divide, level_shifts
from blotter.operators.release import release_counts
from blotter.operators.spellings import repair_spellings
from blotter.queries import patterns
from helpers import duck_over, duck_rows, rows_of


def _plain(x, least):
    """The cheapest division, from all of them."""
    n = len(x)
    v = sum((a - b) ** 2 for a, b in zip(x, x[1:])) / (n - 1) / 2

    def divisions(start):
        yield [start]
        for cut in range(start + least, n - least + 1):
            yield from ([start, *rest] for rest in divisions(cut))

    def cost(starts):
        parts = [x[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(sum((y - sum(p) / len(p)) ** 2 for y in p) for p in parts) + 3 * v * math.log(n) * (len(starts) - 1)

    return min(divisions(0), key=lambda s: (round(cost(s), 9), len(s), s))[1:]


def test_the_cheapest_division_holds():
    rng = random.Random(6)
    for case in range(60):
        x = [rng.choice([0, 1]) + 6 * (i // (5 + case % 7) % 2) for i in range(16 + case % 5)]
        assert divide(np.array(x, float), 3) == _plain(x, 3)
        assert divide(2 * np.array(x, float), 3) == _plain(x, 3)
    assert divide(np.full(20, 4.0), 3) == [] == divide(np.array([1.0, 9.0]), 3)
    # Equally good cuts: the earlier one holds.
    assert divide(np.array([0.0] * 4 + [5.0] + [10.0] * 4), 3) == [4]


def test_planted_shifts_are_found(spark):
    rng, first = random.Random(7), dt.date(2020, 1, 1)
    rows = [("up", first + dt.timedelta(days=d)) for d in range(300) for _ in range(rng.randrange(3) + 5 * (d >= 120))]
    rows += [("steady", first + dt.timedelta(days=d)) for d in range(300) for _ in range(rng.randrange(4))]
    rows += [(None, first), ("up", None), ("up", dt.date(1999, 1, 1))]
    found = level_shifts(spark.createDataFrame(rows, "type string, day date"), "type", "day", first, first + dt.timedelta(days=299)).collect()
    assert [(r.type, r.shift_day) for r in found] == [("up", first + dt.timedelta(days=120))]
    assert abs(found[0].mean_before - 1) < 0.3 and abs(found[0].mean_after - 6) < 0.3


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spellings_equal_all_comparisons(spark):
    rng = random.Random(8)
    names = ["".join(rng.choice("AB\U0001F600") for _ in range(rng.randrange(5))) for _ in range(60)]
    rows = [n for n in names for _ in range(rng.choice([1, 2, 30, 60]))]
    counts = Counter(rows)
    due = {}
    for name, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m >= 20 * n and _one_apart(name, other)]
        due[name] = (n, min(near)[1] if near else name)
    df = spark.createDataFrame([(r,) for r in [*rows, None]], "street string")
    assert {r.street: (r.records, r.repaired) for r in repair_spellings(df, "street").collect()} == due
    assert any(name != repaired for name, (_, repaired) in due.items())


def test_release_counts_equal_plain_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = rows_of(patterns.public_release_counts(spark, folder))
    assert found == duck_rows(duck_over(folder), patterns.PUBLIC_RELEASE_COUNTS_SQL)
    assert found and min(r[4] for r in found) >= 10


def test_each_level_counts_what_the_ones_before_left_over(spark):
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    cells = [("b1", "d1", jan, 10), ("b2", "d1", jan, 9), (None, "d1", jan, 1), ("b2", "d1", feb, 9), ("b3", "d2", jan, 4), ("b3", "d2", feb, 6)]
    cells += [(None, None, feb, 2), ("b4", None, jan, 11), ("b4", None, None, 20)]
    df = spark.createDataFrame([("T", *c[:3]) for c in cells for _ in range(c[3])], "canonical_type string, block string, district string, month date")
    due = {(1, "b1", jan, 10), (1, "b4", jan, 11), (2, "d1", jan, 10), (3, "d2", jan, 10), (4, "CITY", jan, 11)}
    assert {(r.level, r.place, r.period_start, r.records) for r in release_counts(df).collect()} == due


def test_pattern_reports_on_odd_tables(spark, data_dir):
    for query in (patterns.count_level_shifts, patterns.offense_sequences, patterns.public_release_counts):
        query(spark, f"{data_dir}/odd").collect()
