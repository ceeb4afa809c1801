"""Predecessors, percentiles and patterns of large groups, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

from blotter.operators.percentiles import distribution
from blotter.operators.repeats import frequent_patterns, with_previous_of_a_day

START = dt.datetime(2020, 2, 27)


def test_previous_of_a_day_finds_all_predecessors_within_24_hours(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "hot", "b", "c"]), START + dt.timedelta(minutes=30 * rng.randrange(900)), i) for i in range(300)]
    found = with_previous_of_a_day(spark.createDataFrame(rows, "block string, ts timestamp_ntz, ID long"), "block", "ts", "ID").collect()
    assert len(found) == len(rows)
    close = {(r.ID, r.prev_key) for r in found if r.prev_time and r.ts - r.prev_time <= dt.timedelta(days=1)}
    due = set()
    for place in ("hot", "b", "c"):
        order = sorted((t, i) for b, t, i in rows if b == place)
        due |= {(i, p) for (s, p), (t, i) in zip(order, order[1:]) if t - s <= dt.timedelta(days=1)}
    assert close == due


def test_percentiles_equal_sorted_positions(spark):
    rng = random.Random(3)
    rows = [("a", float(rng.randint(-50, 50))) for _ in range(2000)] + [("b", 100 * rng.random() - 20) for _ in range(999)]
    rows += [(None, 1.0)] * 7 + [("c", 2.0)] * 100 + [("d", None)] * 3
    found = distribution(spark.createDataFrame(rows, "g string, v double"), "g", "v", {"p50": 50, "p90": 90}, width=7).collect()
    assert {r.g for r in found} == {"a", "b", "c", None}
    for r in found:
        values = sorted(v for g, v in rows if g == r.g and v is not None)
        at = {p: values[math.ceil(len(values) * p / 100) - 1] for p in (50, 90)}
        assert (r.n, r.low, r.p50, r.p90, r.high) == (len(values), values[0], at[50], at[90], values[-1])
        assert math.isclose(r.mean, sum(values) / len(values))


def test_patterns_equal_plain_enumeration(spark):
    rng = random.Random(4)
    rows = [(f"b{i % 12}", START + dt.timedelta(hours=12 * rng.randrange(400)), rng.choice("ABCD")) for i in range(260)]
    rows += [("edge", START, "X"), ("edge", START + dt.timedelta(days=30), "Y"), ("edge", START + dt.timedelta(days=30, seconds=1), "Z")]
    rows += [("tie", START, "X"), ("tie", START, "Y")]
    events = defaultdict(list)
    for b, t, k in rows:
        events[b].append((t, k))
    due = Counter()
    for listed in events.values():
        listed.sort()
        runs = [c for size in (2, 3) for c in combinations(listed, size)]
        due.update({tuple(k for _, k in c) for c in runs if all(x[0] < y[0] for x, y in zip(c, c[1:])) and c[-1][0] - c[0][0] <= dt.timedelta(days=30)})
    df = spark.createDataFrame(rows, "block string, at timestamp_ntz, kind string")
    assert {tuple(r.pattern): r.blocks for r in frequent_patterns(df, least_blocks=1).collect()} == due
    assert ("X", "Y") in due and ("X", "Z") not in due
    assert {tuple(r.pattern) for r in frequent_patterns(df, one_in=2).collect()} == {p for p, n in due.items() if n >= 7}
    assert frequent_patterns(df.limit(0)).count() == 0
