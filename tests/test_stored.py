"""Tables stored for later questions, against plain counts over all rows."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from blotter.operators.day_sketches import distinct_in_periods, sketch_days
from blotter.operators.late_reports import complete_recent_months
from blotter.operators.nearby import in_box_and_period, write_along_curve
from blotter.queries import stored
from helpers import duck_over, duck_rows, rows_of


def _scanned(df) -> int:
    """Rows that the file scan of a finished query handed on."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_a_box_and_period_read_a_small_part(spark, scratch):
    rng, first = random.Random(1), dt.date(2010, 1, 1)
    rows = [(i, 41 + rng.random(), -87 - rng.random(), first + dt.timedelta(days=rng.randrange(3000)), "x" * 50) for i in range(60_000)]
    rows += [(-1, None, -87.5, first, ""), (-2, 0.0, 0.0, first, ""), (-3, 41.5, -87.5, None, "")]
    df = spark.createDataFrame(rows, "ID long, Latitude double, Longitude double, New_Date date, note string")
    write_along_curve(df, f"{scratch}/t", row_group_bytes=1 << 16)
    box = ((41.2, 41.3), (-87.6, -87.5), (dt.date(2012, 1, 1), dt.date(2012, 12, 31)))
    found = in_box_and_period(spark, f"{scratch}/t", *box)
    due = {r for r in rows if None not in r[:4] and all(low <= v <= high for v, (low, high) in zip(r[1:4], box))}
    assert {tuple(r) for r in found.collect()} == due
    assert _scanned(found) < 0.2 * len(rows)
    assert spark.read.parquet(f"{scratch}/t").count() == len(rows)


def test_box_and_period_scan_equals_a_plain_filter(spark, data_dir):
    for part in ("odd", "sf0.001"):
        folder = f"{data_dir}/{part}"
        assert rows_of(stored.box_and_period_scan(spark, folder)) == duck_rows(duck_over(folder), stored.BOX_AND_PERIOD_SCAN_SQL)


def test_blocks_of_any_period(spark):
    rng, first = random.Random(2), dt.date(2020, 1, 1)
    rows = [(first + dt.timedelta(days=d), f"b{int(rng.random() ** 2 * 60_000)}") for d in range(400) for _ in range(150)] + [(None, "b"), (first, None)]
    sketches = sketch_days(spark.createDataFrame(rows, "day date, block string"), "day", F.col("block"))
    spans = [(first, dt.date(2020, 12, 31)), (dt.date(2020, 3, 7), dt.date(2020, 3, 20)), (dt.date(2020, 5, 10), dt.date(2020, 8, 31)), (dt.date(2020, 6, 1), dt.date(2020, 9, 3))]
    found = distinct_in_periods(sketches, spark.createDataFrame(spans, "first date, last date")).collect()
    assert len(found) == len(spans)
    for r in found:
        now = {b for d, b in rows if b and d and r.first <= d <= r.last}
        before = {b for d, b in rows if b and d and d < r.first}
        assert abs(r.distinct - len(now)) <= 0.05 * len(now)
        assert abs(r.new - len(now - before)) <= max(0.05 * len(now - before), 0.01 * len(now | before))


def test_recent_months_equal_plain_sums(spark):
    rng, counts = random.Random(3), {}
    day = {n: dt.date(n // 12, n % 12 + 1, 1) for n in range(2019 * 12, 2022 * 12)}
    months, ends = range(2019 * 12, 2020 * 12 + 6), [n for n in range(2019 * 12 + 3, 2020 * 12 + 8) if n != 2019 * 12 + 9]
    for m in months:
        for e in ends:
            if e >= m and rng.random() < 0.95:
                counts[m, e] = int(1000 * (1 - 0.5 ** (e - m + 1))) + rng.randrange(50)

    def month_end(n):
        return day[n].replace(day=calendar.monthrange(day[n].year, day[n].month)[1])

    def k(m, age):
        e = m + age
        return counts.get((m, e - 1 if ends[0] < e <= ends[-1] and e not in ends else e), 0)

    expected = {}
    for e in range(ends[0], ends[-1] + 1):
        factors = []
        for j in range(6):
            seen = [m for m in months if m + j + 1 <= e]
            low = sum(k(m, j) for m in seen)
            factors.append(sum(k(m, j + 1) for m in seen) / low if low else None)
        for m in months:
            if 0 <= e - m <= 5 and k(m, e - m):
                left = factors[e - m :]
                completed = None if None in left else k(m, e - m) * math.prod(left)
                expected[month_end(e), day[m]] = (k(m, e - m), completed and round(completed, 6), k(m, 6) if m + 6 <= ends[-1] else None)
    df = spark.createDataFrame([(month_end(e), day[m], n) for (m, e), n in counts.items()], "as_of date, Month date, records long")
    found = defaultdict(tuple, {(r.as_of, r.Month): (r.known, r.completed and round(r.completed, 6), r.settled) for r in complete_recent_months(df).collect()})
    assert found == expected
    assert complete_recent_months(df.limit(0)).count() == 0


def test_stored_reports_on_odd_tables(spark, data_dir):
    blocks = stored.distinct_blocks_any_period(spark, f"{data_dir}/odd").collect()
    assert blocks and all(r.new_blocks >= 0 and r.blocks >= 0 for r in blocks)
    assert all(r.known > 0 for r in stored.recent_months_completed(spark, f"{data_dir}/odd").collect())
