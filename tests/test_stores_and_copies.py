"""Result tables named by options, and copies of a table compared by hashes."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter.operators.table_compare import differing_buckets, write_comparable
from blotter.sinks.result_store import ResultStore


def test_a_broken_write_changes_nothing(spark, scratch):
    ResultStore.register(spark)
    target = {"store": scratch, "table": "t"}

    def stored():
        return sorted(r.id for r in spark.read.format("result_store").options(**target).load().collect())

    with pytest.raises(PySparkException):
        stored()
    spark.range(5).write.format("result_store").options(**target).mode("overwrite").save()
    # One of four tasks fails after the store took rows of the others.
    broken = spark.range(0, 100_000, 1, 4).select(F.when(F.col("id") == 99_999, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        broken.write.format("result_store").options(**target).mode("overwrite").save()
    assert stored() == list(range(5))
    with pytest.raises(PySparkException):
        spark.range(1).write.format("result_store").options(**target).mode("append").save()
    spark.range(7).write.format("result_store").options(**target).mode("overwrite").save()
    assert stored() == list(range(7))


def test_copies_differ_where_rows_do(spark, scratch):
    rng = random.Random(9)
    left = {i: (rng.choice(["a", "", None]), rng.choice(["a", "", None])) for i in rng.sample(range(-3000, 90_000), 4000)}
    right = dict(left)
    for i in rng.sample(sorted(left), 40):
        kind = rng.randrange(3)
        if kind == 0:
            del right[i]
        elif kind == 1:
            right[i] = right[i][::-1]
        else:
            right[rng.randrange(100_000, 200_000)] = right[i]
    due = {}
    for i in left.keys() | right.keys():
        at = 0 if i not in right else 1 if i not in left else 2 if left[i] != right[i] else None
        if at is not None:
            due.setdefault(i // 100, [0, 0, 0])[at] += 1
    for name, rows in (("left", left), ("right", right), ("again", left), ("none", {})):
        df = spark.createDataFrame([(i, *v) for i, v in rows.items()], "ID long, a string, b string")
        write_comparable(df.repartition(3 if name == "again" else 5), "ID", f"{scratch}/{name}")

    def compare(a, b):
        return {r.bucket: [r.only_left, r.only_right, r.changed] for r in differing_buckets(spark, f"{scratch}/{a}", f"{scratch}/{b}", "ID").collect()}

    assert compare("left", "right") == due
    assert compare("right", "left") == {b: [r, l, c] for b, (l, r, c) in due.items()}
    assert compare("left", "again") == {} == compare("none", "none")
    assert sum(n[0] for n in compare("left", "none").values()) == len(left)
