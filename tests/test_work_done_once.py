"""Tables are read, moved and written no more often than the job needs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter.operators.repeats import frequent_patterns
from blotter.operators.series import yearly_trend
from blotter.operators.sketches import stratified_sample
from blotter.operators.table_compare import differing_buckets, write_comparable
from blotter.operators.versions import current_records
from blotter.schema import RAW_SCHEMA
from blotter.session import shared_root
from blotter.sinks.writers import overwrite


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _files(folder: str) -> set[Path]:
    return {p for p in Path(folder.removeprefix("file:")).rglob("*") if p.is_file()}


def test_yearly_trend_reads_its_rows_once(spark, scratch):
    spark.sql("select date'2020-01-01' as New_Date, 'THEFT' as Primary_Type").write.parquet(f"{scratch}/dated")
    trend = yearly_trend(spark.read.parquet(f"{scratch}/dated"))
    assert _plan(trend).count("Relation") == 1
    assert {r["year"]: r["count"] for r in trend.collect()} == {y: int(y == 2020) for y in range(2001, 2023)}


def test_overwrite_stores_no_second_copy_and_keeps_the_old_rows_on_failure(spark, scratch):
    before, table = _files(shared_root(spark)), f"{scratch}/table"
    overwrite(spark.range(3), table)
    overwrite(spark.range(5), table)
    assert _files(shared_root(spark)) == before
    with pytest.raises(PySparkException):
        overwrite(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id")), table)
    assert spark.read.parquet(table).count() == 5
    assert [p.name for p in Path(scratch).iterdir()] == ["table"]


def test_records_that_come_once_are_not_shuffled(spark):
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA if f.name not in ("ID", "Block")]
    rows = spark.range(2000).select(F.expr("id % 1999").alias("ID"), F.when(F.col("id") == 1999, "b").otherwise("a").alias("Block"), *columns)
    found = current_records(rows.select(*RAW_SCHEMA.names))
    assert "Join LeftAnti" in _plan(found) and "strategy=broadcast" in _plan(found)
    assert {r["ID"]: r["Block"] for r in found.collect()} == {i: "ab"[i == 0] for i in range(1999)}


def test_rows_of_equal_buckets_are_dropped_where_they_are_read(spark, scratch):
    for name, changed in (("left", -1), ("right", 250)):
        write_comparable(spark.range(1000).select("id", (F.col("id") == changed).alias("x")), "id", f"{scratch}/{name}")
    found = differing_buckets(spark, f"{scratch}/left", f"{scratch}/right", "id")
    assert _plan(found).count("Join LeftSemi") == _plan(found).count("strategy=broadcast") == 2
    assert [tuple(r) for r in found.collect()] == [(2, 0, 0, 1)]


def test_sample_sends_the_strata_to_the_rows(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 3).alias("s"))
    sample = stratified_sample(rows, "s", ["id"], 0.01, seed=1)
    assert "strategy=broadcast" in _plan(sample)
    assert sample.count() == 12


def test_patterns_of_a_cut_block_count_once(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [("a", start + dt.timedelta(days=9 * i), "XYZ"[i % 3]) for i in range(60)]
    events = spark.createDataFrame(rows, "block string, at timestamp_ntz, kind string")
    whole, cut = ({tuple(r["pattern"]): r["blocks"] for r in frequent_patterns(events, 1, slice_events=n).collect()} for n in (1000, 5))
    assert whole == cut and set(cut.values()) == {1}


def test_replaced_tables_are_stored_with_strong_compression(spark, scratch):
    overwrite(spark.range(3), f"{scratch}/table")
    overwrite(spark.range(3), f"{scratch}/chosen", options={"compression": "snappy"})
    assert all(".zstd." in p.name for p in _files(f"{scratch}/table") if p.name.startswith("part"))
    assert all(".snappy." in p.name for p in _files(f"{scratch}/chosen") if p.name.startswith("part"))
