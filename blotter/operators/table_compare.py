"""Where two stored copies of a table differ, without reading the parts that agree.

A stored copy carries hashes at two levels: one row for the whole table and
one for each bucket of keys.  They don't depend on the order or layout of
the rows.  Equal tables are told by the first; otherwise only buckets with
unequal hashes are read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_KEYS = 100
# Differing buckets that may be sent to every task.
SENT_BUCKETS = 4_000_000
# Spans of keys that the reader's filter may hold.
SPANS = 256


def _bucket(key: str) -> F.Column:
    """The key divided by the bucket's size, rounded down, in whole numbers."""
    return F.expr(f"`{key}` div {BUCKET_KEYS} - if(`{key}` % {BUCKET_KEYS} < 0, 1, 0)")


def _hashes(columns: list[str]) -> list[F.Column]:
    """Two order-free hashes of a group of rows.  The hash function passes over nulls, so null marks are hashed as well."""
    marked = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return [F.bit_xor(F.xxhash64(F.lit(i), *marked)).alias(f"hash{i}") for i in (1, 2)]


def write_comparable(df: DataFrame, key: str, path: str) -> None:
    """Store a table with one row per whole-number ``key``, in order of the key, with its hashes beside it."""
    spark = df.sparkSession
    df.repartitionByRange(key).sortWithinPartitions(key).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    rows.groupBy(_bucket(key).alias("bucket")).agg(F.count(F.lit(1)).alias("n"), *_hashes(df.columns)).write.parquet(f"{path}/buckets")
    buckets = spark.read.parquet(f"{path}/buckets")
    buckets.agg(F.sum("n").alias("n"), *_hashes(buckets.columns)).write.parquet(f"{path}/whole")


def differing_buckets(spark: SparkSession, left: str, right: str, key: str) -> DataFrame:
    """One row per bucket in which two tables of :func:`write_comparable` differ.

    ``only_left`` and ``only_right`` count keys found in one table only, ``changed`` those whose rows are unequal.
    """
    whole, buckets, rows = ([spark.read.parquet(f"{path}/{part}") for path in (left, right)] for part in ("whole", "buckets", "rows"))
    equal = whole[0].first() == whole[1].first()
    hashed = [b.select("bucket", F.struct("n", "hash1", "hash2").alias(side)) for b, side in zip(buckets, ("l", "r"))]
    unequal = hashed[0].join(hashed[1], "bucket", "full_outer").where(F.lit(not equal) & ~F.col("l").eqNullSafe(F.col("r"))).select("bucket")
    # Parquet's statistics skip what lies outside the spans; the join then keeps the differing buckets alone.
    ends = None if equal else unequal.agg(F.min("bucket"), F.max("bucket"), F.count(F.lit(1))).first()
    if ends and ends[0] is not None:
        width = (ends[1] - ends[0]) // SPANS + 1
        spans = unequal.groupBy(F.expr(f"(bucket - {ends[0]}) div {width}")).agg(F.min("bucket"), F.max("bucket")).collect()
        read = reduce(or_, [F.col(key).between(low * BUCKET_KEYS, (high + 1) * BUCKET_KEYS - 1) for _, low, high in spans])
    else:
        read = F.lit(False)
    # Rows of buckets that agree are dropped where they are read, not after a shuffle.
    wanted = F.broadcast(unequal) if ends and ends[2] <= SENT_BUCKETS else unequal
    sides = [
        r.where(read).select(_bucket(key).alias("bucket"), F.col(key).alias("key"), F.struct(*r.columns).alias(side)).join(wanted, "bucket", "left_semi")
        for r, side in zip(rows, ("l", "r"))
    ]
    both = sides[0].join(sides[1], ["bucket", "key"], "full_outer")
    missing = F.col("r").isNull(), F.col("l").isNull()
    counts = both.groupBy("bucket").agg(
        F.count_if(missing[0]).alias("only_left"),
        F.count_if(missing[1]).alias("only_right"),
        F.count_if(~missing[0] & ~missing[1] & (F.col("l") != F.col("r"))).alias("changed"),
    )
    return counts.where("only_left + only_right + changed > 0")
