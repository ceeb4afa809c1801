"""Approximate summaries and sampling that stay cheap at any table size.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), whose state
  is a few kilobytes per group however many rows the group has;
* quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``) with a rank error of 1/accuracy;
* heavy hitters are counted with a partially aggregated hash aggregate, so a
  block holding a third of the table is pre-reduced in every task;
* the stratified sample selects exactly ceil(c/100) rows per stratum with a
  seeded hash order and per-stratum thresholds found from histograms, so no
  stratum is ever sorted or gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, key: str, value, rsd: float = 0.01) -> DataFrame:
    """Exact row count and approximate distinct non-null ``value`` count per ``key``."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(value, rsd=rsd).cast("double").alias("approx_blocks"),
    )


def approx_quantiles(df: DataFrame, key: str, value: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Number of values and approximate quantiles per ``key`` (rank error at most 1/accuracy)."""
    pct = F.percentile_approx(value, list(qs), accuracy)
    names = [f"p{int(round(q * 100))}" for q in qs]
    out = df.where(F.col(value).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("records"), pct.alias("_q"))
    return out.select(key, "records", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, item, min_share: float) -> DataFrame:
    """Items holding at least ``min_share`` of all rows (null items count in the total only).

    The total is summed from the same per-item counts, so the rows are read once.
    """
    per = df.groupBy(item.alias("block")).agg(F.count(F.lit(1)).alias("_c"))
    total = per.select(F.sum("_c").alias("n"))
    return per.where(F.col("block").isNotNull() & (F.col("_c") >= F.lit(min_share) * total.scalar())).select(
        "block", F.col("_c").cast("double").alias("approx_count")
    )


# Uniform position of a row in a stratum's seeded order: a 62-bit hash as a fraction.
_HASH_BITS = 62


def _order_key(cols: list[str], seed: int) -> F.Column:
    """A pseudo-random 62-bit order for rows, fixed by the seed and the row's content.

    Identical rows get identical keys; any choice among them yields the same
    output rows, so the sample depends only on the seed and the input.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.shiftright(h, 2).bitwiseAND(F.lit((1 << _HASH_BITS) - 1))


def stratified_sample(df: DataFrame, stratum: str, order_cols: list[str], fraction: float, seed: int, buckets: int = 4096) -> DataFrame:
    """Exactly ceil(c * fraction) rows of every stratum of c rows, chosen by a seeded hash order.

    The k-th smallest order key of each stratum is found without sorting the
    stratum: rows are counted per (stratum, bucket of the key range) — a
    partially aggregated count with at most ``buckets`` rows per stratum — and
    a running sum over those bucket counts locates the bucket holding the k-th
    key.  Only rows of that one bucket (about c/buckets rows) are ranked.
    Every row below the boundary bucket is taken as it is.
    """
    keyed = df.withColumn("_k", _order_key(order_cols, seed))
    width = (1 << _HASH_BITS) // buckets
    keyed = keyed.withColumn("_b", (F.col("_k") / F.lit(width)).cast("long"))
    hist = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_n").over(w))
    hist = hist.withColumn("_total", F.sum("_n").over(Window.partitionBy(stratum)))
    hist = hist.withColumn("_want", F.ceil(F.col("_total") * F.lit(fraction)).cast("long"))
    boundary = hist.where((F.col("_cum") >= F.col("_want")) & (F.col("_cum") - F.col("_n") < F.col("_want"))).select(
        F.col(stratum).alias("_s"), F.col("_b").alias("_edge"), (F.col("_want") - (F.col("_cum") - F.col("_n"))).alias("_need")
    )
    # One row per stratum, sent to all tasks: the table itself is never shuffled, only the boundary buckets are.
    joined = keyed.join(F.broadcast(boundary), keyed[stratum].eqNullSafe(boundary["_s"]))
    below = joined.where(F.col("_b") < F.col("_edge"))
    edge = joined.where(F.col("_b") == F.col("_edge"))
    rank = F.row_number().over(Window.partitionBy("_s").orderBy("_k", *order_cols))
    edge = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_need")).drop("_r")
    drop = ["_k", "_b", "_s", "_edge", "_need"]
    return below.drop(*drop).unionByName(edge.drop(*drop))
