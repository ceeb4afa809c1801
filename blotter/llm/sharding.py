"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many places of the ring, and a row belongs to the shard
next clockwise from the hash of its text.  A shard takes rows up to its bound;
what overflows goes on clockwise to the next shard with room.  The bounds add up
to the number of rows, so shard sizes differ by one row at most, and a row moves
only when its own shard is full.

Rows are counted by stretch of the ring, each cut into a fixed number of parts
so that one heavily repeated text is spread over tasks.  Only these counts, of
bounded number, reach the driver, which decides how many rows of a part go where.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import named
from blotter.llm.words import mix

VIRTUAL_NODES = 128
PARTS = 64
_RING = 1 << 32


class Ring:
    """Positions of all virtual nodes in ascending order, with the shard of each."""

    def __init__(self, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> None:
        nodes = np.array([s << 32 | v for s in range(shards) for v in range(virtual_nodes)], dtype=np.uint64)
        places = (mix(mix(nodes + np.uint64(1))) >> np.uint64(32)).tolist()
        self.positions, self.shards = zip(*sorted(zip(places, (s for s in range(shards) for _ in range(virtual_nodes)), strict=True)), strict=True)
        self.count = shards

    def stretch(self, position: int) -> int:
        """Number of the first virtual node at or after ``position``, clockwise."""
        return bisect_left(self.positions, position) % len(self.positions)

    def fill(self, counts: dict[tuple[int, int], int]) -> list[tuple[int, int, int, int, int, int]]:
        """Where the rows of each (stretch, part) go: (stretch, part, first row, after last, shard, slot of the first)."""
        total = sum(counts.values())
        room = [total // self.count + (s < total % self.count) for s in range(self.count)]
        used, placed, over = [0] * self.count, [], []

        def put(key: tuple[int, int], begin: int, rows: int, shard: int) -> int:
            take = min(rows, room[shard] - used[shard])
            if take:
                placed.append((*key, begin, begin + take, shard, used[shard]))
                used[shard] += take
            return take

        for key, rows in sorted(counts.items()):
            taken = put(key, 0, rows, self.shards[key[0]])
            if taken < rows:
                over.append((key, taken, rows - taken))
        for key, begin, rows in over:
            node = key[0]
            while rows:
                node = (node + 1) % len(self.shards)
                taken = put(key, begin, rows, self.shards[node])
                begin, rows = begin + taken, rows - taken
        return placed


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Per row of ``docs``: id, ``size`` (bytes of the text and 1), ``text_crc32``, ``shard`` and ``slot``.

    Slots number the rows of a shard from 0 without gaps.  Equal texts share a
    shard as far as its bound allows.  A null text counts as empty.  Repeated
    rows and rows without an id are rows like all others.
    """
    ring, spark = Ring(shards, virtual_nodes), docs.sparkSession
    text = F.coalesce(named(text_col).cast("string"), F.lit(""))
    position = F.shiftrightunsigned(F.xxhash64(text), 32)

    @F.pandas_udf("int")
    def stretch(positions):
        import pandas as pd

        return pd.Series(np.searchsorted(ring.positions, positions) % len(ring.positions))

    rows = docs.select(
        named(id_col).alias("_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        position.alias("position"),
    ).select("_id", "size", "text_crc32", "position", stretch("position").alias("stretch"), F.pmod(F.xxhash64("_id"), F.lit(PARTS)).cast("int").alias("part"))
    counts = {(r["stretch"], r["part"]): r["count"] for r in rows.groupBy("stretch", "part").count().collect()}
    # At most one row for each part and one more for each shard bound that cuts it.
    plan = spark.createDataFrame(ring.fill(counts), "stretch int, part int, first long, after long, shard int, slot0 long")
    order = Window.partitionBy("stretch", "part").orderBy("position", "text_crc32", "size", "_id")
    ranked = rows.withColumn("row", F.row_number().over(order) - 1)
    placed = ranked.join(F.broadcast(plan), ["stretch", "part"]).where("row >= first and row < after")
    return placed.select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("slot0") + F.col("row") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into eight shards whose row counts differ by one at most."""
    placed = assign_shards(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
