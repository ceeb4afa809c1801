"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets.

1. Every text becomes a set of word shingles.  ``bands * rows`` permutations
   give its minima; each band of minima is hashed to a candidate key, and the
   lowest ``bits`` bits of every minimum are packed into a signature.
2. Equal sets are linked at once and go on as one.  Sets sharing a band key are
   tied to the smallest id with that key, and the ties are joined to clusters.
3. Every member is compared with its cluster's smallest id, the pivot.  In a
   large group of copies this settles nearly all members with one link each.
4. Members that the pivot leaves open are compared with all others of their
   cluster, in blocks of bounded size.  Counts of differing signature bits,
   corrected for chance collisions, rule out what is far below the threshold;
   the rest is decided on the full sets.  A block returns a spanning forest of
   its links, never all pairs.
5. The links give the components.

With 50 bands of 6 rows a pair at similarity 0.8 shares no key with a
probability of about 3 in 10 million, and less above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import named
from blotter.llm.words import mix, shingle_set, split_words, text_bytes
from blotter.operators.components import connected_components
from blotter.session import shared_root

BLOCK_SHINGLES = 1 << 20


@dataclass(frozen=True)
class MinHash:
    """How texts are compared: shingle length, least similarity in percent, bands, rows in a band, bits kept."""

    shingle: int = 5
    percent: int = 80
    bands: int = 50
    rows: int = 6
    bits: int = 2

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        seeds = mix(np.arange(1, 2 * self.bands * self.rows + 1, dtype=np.uint64)).astype(np.uint32)
        return seeds[::2, None] | np.uint32(1), seeds[1::2, None]

    def shingles(self, raw: bytes) -> np.ndarray:
        return shingle_set(split_words(raw, lower=True).hashes, self.shingle)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """The least value of a non-empty set under each permutation of 32-bit hashes."""
        factor, shift = self._permutations
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(factor), 0xFFFFFFFF, dtype=np.uint32)
        for at in range(0, len(values), 512):
            np.minimum(least, (values[at : at + 512] * factor + shift).min(axis=1), out=least)
        return least

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in minima.reshape(self.bands, self.rows).T:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
        return keys.view(np.int64)

    def signature(self, minima: np.ndarray) -> bytes:
        """The lowest bits of all minima, one plane of packed bits after the other."""
        return b"".join(np.packbits((minima >> np.uint32(b)) & np.uint32(1)).tobytes() for b in range(self.bits))

    def estimate(self, one: np.ndarray, many: np.ndarray) -> np.ndarray:
        """Similarity of a signature to each row of ``many``, corrected for minima that agree by chance."""
        planes = (one ^ many).reshape(len(many), self.bits, -1)
        differ = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        chance = 0.5**self.bits
        return (1 - differ / (self.bands * self.rows) - chance) / (1 - chance)

    @property
    def least_estimate(self) -> float:
        """Six standard errors below the threshold."""
        chance = 0.5**self.bits
        agree = chance + (1 - chance) * self.percent / 100
        return self.percent / 100 - 6 * (agree * (1 - agree) / (self.bands * self.rows)) ** 0.5 / (1 - chance)

    def linked(self, common, size_a, size_b):
        return 100 * common >= self.percent * (size_a + size_b - common)


def _sign(how: MinHash):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, raw in zip(batch["_id"].to_pylist(), text_bytes(batch["_text"]), strict=True):
                found = how.shingles(raw)
                row = {"_id": key, "n_shingles": len(found)}
                if len(found):
                    minima = how.minima(found)
                    row |= {"digest": blake2b(found.tobytes(), digest_size=16).digest(),
                            "signature": how.signature(minima), "bands": how.band_keys(minima)}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))]))

    return run


def _against_pivot(how: MinHash):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot = None, None
        for batch in batches:
            settled, sizes = [], []
            for raw, other in zip(text_bytes(batch["text"]), text_bytes(batch["pivot_text"]), strict=True):
                if other != last:
                    last, pivot = other, how.shingles(other)
                own = how.shingles(raw)
                common = len(np.intersect1d(own, pivot, assume_unique=True))
                settled.append(bool(how.linked(common, len(own), len(pivot))))
                sizes.append(len(own))
            yield pa.RecordBatch.from_arrays(
                [batch["cluster"], batch["id"], batch["signature"], batch["text"], pa.array(settled), pa.array(sizes, pa.int64())],
                names=["cluster", "id", "signature", "text", "settled", "size"])

    return run


class _Forest:
    """Union-find that keeps the links which joined two trees."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}
        self.links: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        while (y := self.up.get(x, x)) != x:
            self.up[x] = self.up.get(y, y)
            x = y
        return x

    def link(self, a: int, b: int) -> None:
        ra, rb = self.root(a), self.root(b)
        if ra != rb:
            self.up[ra] = rb
            self.links.append((a, b))


def _within_block(how: MinHash):
    """Links between the open members marked ``asks`` and the other rows of one block."""

    def run(table: pa.Table) -> pa.Table:
        ids = np.array(table["id"].to_pylist(), dtype=np.int64)
        asks = table["asks"].to_numpy(zero_copy_only=False)
        sets = [how.shingles(raw) for raw in text_bytes(table["text"])]
        signs = np.stack([np.frombuffer(x.as_py(), dtype=np.uint8) for x in table["signature"]])
        pivot, settled = table["cluster"][0].as_py(), table["settled"].to_numpy(zero_copy_only=False)
        members = np.flatnonzero(~asks)
        owner = np.repeat(np.arange(len(members)), [len(sets[m]) for m in members])
        shingles = np.concatenate([np.empty(0, dtype=np.uint64), *(sets[m] for m in members)])
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        sizes, forest = np.array([len(sets[m]) for m in members]), _Forest()
        for q in np.flatnonzero(asks) if len(members) else ():
            near = (how.estimate(signs[q], signs[members]) >= how.least_estimate) & (ids[members] != ids[q])
            if not near.any():
                continue
            first, after = (np.searchsorted(shingles, sets[q], side) for side in ("left", "right"))
            width = after - first
            at = np.repeat(first - np.r_[0, np.cumsum(width)[:-1]], width) + np.arange(width.sum())
            common = np.bincount(owner[at], minlength=len(members))
            for m in members[near & how.linked(common, len(sets[q]), sizes)]:
                forest.link(int(ids[q]), pivot if settled[m] else int(ids[m]))
        return pa.table({"a": pa.array([a for a, _ in forest.links], pa.int64()), "b": pa.array([b for _, b in forest.links], pa.int64())})

    return run


def _blocks(shingles: Column) -> Column:
    return F.ceil(shingles / BLOCK_SHINGLES).cast("int")


def _place(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")


def _numbers(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _links(distinct: DataFrame, texts: DataFrame, how: MinHash) -> DataFrame:
    """Confirmed links (``a``, ``b``) that connect the distinct sets as all their links would."""
    keyed = distinct.select("_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("_id").alias("hub"), F.max("_id").alias("last")).where("hub < last")
    ties = keyed.join(shared, "band").where("_id > hub").select(F.col("_id").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(ties)
    marked = distinct.join(clusters, distinct["_id"] == clusters["node"]).select("_id", "component", "signature")
    members = (
        texts.join(marked, "_id")
        .select(F.col("component").alias("cluster"), F.col("_id").alias("id"), "signature", F.col("_text").alias("text"))
        .checkpoint()
    )
    pivots = members.where("id = cluster").select("cluster", F.col("text").alias("pivot_text"))
    tested = members.join(pivots, "cluster").mapInArrow(
        _against_pivot(how), "cluster long, id long, signature binary, text string, settled boolean, size long"
    ).checkpoint()

    is_open = ~F.col("settled")
    left = (
        tested.where("id <> cluster")
        .groupBy("cluster")
        .agg(
            _blocks(F.sum("size")).alias("blocks"),
            _blocks(F.sum(F.when(is_open, F.col("size")))).alias("ask_blocks"),
            F.count(F.lit(1)).alias("others"),
        )
        .where("ask_blocks > 0 and others > 1")
    )
    answering = F.transform(_numbers("ask_blocks"), lambda i: F.struct(i.alias("i"), _place("blocks").alias("j"), F.lit(False).alias("asks")))
    asking = F.transform(_numbers("blocks"), lambda j: F.struct(_place("ask_blocks").alias("i"), j.alias("j"), F.lit(True).alias("asks")))
    roles = F.when(is_open, F.concat(answering, asking)).otherwise(answering)
    blocks = tested.where("id <> cluster").join(left, "cluster").select("cluster", "id", "signature", "text", "settled", F.inline(roles))
    found = blocks.groupBy("cluster", "i", "j").applyInArrow(_within_block(how), "a long, b long")
    return tested.where("settled and id <> cluster").select(F.col("id").alias("a"), F.col("cluster").alias("b")).union(found)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: MinHash = MinHash()
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` (smallest linked id, itself included), ``kept``.

    Two documents are linked when their shingle sets reach ``how.percent``
    similarity; ``kept`` marks the document whose id is the component's.  A
    text shorter than a shingle is one shingle; an empty or null text has none
    and is linked with nothing.  Rows that repeat an id are one document: they
    are kept or not together.  A row without an id is kept, has no component
    and is linked with nothing.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(named(id_col).cast("long").alias("_id"), named(text_col).cast("string").alias("_text"))
    signed = texts.mapInArrow(
        _sign(how), "_id long, n_shingles long, digest binary, signature binary, bands array<long>"
    ).checkpoint()
    equal = signed.where("digest is not null and _id is not null").groupBy("digest").agg(F.min("_id").alias("least"))
    first = equal.select("digest", F.col("least").alias("_id"))
    distinct = signed.join(first, ["digest", "_id"], "left_semi").dropDuplicates(["digest", "_id"])
    links = _links(distinct, texts, how)
    groups = connected_components(links)
    placed = equal.join(groups, equal["least"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "least").alias("component_id")
    )
    result = signed.join(placed, "digest", "left").select(
        "_id", "n_shingles", F.when(F.col("_id").isNotNull(), F.coalesce("component_id", "_id")).alias("component_id")
    )
    kept = F.coalesce(F.col("_id") == F.col("component_id"), F.lit(True)).alias("kept")
    return result.select(F.col("_id").alias(id_col), "n_shingles", "component_id", kept)


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: MinHash = MinHash()
) -> DataFrame:
    """``docs`` without the documents that near-duplicate a kept one; all columns as they are.

    Of several rows with the same id and equal text one is kept.  Rows without an id are all kept.
    """
    gone = near_duplicate_groups(docs, id_col, text_col, how).where(~F.col("kept")).select(id_col).distinct()
    columns = [named(c) for c in docs.columns]
    has_id = named(id_col).isNotNull()
    kept = docs.where(has_id).join(gone, id_col, "left_anti").dropDuplicates([id_col, text_col])
    return kept.select(columns).union(docs.where(~has_id).select(columns))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their distinct four-word shingles."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, how=MinHash(shingle=4))
