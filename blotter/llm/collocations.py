"""Phrases whose words occur together more often than apart, for each language of a corpus.

Phrase counts come from a suffix tree of words, cut off at the depth of the
longest phrase and never held in one place.  First words are put into groups
by how often they occur, so that a group's part of the tree fits a memory
budget.  Each task builds small subtrees of its texts, which are merged group
by group; the number of times a phrase occurs is the total of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import named
from blotter.llm.words import mix, split_words
from blotter.session import run_folder

PHRASES = 2000
LEAST = 10
GROUP_SUFFIXES = 2_000_000
SLICE_BYTES = 8 << 20
_BUCKET_BITS = 12

# Upper case becomes lower case, tab a blank, and signs that end a phrase a line break.
_SIGNS = bytes(range(65, 91)) + b"\t" + b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_SIGNS, bytes(range(97, 123)) + b" " + b"\n" * 10)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Language and joined texts of slices of the rows, ready to be split into words."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        size = 0
        for lang, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary())):
            raw = text.as_py()
            if raw:
                held.setdefault(lang.as_py(), []).append(raw)
                size += len(raw)
            if size > SLICE_BYTES:
                yield from ((name, b"\n".join(parts).translate(_PLAIN)) for name, parts in held.items())
                held, size = {}, 0
        yield from ((name, b"\n".join(parts).translate(_PLAIN)) for name, parts in held.items())


def _hashed(lang: str, raw: bytes):
    """Hashes of all words, which differ between languages, and the words' places."""
    words = split_words(raw)
    # 0 stands for no word.
    return np.maximum(mix(words.hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang))), np.uint64(1)), words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, raw in _texts(batches):
        keys, words = _hashed(lang, raw)
        found, at, times = np.unique(keys, return_index=True, return_counts=True)
        texts = [raw[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        columns = {"key": found.view(np.int64), "lang": pa.repeat(lang, len(found)), "word": texts, "times": times}
        yield pa.RecordBatch.from_pydict(columns)


def plan_groups(sizes: dict[int, int], limit: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of each bucket of first words.

    Neighbouring buckets share a group up to ``limit`` suffixes; a bucket above it is dealt out to several by what follows.
    """
    first, parts = np.zeros(1 << _BUCKET_BITS, dtype=np.int64), np.ones(1 << _BUCKET_BITS, dtype=np.int64)
    group, held = 0, 0
    for bucket in range(1 << _BUCKET_BITS):
        size = sizes.get(bucket, 0)
        if held and held + size > limit:
            group, held = group + 1, 0
        first[bucket], parts[bucket], held = group, -(-size // limit) or 1, held + size
        if parts[bucket] > 1:
            group, held = group + parts[bucket], 0
    return first, parts


class Subtree:
    """Distinct suffixes of up to three words, in order, with how often each occurs."""

    def __init__(self, words: np.ndarray, times: np.ndarray) -> None:
        """``words`` has one row for each place in a phrase; 0 after its last word."""
        order = np.lexsort(words[::-1])
        words, times = words[:, order], times[order]
        changes = np.ones(words.shape, dtype=bool)
        np.logical_or.accumulate(words[:, 1:] != words[:, :-1], axis=0, out=changes[:, 1:])
        leaves = np.flatnonzero(changes[-1])
        self.words, self.changes = words[:, leaves], changes[:, leaves]
        self.times = np.add.reduceat(times, leaves) if len(leaves) else times

    def pack(self) -> list[bytes]:
        """Each word once below its parent, where it begins, and the leaf totals."""
        inner = [self.words[i][self.changes[i]].tobytes() for i in range(len(self.words))]
        return [b"".join(inner), np.packbits(self.changes).tobytes(), self.times.astype(np.uint32).tobytes()]

    @staticmethod
    def unpack(words: bytes, changes: bytes, times: bytes) -> tuple[np.ndarray, np.ndarray]:
        count = np.frombuffer(times, dtype=np.uint32).astype(np.int64)
        begins = np.unpackbits(np.frombuffer(changes, dtype=np.uint8), count=3 * len(count)).reshape(3, -1)
        at = np.cumsum(begins, dtype=np.int64).reshape(3, -1) - 1
        return np.frombuffer(words, dtype=np.uint64)[at], count

    def nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of ``depth`` words and how often each occurs: the total of its leaves."""
        begins = np.flatnonzero(self.changes[depth - 1])
        total = np.add.reduceat(self.times, begins) if len(begins) else self.times
        whole = self.words[depth - 1][begins] != 0
        return self.words[:depth, begins[whole]], total[whole]


def _grow(first: np.ndarray, parts: np.ndarray):
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, raw in _texts(batches):
            keys, words = _hashed(lang, raw)
            if not len(keys):
                continue
            piece = np.searchsorted(np.flatnonzero(np.frombuffer(raw, dtype=np.uint8) == 10), words.starts)
            rows = np.zeros((3, len(keys)), dtype=np.uint64)
            rows[0] = keys
            for i in (1, 2):
                rows[i, :-i] = np.where(piece[i:] == piece[:-i], keys[i:], np.uint64(0))
            bucket = (keys >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
            follows = mix(rows[1] + mix(rows[2])) >> np.uint64(1)
            group = first[bucket] + follows.astype(np.int64) % parts[bucket]
            order = np.argsort(group, kind="stable")
            names, begins = np.unique(group[order], return_index=True)
            packed = [Subtree(rows[:, at], np.ones(len(at), dtype=np.int64)).pack() for at in np.split(order, begins[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), *(pa.array(c, pa.binary()) for c in zip(*packed))], names=["group", "words", "changes", "times"]
            )

    return grow


def _merge(least: int, shared: frozenset[int]):
    def merge(table: pa.Table) -> pa.Table:
        parts = [Subtree.unpack(*row) for row in zip(*(table.column(c).to_pylist() for c in ("words", "changes", "times")))]
        tree = Subtree(np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts]))
        found = []
        for depth in (2, 3):
            words, times = tree.nodes(depth)
            # Leaves of a divided prefix are whole in their group, but a pair of words may go on elsewhere.
            if depth == 3 or table.column("group")[0].as_py() not in shared:
                words, times = words[:, times >= least], times[times >= least]
            third = words[2] if depth == 3 else np.zeros(len(times), dtype=np.uint64)
            found.append(pa.table({"one": words[0].view(np.int64), "two": words[1].view(np.int64), "three": third.view(np.int64), "times": times}))
        return pa.concat_tables(found)

    return merge


def count_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST, limit: int = GROUP_SUFFIXES) -> DataFrame:
    """All phrases of two and three words that occur at least ``least`` times, as word keys ``one``, ``two`` and ``three`` (or 0), with ``a``.

    ``docs`` has columns ``lang`` and ``text``, ``words`` the keys and counts of all words in them.
    """
    bucket = F.shiftrightunsigned("key", 64 - _BUCKET_BITS)
    sizes = {r.bucket: r.size for r in words.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("size")).collect()}
    first, parts = plan_groups(sizes, limit)
    shared = frozenset(int(g) for b in np.flatnonzero(parts > 1) for g in range(first[b], first[b] + parts[b]))
    trees = docs.mapInArrow(_grow(first, parts), "group long, words binary, changes binary, times binary")
    counts = trees.groupBy("group").applyInArrow(_merge(least, shared), "one long, two long, three long, times long")
    return counts.groupBy("one", "two", "three").agg(F.sum("times").alias("a")).where(F.col("a") >= least)


def rank_phrases(spark: SparkSession, docs: DataFrame, top: int = PHRASES, least: int = LEAST, text_col: str = "text", lang_col: str = "lang",
                 limit: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of two or three words in each language, by how much more often their parts occur together than apart.

    Texts are split at sentence signs and line breaks, then at blanks; A-Z count as a-z.  A phrase that occurs ``a`` times
    and is cut into parts with ``l`` and ``r`` occurrences scores floor(1000000 a a / (l r)); its lowest cut counts.  A pair
    is left out if some phrase of three words around it is at least half as frequent.  A null language is ``und``, null
    texts are empty, and other columns are ignored.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    folder = run_folder(spark, "phrases")
    docs = docs.select(F.coalesce(named(lang_col), F.lit("und")).alias("lang"), named(text_col).cast("string").alias("text"))
    counted = docs.mapInArrow(_count_words, "key long, lang string, word string, times long")
    counted.groupBy("key", "lang", "word").agg(F.sum("times").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    count_phrases(docs, words, least, limit).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")

    pairs, triples = phrases.where("three = 0").drop("three"), phrases.where("three != 0")
    around = triples.select("one", "two", "a").union(triples.select(F.col("two").alias("one"), F.col("three").alias("two"), "a"))
    around = around.groupBy("one", "two").agg(F.max("a").alias("longer"))
    kept = pairs.join(around, ["one", "two"], "left").where("longer is null or 100 * longer < 50 * a").drop("longer")

    known = words.where(F.col("n") >= least)

    def word(place: str) -> DataFrame:
        return known.select("lang", F.col("key").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"))

    def cut(after: int, left: str, right: str):
        product = F.expr(f"cast({left} as decimal(19, 0)) * cast({right} as decimal(19, 0))")
        both = F.expr("1000000 * cast(a as decimal(19, 0)) * cast(a as decimal(19, 0))")
        score = F.call_function("div", both, product)
        return F.struct(score.alias("score"), F.lit(after).alias("after"), F.col(left).alias("l"), F.col(right).alias("r"))

    kept = kept.join(word("one"), "one").join(word("two").drop("lang"), "two")
    kept = kept.select("lang", F.concat_ws(" ", "one_word", "two_word").alias("phrase"), "a", cut(1, "one_n", "two_n").alias("cut"))
    starts, ends = pairs.withColumnRenamed("a", "starts"), pairs.toDF("two", "three", "ends")
    longer = triples.join(starts, ["one", "two"]).join(ends, ["two", "three"])
    longer = longer.join(word("one"), "one").join(word("two").drop("lang"), "two").join(word("three").drop("lang"), "three")
    longer = longer.select(
        "lang",
        F.concat_ws(" ", "one_word", "two_word", "three_word").alias("phrase"),
        "a",
        F.array_min(F.array(cut(1, "one_n", "ends"), cut(2, "starts", "three_n"))).alias("cut"),
    )
    scored = kept.union(longer).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The best of each part of a language are found first, so that no task orders all of its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return rank_phrases(spark, spark.read.parquet(f"{root}/documents.parquet"))
