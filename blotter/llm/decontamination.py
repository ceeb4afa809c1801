"""Finding passages of benchmark items in documents, edited copies included.

Edit distance over words is turned into Hamming distance by the CGK random
walk: at each step it writes the word it stands on, and moves to the next word
if a random bit of that word says so.  After an edit, two walks under the same
bits soon fall back into step.  Each of ``REPEATS`` walks has its own bits and
its own sample of steps; two places agree when they wrote the same words there.

Walks start at every word of a document and at every word of an item, so an
item-sized window is met at any place where it is free of edits for a few
words.  A sample is compared step by step: a place is dropped as soon as no item
wrote the same.  What is left is decided by the exact edit distance between
the item and the best stretch of words around the window.

Items of fewer than ``LEAST_WORDS`` words are found only where they stand word
for word, since ordinary text holds much that is an edit away from them.

A benchmark may have any number of items.  They are dealt to blocks of bounded
size, and the documents are searched once for each block, so memory doesn't
grow with the benchmark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import named
from blotter.llm.words import mix, split_words, text_bytes, window_hashes
from blotter.session import shared_root

SIMILARITY = 0.8
REPEATS = 4
STEPS = 10
SAMPLES = 6
LEAST_WORDS = 8
BLOCK_BYTES = 8 << 20
BATCH_WORDS = 1 << 19
_FILTER_BITS = 16


def best_match(item: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Least edit distance between ``item`` and any stretch of ``words``, and where the first such stretch ends.

    The column of the distance table is kept as two bit sets of rises and falls.
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for j, word in enumerate(words, 1):
        equal = places.get(word, 0)
        level = (((equal & up) + up) ^ up) | equal | down
        rise, fall = (down | ~(level | up)) & full, up & level
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = (fall | ~(level | down | equal | rise)) & full | (fall & full), rise & (level | equal)
        if distance < best:
            best, end = distance, j
    return best, end


class BenchmarkIndex:
    """Sampled walks of all items, and the search for them in the words of documents.

    Items go by their number in ``items``; ``ids`` has the id of each, which may be null or repeat.
    """

    def __init__(self, ids: Sequence[int | None], items: Sequence[np.ndarray], similarity: float = SIMILARITY) -> None:
        self.ids, self.items, self.similarity = ids, items, similarity
        # By number of words: the sorted hashes of the short items, and their item numbers.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n in range(1, LEAST_WORDS):
            own = np.array([i for i, v in enumerate(items) if len(v) == n], dtype=np.int64)
            if len(own):
                keys = np.concatenate([window_hashes(items[i], n) for i in own])
                order = np.argsort(keys, kind="stable")
                self.short[n] = keys[order], own[order]
        walked = [v if len(v) >= LEAST_WORDS else v[:0] for v in items]
        random = np.random.default_rng(20)
        # A bit of the word hash for every step of every walk, and the steps that are compared; the first always is.
        self.bits = random.permutation(64)[: REPEATS * STEPS].reshape(REPEATS, STEPS).astype(np.uint64)
        self.samples = [[0, *random.choice(np.arange(1, STEPS), SAMPLES - 1, replace=False).tolist()] for _ in range(REPEATS)]
        symbols, where = self._joined(walked)
        self.first_words = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.first_words[(symbols[where >= 0] >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        self.keys, self.passes, self.found = [], [], []
        for r in range(REPEATS):
            filters: list[np.ndarray] = []
            at, keys = self._walk(symbols, np.flatnonzero(where >= 0), r, filters)
            order = np.argsort(keys, kind="stable")
            self.passes.append(filters)
            self.keys.append(keys[order])
            self.found.append(at[order].astype(np.int32))
        self.owners = where.astype(np.int32)
        self.begins = self._begins(walked)

    @staticmethod
    def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All words in one array, each text followed by empty places for walks that leave it; text number of each."""
        gap = np.zeros(STEPS, dtype=np.uint64)
        symbols = np.concatenate([x for t in texts for x in (t, gap)] or [gap])
        sizes = np.array([[len(t), STEPS] for t in texts], dtype=np.int64).ravel()
        owners = np.repeat(np.array([[i, -1] for i in range(len(texts))], dtype=np.int64).ravel(), sizes)
        return symbols, owners if len(texts) else np.full(STEPS, -1)

    @staticmethod
    def _begins(texts: list[np.ndarray]) -> np.ndarray:
        """Where each text begins among the joined words."""
        return np.cumsum([0, *(len(t) + STEPS for t in texts)])

    def _walk(self, symbols: np.ndarray, starts: np.ndarray, r: int, build: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Starts whose sampled steps may occur in an item, and what they wrote, hashed."""
        at, keys, k = starts, symbols[starts], 0
        for t in range(max(self.samples[r]) + 1):
            here = symbols[at]
            if t in self.samples[r][1:]:
                keys = mix(keys + here)
                low = (keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
                if build is not None:
                    build.append(np.zeros(1 << _FILTER_BITS, dtype=bool))
                    build[-1][low] = True
                else:
                    stay = self.passes[r][k][low]
                    starts, at, keys, here = starts[stay], at[stay], keys[stay], here[stay]
                k += 1
            at = at + ((here >> self.bits[r, t]) & np.uint64(1)).astype(np.int64)
        return starts, keys

    def _word_for_word(self, symbols: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text number, short item, word after it among the joined words) for the first place of each in each text."""
        for n, (keys, items) in self.short.items():
            found = window_hashes(symbols, n)
            first, after = (np.searchsorted(keys, found, side) for side in ("left", "right"))
            at = np.flatnonzero((first < after) & (owners[: len(found)] >= 0))
            for i in at[np.unique(owners[at] * len(keys) + first[at], return_index=True)[1]]:
                for item in items[first[i] : after[i]]:
                    yield int(owners[i]), int(item), int(i) + n

    def search(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(text number, item, edit distance, word after the passage) for each item found in each text."""
        symbols, owners = self._joined(texts)
        begins = self._begins(texts)
        for text, item, after in self._word_for_word(symbols, owners):
            yield text, item, 0, after - int(begins[text])
        windows = set()
        # All walks write the word they start on, so that sample is compared once for all.
        known = np.flatnonzero(self.first_words[(symbols >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] & (owners >= 0))
        for r in range(REPEATS):
            starts, keys = self._walk(symbols, known, r)
            first, after = (np.searchsorted(self.keys[r], keys, side) for side in ("left", "right"))
            for i in np.flatnonzero(first < after):
                text, at = int(owners[starts[i]]), self.found[r][first[i] : after[i]]
                own = self.owners[at]
                begin = starts[i] - begins[text] - (at - self.begins[own])
                windows.update((text, item, b) for item, b in zip(own.tolist(), begin.tolist(), strict=True))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        done: dict[tuple[int, int], int] = {}
        for text, item, start in sorted(windows):
            words = self.items[item].tolist()
            slack = int((1 - self.similarity) * len(words) + 1e-9)
            # Windows that begin within the slack of one already compared lie in the stretch compared then.
            if start <= done.get((text, item), -(10**9)):
                continue
            done[text, item] = start + slack
            begin = max(0, start - slack)
            around = texts[text][begin : start + len(words) + 3 * slack].tolist()
            if sum(map({*around}.__contains__, words)) < len(words) - slack:
                continue  # each item word that is missing costs an edit
            distance, end = best_match(words, around)
            if distance <= slack and distance < best.get((text, item), (slack + 1,))[0]:
                best[text, item] = distance, begin + end
        for (text, item), (distance, end) in best.items():
            yield text, item, distance, end


def benchmark_indexes(
    benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", similarity: float = SIMILARITY
) -> tuple[int, Iterator[BenchmarkIndex]]:
    """The number of blocks of a benchmark table, and their indexes, each built when it is asked for.

    A block holds about ``BLOCK_BYTES`` of text.  Every text counts, also without an id or under an id that repeats;
    only equal rows are one item, and texts without words are none.
    """
    items = benchmark.select(named(item_col).cast("long").alias("i"), named(text_col).cast("string").alias("t"))
    items = items.where("t is not null").distinct()
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1

    def build(block: int) -> BenchmarkIndex:
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).collect()
        return BenchmarkIndex([r.i for r in rows], [split_words(r.t.encode(), lower=True).hashes for r in rows], similarity)

    return blocks, map(build, range(blocks))


def _search(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """What ``_text`` of each document holds of one block of items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size, rows = batch["_id"].to_pylist(), [], 0, []
            for i, raw in enumerate(text_bytes(batch["_text"])):
                texts.append(split_words(raw, lower=True).hashes)
                size += len(texts[-1])
                if size >= BATCH_WORDS or i == len(ids) - 1:
                    begin = i + 1 - len(texts)
                    for text, item, distance, end in index.search(texts):
                        rows.append({"_id": ids[begin + text], "item_id": index.ids[item], "distance": distance,
                                     "first_word": max(0, end - len(index.items[item])), "last_word": end - 1})
                    texts, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [(c, pa.int64()) for c in ("_id", "item_id", "distance", "first_word", "last_word")]))

    return docs.mapInArrow(run, "_id long, item_id long, distance long, first_word long, last_word long")


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """A row for each document and each item of ``benchmark`` (``item_id``, ``text``) that it holds to at least ``similarity``.

    Items of fewer than ``LEAST_WORDS`` words must stand in it word for word.

    Columns: the document's id, ``item_id``, ``distance`` (word edits),
    ``first_word`` (about) and ``last_word`` of the closest passage.  Null and
    empty texts hold nothing.
    """
    texts = docs.select(named(id_col).cast("long").alias("_id"), named(text_col).cast("string").alias("_text"))
    blocks, indexes = benchmark_indexes(benchmark, similarity=similarity)
    found = (_search(texts, index) for index in indexes)
    if blocks > 1:
        # Stored block by block, so that only one index is held at a time.
        shared_root(docs.sparkSession)
        found = (part.checkpoint() for part in found)
    return reduce(DataFrame.union, found).withColumnRenamed("_id", id_col)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return find_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
