"""How the tokens of two tokenizers line up on the same texts, and which pairs of tokens belong together.

Two token lists of one text are compared by the bytes where their tokens end.
Ends that both share cut the lists into groups, and within a group every two
tokens whose byte ranges overlap are linked.  Counted over a whole corpus, the
links show which token of one vocabulary stands for which of the other.

Neither tokenizer joins a blank to what stands before it, so texts are cut
there, and every distinct stretch of a slice of texts is aligned once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.byte_bpe import ODD_BLANK, RANK_FILE, SPLIT_PATTERN
from blotter.llm.tables import named
from blotter.session import run_folder

PIECE_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 2 << 20
PART = 10_000
KNOWN_PAIRS = 1 << 20
_STRIDE = 32

# A blank, or the start of a text, before white space or the end.  Such texts aren't cut at their blanks.
ODD_START_OR_BLANK = ODD_BLANK.replace(" ", "(^| )", 1)


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE (lines of a rank file) and a piece model, by the contents of their files."""

    ranks: bytes
    pieces: bytes

    @classmethod
    def read(cls, rank_path: str, piece_path: str) -> TokenizerPair:
        with open(rank_path, "rb") as ranks, open(piece_path, "rb") as pieces:
            return cls(ranks.read(), pieces.read())


class _Loaded:
    """Both tokenizers in a worker process, with the bytes of each token."""

    def __init__(self, files: TokenizerPair) -> None:
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, files.ranks.splitlines()))}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.a_sizes[[*ranks.values()]] = [*map(len, ranks)]
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.vocab_size())
        ]
        if any(b" " in token.lstrip(b" ") for token in self.b_bytes):
            raise ValueError("the piece model has pieces that go on after a blank, so texts can't be cut there")
        self.b_sizes = np.array([*map(len, self.b_bytes)], dtype=np.int64)
        # Each id as it is written inside and at the end of a group.
        self.a_shown, self.b_shown = (
            pa.array([f"{i}{sign}" for i in range(len(sizes)) for sign in signs]) for sizes, signs in ((self.a_sizes, ",|"), (self.b_sizes, ",;"))
        )

    def encode(self, stretches: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of each stretch, led by a blank, by both tokenizers, their bounds, and which stretches are not given back byte for byte.

        An empty stretch, or one that is not given back, has no ids.
        """
        # Lists of Python numbers take much memory, so they are made for a part at a time.
        parts = [self._encode_part(stretches[i : i + PART]) for i in range(0, max(1, len(stretches)), PART)]
        a, a_times, b, b_times, lost = (np.concatenate(x) for x in zip(*parts))
        return [a, b], [np.concatenate([[0], np.cumsum(times)]) for times in (a_times, b_times)], lost

    def _encode_part(self, stretches: list[str]) -> tuple[np.ndarray, ...]:
        """For each tokenizer its ids and their number by stretch, then which stretches are lost."""
        led = [f" {text}" if text else "" for text in stretches]
        raws = [text.encode() for text in led]
        sizes = np.fromiter(map(len, raws), np.int64, len(raws))
        # The first tokenizer merges bytes, so it gives every text back, and it cuts before a blank that white space doesn't follow.
        # Stretches are thus encoded as one text, up to the next one that begins with white space.
        cuts = [0, *(i for i, text in enumerate(stretches) if i and text[:1].isspace()), len(stretches)]
        a = np.concatenate([self.a.encode_to_numpy("".join(led[i:j]), disallowed_special=()) for i, j in zip(cuts, cuts[1:])]).astype(np.int64)
        a_times = np.diff(np.searchsorted(np.cumsum(self.a_sizes[a]), np.cumsum(sizes), side="right"), prepend=0)

        lists = self.b.encode(stretches, num_threads=1)
        b_times = np.fromiter(map(len, lists), np.int64, len(lists))
        b = np.fromiter(chain.from_iterable(lists), np.int64, b_times.sum())
        ends = np.concatenate([[0], np.cumsum(self.b_sizes[b])])[np.cumsum(b_times)].tolist()
        given = b"".join(map(self.b_bytes.__getitem__, b.tolist()))
        lost = np.array([given[i:j] != text for i, j, text in zip([0, *ends], ends, raws)], dtype=bool)
        return a[np.repeat(~lost, a_times)], np.where(lost, 0, a_times), b[np.repeat(~lost, b_times)], np.where(lost, 0, b_times), lost


@lru_cache(maxsize=1)
def _load(files: TokenizerPair) -> _Loaded:
    return _Loaded(files)


def gallop(ends: np.ndarray, longer: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of ``ends``, the first index from ``start`` on where ``longer`` is no less.

    The step doubles until it reaches far enough; a binary search ends in its last stretch.  All searches run side by side.
    """
    low, high = start.copy(), start.copy()
    seeking, step = np.arange(len(ends)), 1
    while len(seeking):
        seeking = seeking[longer[np.minimum(high[seeking], len(longer) - 1)] < ends[seeking]]
        low[seeking] = high[seeking] + 1
        high[seeking] += step
        step *= 2
    np.minimum(high, len(longer) - 1, out=high)
    seeking = np.flatnonzero(low < high)
    while len(seeking):
        middle = (low[seeking] + high[seeking]) // 2
        short = longer[middle] < ends[seeking]
        low[seeking[short]] = middle[short] + 1
        high[seeking[~short]] = middle[~short]
        seeking = seeking[low[seeking] < high[seeking]]
    return low


def reach(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """``gallop`` for all of an ascending list.  Every 32nd end is searched first, and the others start from there."""
    posts = gallop(shorter[::_STRIDE], longer, np.zeros(-(-len(shorter) // _STRIDE), dtype=np.int64))
    return gallop(shorter, longer, np.repeat(posts, _STRIDE)[: len(shorter)])


@dataclass(frozen=True)
class Alignment:
    """Token lists of several texts, one after the other: linked tokens, and the last tokens of each group, by index."""

    a_linked: np.ndarray
    b_linked: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray

    @classmethod
    def of(cls, a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
        """From the bytes where tokens end; both lists end at the same byte."""
        swapped = len(a_ends) > len(b_ends)
        shorter, longer = (b_ends, a_ends) if swapped else (a_ends, b_ends)
        at = reach(shorter, longer)
        common = longer[at] == shorter if len(shorter) else np.empty(0, dtype=bool)
        # A token overlaps those from after the last end before it up to the first end not before its own.
        after = at + common
        first = np.concatenate([[0], after[:-1]]).astype(np.int64)[: len(at)]
        times = at - first + 1
        left = np.repeat(np.arange(len(at)), times)
        right = np.arange(len(left)) + np.repeat(first - np.cumsum(times) + times, times)
        pairs = (left, right, np.flatnonzero(common), at[common])
        return cls(pairs[1], pairs[0], pairs[3], pairs[2]) if swapped else cls(*pairs)

    def order(self, n_a: int, n_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where each token stands when every group lists its first tokens, then its second ones, and which end their part of a group."""
        found = []
        for n, own, other, behind in ((n_a, self.a_last, self.b_last, 0), (n_b, self.b_last, self.a_last, 1)):
            last = np.zeros(n, dtype=np.int64)
            last[own] = 1
            group = np.cumsum(last) - last
            found += [np.arange(n) + np.concatenate([[0], other + 1])[group + behind], last]
        return tuple(found)


class _Slice:
    """Some texts as codes of their distinct stretches, with the alignment of each stretch."""

    def __init__(self, rows: pa.RecordBatch, both: _Loaded) -> None:
        self.both = both
        self.ids = rows.column(0)
        texts = rows.column(1).fill_null("")
        odd = pc.match_substring_regex(texts, ODD_START_OR_BLANK)
        stretches = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        coded = stretches.flatten().dictionary_encode()
        self.codes, self.bounds = coded.indices.to_numpy().astype(np.int64), stretches.offsets.to_numpy()
        # A text with odd blanks, or that begins with one, is a stretch of its own.
        whole = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        self.codes[self.bounds[whole]] = len(coded.dictionary) + np.arange(len(whole))
        (self.a, self.b), (self.a_bounds, self.b_bounds), lost = both.encode(coded.dictionary.to_pylist() + texts.take(pa.array(whole)).to_pylist())
        self.kept = ~np.logical_or.reduceat(lost[self.codes], self.bounds[:-1])
        self.found = Alignment.of(np.cumsum(both.a_sizes[self.a]), np.cumsum(both.b_sizes[self.b]))
        self.pairs = self.a[self.found.a_linked] * len(both.b_bytes) + self.b[self.found.b_linked]
        self.owner = np.searchsorted(self.a_bounds, self.found.a_linked, side="right") - 1

    @classmethod
    def all(cls, batches: Iterator[pa.RecordBatch], both: _Loaded) -> Iterator[_Slice]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)) // SLICE_BYTES
            cuts = np.flatnonzero(np.diff(sizes, prepend=-1)).tolist() + [batch.num_rows]
            for i, j in zip(cuts, cuts[1:]):
                yield cls(batch.slice(i, j - i), both)
                pa.default_memory_pool().release_unused()

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs and how often they are linked in the texts."""
        used = np.repeat(self.kept, np.diff(self.bounds))
        times = np.bincount(self.codes[used], minlength=len(self.a_bounds) - 1)[self.owner]
        order = np.argsort(self.pairs[times > 0])
        pairs, times = self.pairs[times > 0][order], times[times > 0][order]
        begins = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pairs[begins], np.add.reduceat(times, begins) if len(begins) else times

    def by_text(self, per_stretch: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_stretch[self.codes], self.bounds[:-1]) * self.kept

    def by_stretch(self, per_link: np.ndarray) -> np.ndarray:
        ends = np.searchsorted(self.owner, np.arange(len(self.a_bounds)))
        return np.diff(np.concatenate([[0], np.cumsum(per_link)])[ends])

    def groups(self) -> pa.Array:
        """The groups of each text, as in ``1,2|7;3|8,9``."""
        a_at, a_last, b_at, b_last = self.found.order(len(self.a), len(self.b))
        words = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        words[a_at] = self.a * 2 + a_last
        words[b_at] = self.b * 2 + b_last + len(self.both.a_shown)
        shown = pa.chunked_array([self.both.a_shown, self.both.b_shown]).combine_chunks().take(pa.array(words))
        by_stretch = pc.binary_join(pa.ListArray.from_arrays(pa.array(self.a_bounds + self.b_bounds, pa.int32()), shown), "")
        by_text = pc.binary_join(pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), by_stretch.take(pa.array(self.codes))), "")
        return pc.if_else(pa.array(self.kept), pc.ascii_rtrim(by_text, ";"), "")

    def lists(self, per_link: np.ndarray, chosen: np.ndarray) -> pa.ListArray:
        """For each text, the values of all its chosen links."""
        ends = np.concatenate([[0], np.cumsum(self.by_stretch(chosen))])
        every = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(per_link[chosen])).take(pa.array(self.codes))
        rows = pa.ListArray.from_arrays(every.offsets.take(pa.array(self.bounds)), every.values)
        return pc.if_else(pa.array(self.kept), rows, pa.scalar([], rows.type))


def _counted(files: TokenizerPair):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _Slice.all(batches, _load(files)):
            yield pa.RecordBatch.from_arrays([*map(pa.array, part.pair_counts())], names=["pair", "times"])

    return count


def _scored(files: TokenizerPair, known):
    """Sums over each text's links.  Links whose pair is not in the broadcast table are returned by pair, to be joined."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for part in _Slice.all(batches, _load(files)):
            at = np.searchsorted(pairs, part.pairs)
            hit = pairs[at] == part.pairs
            group_ends = np.searchsorted(part.found.a_last, part.a_bounds)
            sums = {
                "n_a": np.diff(part.a_bounds),
                "n_b": np.diff(part.b_bounds),
                "n_groups": np.diff(group_ends),
                "n_links": part.by_stretch(np.ones(len(at), dtype=np.int64)),
                "n_best": part.by_stretch(np.where(hit, best[at], 0)),
                "count_sum": part.by_stretch(np.where(hit, counts[at], 0)),
            }
            columns = {name: part.by_text(values) for name, values in sums.items()}
            yield pa.RecordBatch.from_pydict({"id": part.ids, **columns, "groups": part.groups(), "others": part.lists(part.pairs, ~hit)})

    return score


def align_documents(
    spark: SparkSession, docs: DataFrame, files: TokenizerPair, id_col: str = "doc_id", text_col: str = "text", known_pairs: int = KNOWN_PAIRS
) -> DataFrame:
    """Alignment of both token lists of every document, with figures on how common its links are in the corpus.

    Texts are encoded without special tokens and led by a blank.  A text that is null or empty, or that a tokenizer does not
    give back byte for byte, has no tokens.  Documents are told apart by row, so ids may repeat or be null; other columns
    are ignored.

    Returns ``id_col`` and longs ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the
    most frequent one of its second token, ties included) and ``count_sum`` (sum of the corpus counts of all links), and
    ``groups``, the ids of each group as in ``1,2|7;3|8,9``.

    Pairs that occur most, at most ``known_pairs`` of them, are sent to every task; all others are joined.
    """
    folder = run_folder(spark, "alignment")
    texts = docs.select(named(id_col).cast("long").alias("id"), named(text_col).cast("string").alias("text"))
    pair_times = texts.mapInArrow(_counted(files), "pair long, times long")
    width = _load(files).b.vocab_size()
    pair_times.groupBy("pair").agg(F.sum("times").alias("n")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    # One row for each token of the second vocabulary.
    best = pairs.groupBy((F.col("pair") % width).alias("b")).agg(F.max("n").alias("most"))
    least = _least_count(pairs, known_pairs)
    marked = pairs.where(F.col("n") >= least).join(F.broadcast(best), F.col("pair") % width == F.col("b"))
    table = marked.select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")).toArrow().sort_by("pair")
    # The last entry is no pair; it ends every search.
    known = spark.sparkContext.broadcast(tuple(np.append(table.column(c).to_numpy(), end) for c, end in (("pair", 1 << 62), ("n", 0), ("best", 0))))

    figures = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    scored = texts.mapInArrow(_scored(files, known), f"id long, {figures}, groups string, others array<long>")
    scored.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    rare = scored.select("row", F.explode("others").alias("pair")).join(pairs.where(F.col("n") < least), "pair")
    rare = rare.join(F.broadcast(best), F.col("pair") % width == F.col("b"))
    sums = rare.groupBy("row").agg(F.sum("n").alias("more"), F.count_if(F.col("n") == F.col("most")).alias("more_best"))
    return scored.join(sums, "row", "left").select(
        F.col("id").alias(id_col),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups",
    )


def _least_count(pairs: DataFrame, limit: int) -> int:
    """The least power of two that at most ``limit`` pairs reach with their count."""
    by_size = pairs.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 1 << 62
    for r in by_size:
        total += r["count"]
        if total > limit:
            break
        least = 1 << r.power
    return least


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level BPE and a piece vocabulary on all documents, with a hash of the groups (or an empty text without tokens).

    ``tokenizers`` is the folder with both files, by default the one named by TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = TokenizerPair.read(os.path.join(folder, RANK_FILE), os.path.join(folder, PIECE_FILE))
    done = align_documents(spark, spark.read.parquet(f"{root}/documents.parquet"), files)
    hashed = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return done.withColumn("groups_sha256", hashed).drop("groups")
