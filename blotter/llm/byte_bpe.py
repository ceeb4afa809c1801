"""Byte-level BPE: token ids of whole texts and back, for vocabularies given as a rank file.

A text is cut into pre-tokens by the split pattern.  A minimal perfect hash
finds the id of a pre-token that is itself a token.  Any other is merged from
its bytes: the bytes form a linked list, and a heap hands out the adjacent pair
of lowest rank, leftmost first, until no pair is a token.

The split pattern always starts a pre-token at a blank that a visible sign
follows, so a batch of texts is first cut there, and every distinct stretch in
it is encoded once.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import cached_property, partial
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.perfect_hash import PerfectHash
from blotter.llm.tables import named

# How texts are cut before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CACHED = 150_000
SLICE_BYTES = 2 << 20
SLICE_TOKENS = 1 << 20

# A blank before white space or the end of the text, where no pre-token has to start.
ODD_BLANK = r" ([\t-\r\x1c-\x20\x{85}\p{Z}]|\z)"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64, a blank and the id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class _Known(dict):
    """Results by key, computed on first use.  Of older keys, only those used since the last turnover stay."""

    def __init__(self, compute, limit: int) -> None:
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


class _Merger:
    """Turns pre-tokens into the packed ids of their tokens."""

    def __init__(self, whole: PerfectHash, ids: list[int]) -> None:
        self.whole, self.ids = whole, ids
        self.single_bytes = [self._id(bytes([b])) for b in range(256)]
        # For each token, the tokens that may follow it in a merge and the rank of what they make together.
        self.joins: dict[int, dict[int, int]] = {rank: {} for rank in ids}
        for rank, token in zip(ids, whole.keys, strict=True):
            for i in range(1, len(token)):
                left, right = self._id(token[:i]), self._id(token[i:])
                if left is not None and right is not None:
                    self.joins[left][right] = rank

    def _id(self, token: bytes) -> int | None:
        at = self.whole.slot(token)
        return None if at is None else self.ids[at]

    def encode_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self._id(raw)
        return array("i", self._merge(raw) if whole is None else [whole]).tobytes()

    def _merge(self, raw: bytes) -> list[int]:
        """Ids after all merges.

        ``after`` and ``before`` link the parts left, with one more at the end that joins with none.  The heap holds
        rank and place of each pair that can merge, packed into one small number.
        """
        joins, parts, n = self.joins, [self.single_bytes[b] for b in raw], len(raw)
        bits = n.bit_length()
        heap = [rank << bits | i for i, (a, b) in enumerate(zip(parts, parts[1:])) if (rank := joins[a].get(b)) is not None]
        heapify(heap)
        parts.append(-1)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while heap:
            top = heappop(heap)
            rank, i = top >> bits, top & (1 << bits) - 1
            left, j = parts[i], after[i]
            # One of the two parts may have merged with another since.
            if left < 0 or joins[left].get(parts[j]) != rank:
                continue
            k = after[i] = after[j]
            parts[i], parts[j], before[k] = rank, -1, i
            if (new := joins[rank].get(parts[k])) is not None:
                heappush(heap, new << bits | i)
            if i and (new := joins[parts[h := before[i]]].get(rank)) is not None:
                heappush(heap, new << bits | h)
        return [p for p in parts if p >= 0]


def _pack(split, pieces: _Known, text: str) -> bytes:
    return b"".join(map(pieces.__getitem__, split(text)))


class ByteBpe:
    """Encoder and decoder of one vocabulary; every single byte must be a token.

    It is named by its contents.  A worker process keeps one instance, with its caches, for all tasks with that
    vocabulary; nothing in it refers back to it, so the next vocabulary frees its memory at once.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes, {missing[0]} the first")
        self.name = sha256(repr((pattern, sorted(ranks.items()))).encode()).hexdigest()
        self.whole = PerfectHash(ranks)
        self.ids = [ranks[key] for key in self.whole.keys]
        self.pattern = pattern

    @cached_property
    def recurring(self) -> dict[str, bytes]:
        """Packed ids of stretches that recurred in late slices of texts, by their text after the blank."""
        return {}

    @cached_property
    def pack(self) -> partial:
        """Packed ids of any text."""
        pieces = _Known(_Merger(self.whole, self.ids).encode_piece, CACHED)
        return partial(_pack, regex.compile(self.pattern).findall, pieces)

    def __reduce__(self):
        return _in_this_process, (self.name, {"name": self.name, "whole": self.whole, "ids": self.ids, "pattern": self.pattern})

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.pack(text), dtype=np.int32)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text, none for a null."""
        texts = texts.fill_null("")
        part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(texts)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(self._encode_slice(texts.slice(i, j - i)) for i, j in zip(cuts, cuts[1:]))])

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        odd = pc.match_substring_regex(texts, ODD_BLANK)
        stretches = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        bounds = stretches.offsets.to_numpy()
        coded = stretches.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().copy()
        # A text's first stretch has no blank before it; a text with odd blanks is taken whole.
        first = [(t if o else s).as_py() for t, o, s in zip(texts, odd.to_pylist(), pc.list_element(stretches, 0))]
        codes[bounds[:-1]] = np.arange(len(texts)) + len(coded.dictionary)
        times = np.bincount(codes, minlength=len(coded.dictionary)).tolist()
        known, pack = self.recurring, self.pack
        words = coded.dictionary.to_pylist()
        packed = [b"" if not n else known.get(word) or pack(" " + word) for word, n in zip(words, times)]
        if len(known) > CACHED:
            known.clear()
        known.update((word, ids) for word, ids, n in zip(words, packed, times) if n > 1)
        packed += map(pack, first)
        ends = np.cumsum([0, *map(len, packed)]) // 4
        flat = np.frombuffer(b"".join(packed), dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat).take(pa.array(codes))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(bounds)), ids.values)

    @cached_property
    def by_id(self) -> pa.BinaryArray:
        tokens = [b""] * (max(self.ids) + 1)
        for rank, token in zip(self.ids, self.whole.keys, strict=True):
            tokens[rank] = token
        return pa.array(tokens, pa.binary())

    def decode_batch(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Bytes of each list of ids, none for a null: the tokens' bytes stand one after the other, so only the rows' ends are picked."""
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), dtype=np.int64)])
        cuts = np.flatnonzero(np.diff(ends[:-1] // SLICE_TOKENS, prepend=-1)).tolist() + [len(ids)]
        flat, parts = ids.flatten(), [pa.array([], pa.binary())]
        for i, j in zip(cuts, cuts[1:]):
            tokens = self.by_id.take(flat.slice(ends[i], ends[j] - ends[i]))
            _, offsets, data = tokens.buffers()
            rows = np.frombuffer(offsets, dtype=np.int32)[ends[i : j + 1] - ends[i]] if len(tokens) else np.zeros(j - i + 1, dtype=np.int32)
            parts.append(pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(rows), data or pa.py_buffer(b"")]))
        return pa.concat_arrays(parts)


_LOADED: dict[str, ByteBpe] = {}


def _in_this_process(name: str, state: dict) -> ByteBpe:
    """The process's instance of a vocabulary sent to it; only the last one used is kept."""
    if name not in _LOADED:
        bpe = ByteBpe.__new__(ByteBpe)
        bpe.__dict__.update(state)
        _LOADED.clear()
        _LOADED[name] = bpe
    return _LOADED[name]


class _Shared:
    """A vocabulary to broadcast.

    A worker process keeps a broadcast from task to task and lets go of it with the first task that does without, so the
    caches don't take memory from the jobs that follow.
    """

    def __init__(self, bpe: ByteBpe) -> None:
        self.state = {"name": bpe.name, "whole": bpe.whole, "ids": bpe.ids, "pattern": bpe.pattern}

    @cached_property
    def bpe(self) -> ByteBpe:
        bpe = ByteBpe.__new__(ByteBpe)
        bpe.__dict__.update(self.state)
        return bpe


def encode_texts(docs: DataFrame, bpe: ByteBpe, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as an array; a null or empty text has no tokens.

    An existing column named ``ids_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_Shared(bpe))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = shared.value.bpe.encode_batch(texts)
        pa.default_memory_pool().release_unused()
        return found

    # Marked as non-deterministic so that several uses of the ids share one encoding.
    return docs.withColumn(ids_col, encode.asNondeterministic()(named(text_col)))


def decode_tokens(docs: DataFrame, bpe: ByteBpe, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each array of token ids stands for; a null array gives no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(_Shared(bpe))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        found = shared.value.bpe.decode_batch(ids)
        pa.default_memory_pool().release_unused()
        return found

    return docs.withColumn(bytes_col, decode(named(ids_col)))


def bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, hash of the ids and hash of the decoded bytes of every document.

    ``tokenizers`` is the folder with the rank file, by default the one named by TOKENIZER_DIR.
    """
    bpe = ByteBpe(read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    done = decode_tokens(encode_texts(docs, bpe), bpe)
    return done.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
