"""Removal of passages that repeat word for word across documents.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  A window
whose words also start in a document with a smaller id is a repeat, and the
words that repeats cover are cut out as maximal intervals, so the first holder
keeps the passage.  All windows are judged on the texts as given.

The windows are counted in Spark without one row per window.  Documents are
dealt into blocks by a hash; each block sends every distinct window hash once,
with its smallest holder (an id and how many hashes follow), packed by hash range.  One task per range finds the
smallest holder over all blocks and answers each block with one bit per hash.
A passage that a third of all documents share thus costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.tables import document_table, with_row
from blotter.llm.words import split_words, text_bytes, window_hashes

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20


def _windows(table: pa.Table, window: int) -> Iterator[tuple[int | None, bytes, object, np.ndarray]]:
    for key, raw in zip(table["_id"].to_pylist(), text_bytes(table["_text"]), strict=True):
        words = split_words(raw)
        yield key, raw, words, window_hashes(words.hashes, window)


def _first_holders(table: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct window hashes of a block, ascending, the number of the smallest document holding each, and all ids by number."""
    found = [(key, hashes) for key, _, _, hashes in _windows(table, window) if key is not None and len(hashes)]
    if not found:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int64)
    found.sort(key=lambda x: x[0])
    ids, number = np.unique(np.array([k for k, _ in found], dtype=np.int64), return_inverse=True)
    holders = np.repeat(number.astype(np.int32), [len(h) for _, h in found])
    every = np.concatenate([h for _, h in found])
    del found
    hashes, first = np.unique(every, return_index=True)
    return hashes, holders[first], ids


def _by_range(hashes: np.ndarray, holders: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each hash range with the positions of its entries, ordered by holder so that holders repeat in runs."""
    edges = np.searchsorted(((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32), np.arange(ranges + 1))
    for part in np.flatnonzero(np.diff(edges)):
        a, b = edges[part], edges[part + 1]
        yield int(part), a + np.argsort(holders[a:b], kind="stable")


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype=dtype) for x in column])


def _earlier_holders(table: pa.Table) -> pa.Table:
    """For one hash range: per block, a bit for each of its hashes that has a smaller holder in another block."""
    hashes = _joined(table["hashes"], np.uint64)
    order = np.argsort(hashes)
    hashes = hashes[order]
    begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    del hashes
    holders = np.repeat(_joined(table["holders"], np.int64), _joined(table["times"], np.int32))[order]
    least = np.repeat(np.minimum.reduceat(holders, begins), np.diff(begins, append=len(holders)))
    earlier = np.empty(len(order), dtype=bool)
    earlier[order] = least < holders
    ends = np.cumsum([x.as_buffer().size // 8 for x in table["hashes"]])
    bits = [np.packbits(e).tobytes() for e in np.split(earlier, ends[:-1])]
    return pa.table({"block": table["block"], "part": table["part"], "bits": pa.array(bits, pa.binary())})


def _intervals(repeat: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal runs [first, after) of words covered by the windows marked in ``repeat``."""
    at = np.flatnonzero(repeat)
    if not len(at):
        return []
    cut = np.flatnonzero(np.diff(at) > window)
    return list(zip(at[np.r_[0, cut + 1]].tolist(), (at[np.r_[cut, len(at) - 1]] + window).tolist(), strict=True))


def _cut(raw: bytes, words, spans: list[tuple[int, int]]) -> bytes:
    """``raw`` without the words in ``spans`` and the blanks that follow them."""
    kept, at = [], 0
    for first, after in spans:
        kept.append(raw[at : words.starts[first]])
        at = words.starts[after] if after < len(words) else len(raw)
    return b"".join([*kept, raw[at:]])


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``, plus ``n_words``, ``n_removed`` and ``removed``.

    ``removed`` lists the maximal intervals of removed words as [first, after).
    A text without repeats stays as it is, byte for byte.  Rows with the same
    id count as one document.  A null text has no words and stays null.  A row
    without an id is never smaller or larger than another: it keeps its words
    and takes none from others.  Existing columns named like a new one are
    replaced; all others pass through.  ``block_bytes`` of text are handled in one
    task at a time, and at least one whole document.
    """
    new = {"n_words", "n_removed", "removed"}
    source = document_table(docs, id_col, text_col, drop=new)
    size = source.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    dealt = source.withColumn("block", F.pmod(F.xxhash64("_id", "_text"), F.lit(blocks)).cast("int"))

    def send(table: pa.Table) -> pa.Table:
        hashes, holders, ids = _first_holders(table, window)
        rows = []
        for part, at in _by_range(hashes, holders, blocks):
            runs = np.flatnonzero(np.diff(holders[at], prepend=-1))
            times = np.diff(runs, append=len(at)).astype(np.int32)
            rows.append((part, hashes[at].tobytes(), ids[holders[at[runs]]].tobytes(), times.tobytes()))
        part, *packed = zip(*rows) if rows else [()] * 4
        columns = [pa.array(part, pa.int32()), pa.array([table["block"][0].as_py()] * len(part), pa.int32())]
        return pa.table(columns + [pa.array(x, pa.binary()) for x in packed], names=["part", "block", "hashes", "holders", "times"])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, holders, ids = _first_holders(table, window)
        earlier = np.zeros(len(hashes), dtype=bool)
        bits = dict(zip(answers["part"].to_pylist(), answers["bits"].to_pylist(), strict=True))
        for part, at in _by_range(hashes, holders, blocks):
            earlier[at] = np.unpackbits(np.frombuffer(bits[part], dtype=np.uint8), count=len(at)).astype(bool)
        texts, counts, gone, spans = [], [], [], []
        for (key, raw, words, own), was in zip(_windows(table, window), table["_text"].is_null().to_pylist(), strict=True):
            found = []
            if key is not None and len(own):
                at = np.searchsorted(hashes, own)
                found = _intervals(earlier[at] | (ids[holders[at]] < key), window)
            texts.append(None if was else (_cut(raw, words, found) if found else raw).decode())
            counts.append(len(words))
            gone.append(sum(b - a for a, b in found))
            spans.append([{"first": a, "after": b} for a, b in found])
        span = pa.struct([("first", pa.int64()), ("after", pa.int64())])
        return pa.table({
            "row": table["row"], "_id": table["_id"], "_text": pa.array(texts, pa.string()),
            "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
            "removed": pa.array(spans, pa.list_(span)),
        })

    sent = dealt.groupBy("block").applyInArrow(send, "part int, block int, hashes binary, holders binary, times binary")
    answers = sent.groupBy("part").applyInArrow(_earlier_holders, "block int, part int, bits binary")
    added = T.StructType.fromDDL("n_words long, n_removed long, removed array<struct<first:bigint,after:bigint>>")
    schema = T.StructType([*source.schema.fields, *added.fields])
    done = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
    return with_row(done, docs, id_col, text_col, ["n_words", "n_removed", "removed"])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many belong to passages first held by a smaller id, and a hash of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    cleaned = remove_repeated_passages(docs)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
