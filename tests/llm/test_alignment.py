"""Aligned token lists against byte ranges compared one by one."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from blotter.llm.alignment import PIECE_FILE, TokenizerPair, _counted, align_documents, reach
from blotter.llm.byte_bpe import RANK_FILE
from texts import SCHEMA, corpus

SIGNS = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
SIGNS |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in SIGNS.values())}


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends, ends[1:]))


def expected(rows: list[tuple], folder: str) -> dict:
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    found, times = {}, Counter()
    for doc, text, *_ in rows:
        text = text or ""
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_bytes = [bytes(SIGNS[c] for c in a.id_to_token(i)) for i in a_ids]
        pieces = [b.id_to_piece(i) for i in b_ids]
        b_bytes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            found[doc] = ([], [], [], "")
            continue
        a_at, b_at = ranges(a_bytes), ranges(b_bytes)
        links, j = [], 0
        for i, (low, high) in enumerate(a_at):
            while b_at[j][1] <= low:
                j += 1
            k = j
            while k < len(b_at) and b_at[k][0] < high:
                links.append((a_ids[i], b_ids[k]))
                k += 1
        groups, x, y = [], 0, 0
        for end in sorted({e for _, e in a_at} & {e for _, e in b_at}):
            u, v = ([e for _, e in at].index(end) + 1 for at in (a_at, b_at))
            groups.append(",".join(map(str, a_ids[x:u])) + "|" + ",".join(map(str, b_ids[y:v])))
            x, y = u, v
        times.update(links)
        found[doc] = (a_ids, b_ids, links, ";".join(groups))
    most = Counter()
    for (_, b_id), n in times.items():
        most[b_id] = max(most[b_id], n)
    return {
        doc: (len(a_ids), len(b_ids), groups.count(";") + bool(groups), len(links), sum(times[p] == most[p[1]] for p in links),
              sum(times[p] for p in links), groups)
        for doc, (a_ids, b_ids, links, groups) in found.items()
    }


@pytest.mark.parametrize("known_pairs", [0, 40, 1 << 20])
def test_alignment_equals_comparing_all_byte_ranges(spark, folder, known_pairs):
    texts = ["<s> </s><|endoftext|>", "  two  blanks ", " one blank first", "\ttab first", "ends in tabs\t\t", "tab\tand\nline\r\n", "ﬁ é ü 漢字 🙂", "a▁b", " ", "<0x41>", "'s I'll", "x" * 3000, "\x00"]
    rows = [r for r in corpus(5) if len(r[1] or "") < 50_000] + [(1000 + i, t, "r", i, None) for i, t in enumerate(texts)]
    files = TokenizerPair.read(os.path.join(folder, RANK_FILE), os.path.join(folder, PIECE_FILE))
    done = align_documents(spark, spark.createDataFrame(rows, SCHEMA), files, known_pairs=known_pairs)
    assert done.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert {r[0]: tuple(r[1:]) for r in done.collect()} == expected(rows, folder)


def test_no_documents(spark, folder):
    files = TokenizerPair.read(os.path.join(folder, RANK_FILE), os.path.join(folder, PIECE_FILE))
    assert align_documents(spark, spark.createDataFrame([], SCHEMA), files).count() == 0


def test_galloping_search():
    rng = random.Random(2)
    for _ in range(200):
        longer = np.array(sorted(rng.sample(range(5000), rng.randrange(100, 900))))
        shorter = np.array(sorted({*rng.sample(range(5000), rng.randrange(0, 90))} - {*range(longer[-1], 5000)} | {longer[-1]}))
        assert (reach(shorter, longer) == np.searchsorted(longer, shorter)).all()


def test_a_large_batch_is_aligned_in_small_slices(folder):
    files = TokenizerPair.read(os.path.join(folder, RANK_FILE), os.path.join(folder, PIECE_FILE))
    batch = pa.RecordBatch.from_pydict({"id": range(50), "text": ["some words " * 8000 + "end"] * 50})
    slices = list(_counted(files)(iter([batch])))
    assert len(slices) > 1
    assert sum(sum(s["times"].to_pylist()) for s in slices) == 50 * 16001
