"""Ranked phrases against counts of every phrase with exact integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from blotter.llm.collocations import plan_groups, rank_phrases

SCHEMA = "n int, lang string, rank string, text string"


def expected(rows: list[tuple], top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for _, lang, _, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        ranked = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < 10:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and b >= 10 and phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for p, b in f.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"W{i}" for i in range(9)] + ["É", "ß", "über", "a\x1cb", "漢字"]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words[: rng.choice([3, 14])]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "\x0b"]) for _ in range(rng.randrange(60)))
        rows.append((i, rng.choice(["en", "en", "de", None]), "x", text))
    return rows + rows[:20] + [(1, "en", None, None), (2, None, None, ""), (3, "fr", None, "one two"), (4, "en", None, "hot pair " * 3000)]


@pytest.mark.parametrize(("limit", "top"), [(2_000_000, 2000), (150, 2000), (150, 7)])
def test_phrases_equal_counting_all(spark, monkeypatch, limit, top):
    monkeypatch.setattr("blotter.llm.collocations.SLICE_BYTES", 3000)
    rows = corpus(4)
    done = rank_phrases(spark, spark.createDataFrame(rows, SCHEMA), top=top, limit=limit)
    assert done.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, done.collect())) == expected(rows, top)


def test_no_documents(spark):
    assert rank_phrases(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_stay_within_the_limit():
    first, parts = plan_groups({0: 5, 1: 5, 2: 1, 3: 35, 4: 9, 5: 2}, 10)
    assert first[:7].tolist() == [0, 0, 1, 2, 6, 7, 7] and parts[:7].tolist() == [1, 1, 1, 4, 1, 1, 1]
