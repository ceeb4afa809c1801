"""Operators on documents against plain brute-force versions, with odd rows and empty tables."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from blotter.llm import decontamination, fingerprints, near_duplicates, passages, sharding
from blotter.operators.components import connected_components
from blotter.llm.near_duplicates import MinHash
from blotter.llm.words import split_words
from texts import SCHEMA, corpus, edited, prose


def shingles(text: str | None, n: int) -> set:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(nodes, linked) -> dict:
    up = {n: n for n in nodes}

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                ra, rb = sorted((root(a), root(b)))
                up[rb] = ra
    return {n: root(n) for n in nodes}


def test_words_are_runs_between_ascii_blanks(monkeypatch):
    raw = " a\tbb\x0b\x0cccc d \x1c ".encode() * 50
    found = split_words(raw)
    assert [raw[a:b] for a, b in zip(found.starts, found.ends)] == raw.split()
    monkeypatch.setattr("blotter.llm.words.PIECE_BYTES", 7)
    assert (split_words(raw).hashes == found.hashes).all()


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (9, 8), (7, 7), (None, 1), (20, 5), (8, 9)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 20: 1, 8: 8, 9: 8}


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rows = corpus()
    sets = {r[0]: shingles(r[1], 4) for r in rows}
    expected = components(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), how=MinHash(shingle=4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()
    }


def test_near_duplicates_keep_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c", "x", 1, "c"), (1, "a b c", "y", 2, "c"), (2, "a b c", "z", 3, "c")], SCHEMA)
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 1}
    assert near_duplicates.keep_one_per_group(docs.limit(0)).count() == 0


def test_near_duplicates_keep_one_of_equal_rows(spark):
    rows = [(1, "a b c", "x", 1, "c"), (1, "a b c", "y", 2, "c"), (1, "d e f", "z", 3, "c"), (2, None, "x", 1, "c"), (2, None, "x", 1, "c")]
    rows += [(None, "g", "x", 1, "c")] * 2
    kept = near_duplicates.keep_one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == [("1", "a b c"), ("1", "d e f"), ("2", "None"), ("None", "g"), ("None", "g")]


@pytest.mark.parametrize("block", [8 << 20, 3000])
def test_repeated_passages_match_brute_force(spark, block):
    rows, first = corpus(2), {}
    words = {r[0]: (r[1] or "").encode().split() for r in rows}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j : j + 13]), i)
    done = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), block_bytes=block)
    assert done.columns == ["doc_id", "text", "row", "cluster", "n_words", "n_removed", "removed"]
    texts = {r[0]: r[1] for r in rows}
    for r in done.collect():
        own = words[r.doc_id]
        gone = {k for j in range(len(own) - 12) if first[tuple(own[j : j + 13])] < r.doc_id for k in range(j, j + 13)}
        assert (r.text or "").encode().split() == [w for k, w in enumerate(own) if k not in gone]
        assert (r.n_words, r.n_removed, r.row) == (len(own), len(gone), f"r{r.doc_id}")
        assert {k for span in r.removed for k in range(span.first, span.after)} == gone
        assert gone or r.text == texts[r.doc_id]
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_best_match_is_the_edit_distance_to_a_stretch():
    rng = random.Random(3)
    for _ in range(500):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(low, 14))] for low in (1, 0))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.best_match(a, b) == (min(row), row.index(min(row)))


@pytest.mark.parametrize("block", [8 << 20, 2000])
def test_benchmark_passages_are_found_despite_edits(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    rng = random.Random(4)
    items = [(i, prose(rng, rng.randrange(15, 60))) for i in range(40)]
    leaks = [(i, f"{prose(rng, 60)} {edited(rng, items[i % 40][1], 0.08)} {prose(rng, 60)}") for i in range(200)]
    clean = [(1000 + i, prose(rng, 150)) for i in range(200)] + [(2000, None), (2001, "")]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "too short")], "item_id long, text string")
    assert (decontamination.benchmark_indexes(benchmark)[0] > 1) == (block == 2000)
    found = decontamination.find_benchmark_passages(spark.createDataFrame(leaks + clean, "doc_id long, text string"), benchmark).collect()
    assert all(r.doc_id < 1000 and r.item_id == r.doc_id % 40 for r in found)

    def edits(i):
        return sum(a != b for a, b in zip(items[i % 40][1].split(), leaks[i][1].split()[60:]))

    due = {i for i in range(200) if edits(i) <= 0.2 * len(items[i % 40][1].split())}
    assert len(due - {r.doc_id for r in found}) <= 0.01 * len(due)


def test_every_benchmark_text_is_searched_for(spark):
    rng = random.Random(6)
    one, two, lone = (prose(rng, 20) for _ in range(3))
    benchmark = spark.createDataFrame([(1, one), (1, two), (None, lone), (2, "Two  words"), (3, "word"), (4, " "), (4, " ")], "item_id long, text string")
    texts = [one, f"a {two}", f"{lone} b", "so two\nwords and two words", "two", "words two", "a word", None]
    found = decontamination.find_benchmark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert {tuple(r) for r in found.collect()} == {
        (0, 1, 0, 0, 19), (1, 1, 0, 1, 20), (2, None, 0, 0, 19), (3, 2, 0, 1, 2), (6, 3, 0, 1, 1)
    }


def test_sketches_estimate_merge_and_handle_odd_texts(spark):
    rng = random.Random(5)
    a = prose(rng, 3000)
    b = " ".join(a.split()[:2000]) + " " + prose(rng, 1000)
    texts = spark.createDataFrame([(a, b), (a, a), (None, " \t"), ("", "x"), ("a b", "a b")], "a string, b string")
    one, two = (fingerprints.sketch(F.col(c)) for c in "ab")
    rows = texts.select(
        fingerprints.resemblance(one, two).alias("r"), fingerprints.containment(one, two).alias("c"), fingerprints.distinct_shingles(one).alias("n")
    ).collect()
    assert abs(rows[0].r - 0.5) < 0.15 and abs(rows[0].c - 2 / 3) < 0.2 and abs(rows[0].n - 2996) < 900
    assert [r.r for r in rows[1:]] == [1, 1, 0, 1]


def test_fingerprints_of_a_table(spark, scratch):
    rows = [(5, "abcdé", None, 0, None), (9, None, None, 0, None), (7, "xyz" * 9, None, 0, None), (None, "lone", None, 0, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, scratch).collect()}

    def sha(s):
        return hashlib.sha256(s.encode()).hexdigest()

    assert {i: r.edited_sha256 for i, r in found.items()} == {5: sha("abcxy"), 7: sha("xyz" * 4 + "xy"), 9: sha(""), None: sha("lo")}
    assert found[9].near_edited == 1 and found[9].fingerprint == found[9].edited_fingerprint == ""


def test_shards_are_full_and_slots_gapless(spark):
    rows = [(i, "same" if i % 3 == 0 else f"t{i}") for i in range(1003)] + [(None, None), (4, "t4")]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert len(found) == len(rows) and all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} <= {len(rows) // 8, len(rows) // 8 + 1}
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0


def test_few_rows_move_when_a_shard_is_added():
    counts = {(i, 0): 10 for i in range(700)}
    homes = []
    for shards in (7, 8):
        ring = sharding.Ring(shards)
        at = {p: ring.stretch(p << 22) for p in range(1 << 10)}
        homes.append({p: ring.shards[s] for p, s in at.items()})
    moved = [p for p in homes[0] if homes[0][p] != homes[1][p]]
    assert all(homes[1][p] == 7 for p in moved) and len(moved) < 0.25 * len(homes[0])
    assert sum(after - first for _, _, first, after, _, _ in sharding.Ring(7).fill(counts)) == 7000
