"""Encoding against a public library, classifiers on held-out rows, URL rules, archives and the whole pipeline."""

from __future__ import annotations

import base64
import gc
import hashlib
import heapq
import os
import pickle
import random
import weakref
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import byte_bpe, quality, toxicity, urls, web_archive
from blotter.llm.loser_tree import merge_runs
from blotter.llm.perfect_hash import PerfectHash
from texts import SCHEMA, corpus


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = [f"k{i}".encode() for i in range(5000)]
    table = PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(5000))
    assert table.slot(b"other") is None and PerfectHash([]).slot(b"") is None


def test_bpe_equals_the_library_and_round_trips(spark, ranks):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    odd = ["  a   b", "a\n \nb", " ", "\n\n  x  ", "a   b\x1c \x1d", "it's  'ta  ' LL", "日本語 🙂 é", "x" * 3000, "<|endoftext|>"]
    texts = [t for _, t, *_ in corpus()] + odd + ["".join(rng.choices(" \n\ta1'é.　", k=60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bpe = byte_bpe.ByteBpe(ranks)
    for row in byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, bpe), bpe).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    with pytest.raises(ValueError, match="single bytes"):
        byte_bpe.ByteBpe({b"a": 0})


def test_a_process_keeps_one_vocabulary_and_frees_the_others():
    single = {bytes([b]): b for b in range(256)}
    gc.disable()
    try:
        seen = []
        for pair in (b"ab", b"bc", b"cd", b"cd"):
            bpe = pickle.loads(pickle.dumps(byte_bpe.ByteBpe(single | {pair: 256})))
            assert len(bpe.encode("abcd abcd")) == 7
            seen.append(weakref.ref(bpe))
            del bpe
        assert [ref() is None for ref in seen] == [True, True, False, False] and seen[2]() is seen[3]()
    finally:
        gc.enable()


def test_workers_free_the_vocabulary_when_another_job_starts(spark, ranks):
    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "ByteBpe" for x in gc.get_objects())]})

    texts = spark.range(8, numPartitions=8).select(F.concat(F.lit("some words "), "id").alias("text"))
    assert all(r.token_ids for r in byte_bpe.encode_texts(texts, byte_bpe.ByteBpe(ranks)).collect())
    assert {r.n for r in spark.range(8, numPartitions=8).mapInArrow(kept, "n long").collect()} == {0}


def test_quality_on_held_out_rows(spark, data_dir):
    rows = quality.document_quality(spark, f"{data_dir}/sf0.1").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in held) >= 0.97 * len(held)


def test_toxicity_on_rows_left_out_of_training(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    chain = toxicity.train_toxicity_chain(docs, labels.where("doc_id % 4 > 0"))
    rows = toxicity.score_toxicity(docs, chain).join(labels.where("doc_id % 4 = 0"), "doc_id").select("toxic", "toxicity.toxic").collect()
    flagged = [(label, score >= toxicity.TOXIC_FROM) for label, score in rows]
    assert sum(f for y, f in flagged if y) >= 0.7 * sum(y for y, _ in flagged)
    assert sum(f for y, f in flagged if not y) <= 0.01 * len(flagged)


def test_classifiers_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert [r.score for r in quality.score_quality(docs, quality.train_quality_model(docs, none)).collect()] == [0.5, 0.5]
    assert [r.toxicity.toxic for r in toxicity.score_toxicity(docs, toxicity.train_toxicity_chain(docs, none)).collect()] == [0, 0]


def test_url_rules(spark):
    cases = {
        "http://A.Example.com/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.org/best-CASINO/": ("x.org", "/best-CASINO/", None, "block"),
        "x.com/no-scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()} == cases


def test_merge_runs_keeps_order_and_ties():
    rng = random.Random(2)
    for _ in range(200):
        runs = [sorted((rng.randrange(9), i) for _ in range(rng.randrange(6))) for i in range(rng.randrange(9))]
        assert list(merge_runs(runs)) == list(heapq.merge(*runs))


def test_archive_round_trip(spark, scratch):
    boundary = "WARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [(3, "http://b.org/2", "same"), (1, "http://a.org/\r\nx y", "same"), (2, None, None), (4, "http://b.org/1", ""),
             (5, "http://b.org/1", f"é{boundary}\n"), (None, "http://c.org/", "same")]
    archive = web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    rows = web_archive.capture_index(web_archive.read_archive(spark, archive), 3).collect()
    assert [(r.url_key, r.page_id or 0) for r in rows] == sorted((r.url_key, r.page_id or 0) for r in rows)

    def digest(t):
        return base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()

    first = {1: None, 2: None, 3: 1, 4: 2, 5: None, None: None}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == {
        i: (len((t or "").encode()), digest(t), "revisit" if first[i] else "response", first[i]) for i, _, t in pages
    }


def test_pipeline_stages_keep_columns_and_clean_documents(spark, scratch, data_dir):
    spark.createDataFrame(corpus(), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet").select("*", *(F.lit(c).alias(c) for c in ("_row", "_toxicity", "a.b")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, scratch)
        assert done.columns == docs.columns
        assert [tuple(r) for r in done.select("_row", "_toxicity", "`a.b`").distinct().collect()] == [("_row", "_toxicity", "a.b")]
    assert corpus_pipeline.reject_toxic(spark, docs, scratch).count() == docs.count()
    done = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert done.count() > 100 and {"doc_id", "text", "token_ids", "n_tokens"} <= {*done.columns}
    assert done.where("round_trips").count() == done.count()


def test_contaminated_documents_without_id_are_dropped(spark, scratch):
    item = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {item}"), (None, "clean"), (None, None), (1, item), (2, "clean")], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == ["(2, 'clean')", "(None, 'clean')", "(None, None)"]
