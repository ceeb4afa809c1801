"""Cleaning a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept.  ``run`` writes every
stage's result as Parquet in the cluster's shared folder and reads it back, so
a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.byte_bpe import RANK_FILE, ByteBpe, decode_tokens, encode_texts, read_ranks
from blotter.llm.decontamination import find_benchmark_passages
from blotter.llm.near_duplicates import keep_one_per_group
from blotter.llm.passages import remove_repeated_passages
from blotter.llm.tables import named, unused
from blotter.llm.toxicity import TOXIC_FROM, score_toxicity, train_toxicity_chain
from blotter.session import run_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose probability of being toxic stays below the threshold; all of them if none has a label."""
    chain = train_toxicity_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused(docs, "_toxicity")
    return score_toxicity(docs, chain, into=score).where(F.col(score)["toxic"] < TOXIC_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that a document with a smaller id holds too; ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(*map(named, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item.

    Rows are told apart by id and text, so those without an id are judged too.
    """
    row = unused(docs, "_row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    found = find_benchmark_passages(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), row).select(row).distinct()
    return keyed.join(found, row, "left_anti").drop(row)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, by the rank file in the folder that TOKENIZER_DIR names.

    ``round_trips`` says whether the ids decode to exactly the text; a null text counts as empty.
    """
    bpe = ByteBpe(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))
    done = decode_tokens(encode_texts(docs, bpe), bpe, bytes_col="_decoded")
    same = F.col("_decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return done.withColumns({"n_tokens": F.size("token_ids"), "round_trips": same}).drop("_decoded")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the last result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
