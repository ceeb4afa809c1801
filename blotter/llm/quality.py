"""Quality scores for documents: a hashed word n-gram classifier trained on labelled rows of the same table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.linear import FtrlModel, NgramFeatures, feature_column, labelled_sample
from blotter.llm.tables import named
from blotter.llm.words import split_words, text_bytes

FEATURES = NgramFeatures(sizes=(1, 2), tail_bytes=2)
TRAINING_ROWS = 20_000
GOOD_FROM = 0.3


def repetition(raw: bytes) -> tuple[float, float]:
    """Share of words seen before in the text, and share of words equal to the one before."""
    hashes = split_words(raw).hashes
    n = max(1, len(hashes))
    return 1 - len(np.unique(hashes)) / n if len(hashes) else 0.0, float((hashes[1:] == hashes[:-1]).sum()) / n


def _repetition_column():
    @F.arrow_udf("array<double>")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([repetition(raw) for raw in text_bytes(texts)], pa.list_(pa.float64()))

    return shares


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = TRAINING_ROWS
) -> FtrlModel:
    """A model fitted on at most ``most`` rows of ``labels`` (id and ``quality``, 0 or 1; nulls are left out).

    The features are computed where the texts are; only those of the sample
    reach the driver.  Without labels the model scores every text 0.5.
    """
    wanted = labels.where("quality is not null").select(named(id_col), F.col("quality").cast("int"))
    sample = labelled_sample(docs.select(named(id_col), named(text_col).alias("_text")), wanted, id_col, most)
    rows = sample.select(
        F.xxhash64(id_col).alias("order"), feature_column(FEATURES)("_text").alias("x"), _repetition_column()("_text").alias("dense"), "quality"
    ).toArrow().sort_by("order")
    texts = zip(rows["x"], rows["dense"].to_pylist(), rows["quality"].to_pylist(), strict=True)
    return FtrlModel(1 << FEATURES.bits, dense=2).fit([(x.values.to_numpy(), dense, y) for x, dense, y in texts])


def score_quality(docs: DataFrame, model: FtrlModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is of good quality; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(FEATURES(raw), repetition(raw)) for raw in text_bytes(texts)], pa.float64())

    return docs.withColumn(score_col, score(named(text_col)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training to measure the model."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
