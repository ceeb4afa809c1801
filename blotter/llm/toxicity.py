"""Toxicity of documents by a chain of linear classifiers.

The categories are predicted in a fixed order, and each model after the first
also sees the probabilities of the categories before it.  In training those
come from models that did not see the row (out-of-fold), so later models learn
how far the earlier ones can be trusted on new texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.linear import FtrlModel, NgramFeatures, feature_column, labelled_sample
from blotter.llm.tables import named
from blotter.llm.words import text_bytes

# Plain insults: a text judged toxic that holds one of them is an example of category "insult".
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
CATEGORIES = ("insult", "toxic")
FEATURES = NgramFeatures(sizes=(1,), lower=True, head_bytes=4)
TRAINING_ROWS = 20_000
FOLDS = 4
TOXIC_FROM = 0.3


def _model(before: int) -> FtrlModel:
    return FtrlModel(1 << FEATURES.bits, dense=before, alpha=1.0, l1=3.0, l2=0.0)


@dataclass
class ClassifierChain:
    """One model for each category, in the order of prediction.

    A chain that was fitted on no texts knows nothing against any text: its probabilities are all 0.
    """

    models: list[FtrlModel]
    trained: bool = True

    @classmethod
    def fit(cls, texts: Sequence[np.ndarray], labels: np.ndarray, folds: int = FOLDS) -> ClassifierChain:
        """``labels`` has a row for each text and a 0/1 column for each category."""
        fold = np.arange(len(texts)) % folds
        earlier, models = np.zeros((len(texts), 0)), []
        for column in labels.T:
            rows = list(zip(texts, earlier, column, strict=True))
            models.append(_model(earlier.shape[1]).fit(rows))
            if len(models) == labels.shape[1]:
                break
            out = np.zeros(len(texts))
            for k in range(folds):
                model = _model(earlier.shape[1]).fit([r for r, f in zip(rows, fold, strict=True) if f != k])
                for i in np.flatnonzero(fold == k):
                    out[i] = model.score(texts[i], earlier[i])
            earlier = np.column_stack([earlier, out])
        return cls(models, trained=len(texts) > 0)

    def score(self, features: np.ndarray) -> list[float]:
        if not self.trained:
            return [0.0] * len(self.models)
        found: list[float] = []
        for model in self.models:
            found.append(model.score(features, found))
        return found


def train_toxicity_chain(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = TRAINING_ROWS
) -> ClassifierChain:
    """A chain fitted on at most ``most`` rows of ``labels`` (id and ``toxic``, 0 or 1; nulls are left out).

    Where no document has a label, the chain gives every text probability 0, so none is rejected.
    """
    wanted = labels.where("toxic is not null").select(named(id_col), F.col("toxic").cast("int"))
    sample = labelled_sample(docs.select(named(id_col), named(text_col).alias("_text")), wanted, id_col, most)
    insult = (F.col("toxic") == 1) & F.coalesce(F.lower("_text").rlike(rf"\b({'|'.join(INSULTS)})\b"), F.lit(False))
    rows = sample.select(
        F.xxhash64(id_col).alias("order"), feature_column(FEATURES)("_text").alias("x"), insult.cast("int").alias("insult"), "toxic"
    ).toArrow().sort_by("order")
    columns = [rows[c].to_numpy() for c in CATEGORIES]
    return ClassifierChain.fit([x.values.to_numpy() for x in rows["x"]], np.column_stack(columns))


def score_toxicity(docs: DataFrame, chain: ClassifierChain, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct of the probability of each category; a null text counts as empty."""

    @F.arrow_udf(", ".join(f"{c} double" for c in CATEGORIES))
    def score(texts: pa.Array) -> pa.Array:
        found = np.array([chain.score(FEATURES(raw)) for raw in text_bytes(texts)]).reshape(-1, len(CATEGORIES))
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=list(CATEGORIES))

    return docs.withColumn(into, score(named(text_col)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether the document is rejected."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    chain = train_toxicity_chain(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = score_toxicity(docs, chain)
    return scored.select("doc_id", "toxicity.*").withColumnsRenamed(
        {c: f"{c}_score" for c in CATEGORIES}
    ).withColumn("toxic", F.col("toxic_score") >= TOXIC_FROM)
