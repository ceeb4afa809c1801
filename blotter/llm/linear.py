"""Sparse logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import mix, split_words, text_bytes, window_hashes


@dataclass(frozen=True)
class NgramFeatures:
    """Distinct word n-grams of a text, hashed to 2**bits columns; optionally word beginnings and endings too."""

    sizes: tuple[int, ...] = (1, 2)
    bits: int = 18
    lower: bool = False
    head_bytes: int = 0
    tail_bytes: int = 0

    def __call__(self, raw: bytes) -> np.ndarray:
        words = split_words(raw, self.lower, self.head_bytes, self.tail_bytes)
        grams = [window_hashes(words.hashes, n) + np.uint64(n) for n in self.sizes]
        grams += [mix(words.heads + np.uint64(1)), mix(words.tails + np.uint64(2))]
        return np.unique(np.concatenate(grams) >> np.uint64(64 - self.bits)).astype(np.int64)


def probability(score):
    return 1 / (1 + np.exp(-np.clip(score, -35, 35)))


@dataclass
class FtrlModel:
    """One weight for each hashed feature and for each dense input, which follow the hashed ones.

    A feature that carries little evidence keeps weight zero through the
    ``l1`` penalty.  The score of a text is its sum of weights over the
    features present, times ``scale``: 1, or one over the root of their number.
    """

    columns: int
    dense: int = 0
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    by_length: bool = False
    weights: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.weights = np.zeros(self.columns + self.dense + 1, dtype=np.float32)

    def _inputs(self, features: np.ndarray, dense: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
        scale = 1 / max(1, len(features)) ** 0.5 if self.by_length else 1.0
        extra = self.columns + np.arange(self.dense + 1)
        return np.concatenate([features, extra]), np.concatenate([np.full(len(features), scale), dense, [1.0]])

    def fit(self, rows: Sequence[tuple[np.ndarray, Sequence[float], int]], epochs: int = 3) -> FtrlModel:
        """Learns from (features, dense inputs, label) in the order given, ``epochs`` times over.

        Inputs are put together row by row, so the features are held once, as they come.
        """
        z, n = np.zeros(len(self.weights)), np.zeros(len(self.weights))
        for _ in range(epochs):
            for features, dense, label in rows:
                at, x = self._inputs(features, dense)
                w = self._weights(z[at], n[at])
                g = (probability(w @ x) - label) * x
                more = n[at] + g * g
                z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / self.alpha * w
                n[at] = more
        self.weights = self._weights(z, n).astype(np.float32)
        return self

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def score(self, features: np.ndarray, dense: Sequence[float] = ()) -> float:
        at, x = self._inputs(features, dense)
        return float(probability(self.weights[at] @ x))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, most: int) -> DataFrame:
    """``docs`` joined with at most ``most`` rows of ``labels``, chosen by a hash of the id.

    The chosen labels are bounded by ``most``, so they are broadcast and no text is shuffled.
    """
    chosen = labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), *labels.columns).limit(most)
    return docs.join(F.broadcast(chosen), id_col)


def feature_column(features: Callable[[bytes], np.ndarray]):
    """A column function giving each text's hashed features as an array."""

    @F.arrow_udf("array<int>")
    def extract(texts: pa.Array) -> pa.Array:
        found = [features(raw) for raw in text_bytes(texts)]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0), *found]).astype(np.int32))

    return extract
