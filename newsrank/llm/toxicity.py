"""Score texts for toxicity categories with a chain of linear classifiers.

Each category has a logistic model over the words of a text and their
beginnings.  The categories are predicted in order, and each model also reads
the probabilities of the categories before it.  In training, those are
predictions by models that did not see the document (out of fold), so a later
model learns how far an earlier one can be trusted on new texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 5000
FOLDS = 5
FEATURES = 600
STEPS = 80
LEAST_DOCS = 3
PREFIXES = (4, 5, 6)

LETTERS = re.compile(r"[^\W\d_]+")


class Features(dict):
    """Hashed features of words, remembered up to a bound: the word itself and
    its first letters; with ``known``, only those."""

    LIMIT = 500_000

    def __init__(self, known: frozenset[int] | None = None):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.LIMIT:
            self.clear()
        parts = [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]
        codes = (zlib.crc32(p.encode("utf-8", "replace")) >> 1 for p in parts)
        own = self[word] = tuple(c for c in codes if self.known is None or c in self.known)
        return own

    def of(self, text: str | None) -> set[int]:
        return set().union(*filter(None, map(self.__getitem__, set(LETTERS.findall(text.lower()))))) if text else set()


def listed(documents: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Document number and feature of everything in ``documents``."""
    rows = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    return rows, np.concatenate(documents) if len(documents) else np.zeros(0, "int64")


def common_features(documents: Sequence[np.ndarray]) -> np.ndarray:
    """Features of at least ``LEAST_DOCS`` documents, in order."""
    every = np.sort(listed(documents)[1])
    last = every[LEAST_DOCS - 1 :]
    return np.unique(last[last == every[: len(last)]])


def places(features: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Positions in the sorted ``names`` of the features that are there."""
    at = np.searchsorted(names, features)
    at, features = at[at < len(names)], features[at < len(names)]
    return at[names[at] == features].astype("int32")


@dataclass
class LinearModel:
    """Logistic regression over present features, plus dense inputs."""

    columns: np.ndarray
    weights: np.ndarray
    dense: np.ndarray
    offset: float

    @classmethod
    def fit(cls, rows: np.ndarray, features: np.ndarray, dense: np.ndarray, label: np.ndarray, ridge: float = 0.1) -> LinearModel:
        """``rows`` and ``features`` list which document has which feature, both
        counted from 0.

        Only features that tell the classes apart are used: those with the
        largest chi-squared value among those in at least ``LEAST_DOCS``
        documents.  The weights minimise the logistic loss with a ridge, by
        accelerated gradient steps.
        """
        total = np.bincount(features).astype("float64")
        positive = np.bincount(features, label[rows], len(total))
        share = label.mean() if len(label) else 0.0
        spread = np.maximum(total * share * (1 - share) * (1 - total / (len(label) + 1)), 1e-9)
        gain = np.where(total >= LEAST_DOCS, (positive - total * share) ** 2 / spread, 0)
        chosen = np.sort(np.argsort(-gain, kind="stable")[:FEATURES])
        chosen = chosen[gain[chosen] > 0]
        place = np.full(len(total), -1)
        place[chosen] = np.arange(len(chosen))
        used = place[features] >= 0
        rows, column = rows[used], place[features[used]]
        n, width = len(label), len(chosen)
        weights = ahead = np.zeros(width + dense.shape[1] + 1)
        offset = np.log((share + 1e-3) / (1 - share + 1e-3))
        # Row sums bound the curvature in each weight, which sets its step size.
        extent = np.bincount(rows, minlength=n) + dense.sum(axis=1) + 1
        curve = np.concatenate([np.bincount(column, extent[rows], width), extent @ dense, [extent.sum()]]) / 4 + ridge
        for k in range(1, STEPS + 1):
            logit = np.bincount(rows, ahead[column], n) + dense @ ahead[width:-1] + ahead[-1] + offset
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label
            slope = np.concatenate([np.bincount(column, error[rows], width), error @ dense, [error.sum()]]) + ridge * ahead
            last, weights = weights, ahead - slope / curve
            ahead = weights + (k - 1) / (k + 2) * (weights - last)
        return cls(chosen, weights[:width], weights[width:-1], float(weights[-1] + offset))

    def predict(self, rows: np.ndarray, features: np.ndarray, dense: np.ndarray) -> np.ndarray:
        logit = np.full(len(dense), self.offset) + dense @ self.dense
        if len(self.columns):
            at = np.minimum(np.searchsorted(self.columns, features), len(self.columns) - 1)
            hit = self.columns[at] == features
            logit += np.bincount(rows[hit], self.weights[at[hit]], len(dense))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class ToxicityChain:
    """One model and one threshold per category, in order."""

    categories: list[str]
    models: list[LinearModel] = field(default_factory=list)
    thresholds: list[float] = field(default_factory=list)

    @classmethod
    def fit(cls, categories: Sequence[str], documents: Sequence[np.ndarray], labels: np.ndarray, seed: int = 3) -> ToxicityChain:
        """``documents`` hold each text's features, ``labels`` 0 or 1 per category."""
        names = common_features(documents)
        numbered = [places(d, names) for d in documents]
        rows, features = listed(numbered)
        fold = np.random.default_rng(seed).permutation(len(documents)) % FOLDS
        chain, dense = cls(list(categories)), np.zeros((len(documents), 0))
        for c in range(len(categories)):
            label, held_out = labels[:, c].astype("float64"), np.zeros(len(documents))
            for f in range(FOLDS):
                learn, test = fold != f, fold == f
                number = np.cumsum(learn) - 1
                own = learn[rows]
                model = LinearModel.fit(number[rows[own]], features[own], dense[learn], label[learn])
                number = np.cumsum(test) - 1
                held_out[test] = model.predict(number[rows[~own]], features[~own], dense[test])
            model = LinearModel.fit(rows, features, dense, label)
            model.columns = names[model.columns]
            chain.models.append(model)
            chain.thresholds.append(best_threshold(held_out, label))
            dense = np.column_stack([dense, held_out])
        return chain

    def probabilities(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        rows, features = listed(documents)
        dense = np.zeros((len(documents), 0))
        for model in self.models:
            dense = np.column_stack([dense, model.predict(rows, features, dense)])
        return dense


def best_threshold(probability: np.ndarray, label: np.ndarray) -> float:
    """The threshold with the best F1 score, midway to the next lower value;
    above 1 when nothing is labelled 1, so that nothing is rejected."""
    if not label.any():
        return 2.0
    order = np.argsort(-probability, kind="stable")
    ranked = probability[order]
    hits = np.cumsum(label[order])
    score = 2 * hits / (np.arange(1, len(label) + 1) + label.sum())
    score[:-1][ranked[:-1] == ranked[1:]] = -1
    k = int(score.argmax())
    return float((ranked[k] + ranked[k + 1]) / 2 if k + 1 < len(ranked) else ranked[k])


def feature_list(text: str | Column) -> Column:
    @F.pandas_udf("array<int>")
    def extract(texts: pd.Series) -> pd.Series:
        features = Features()
        return pd.Series([np.fromiter(features.of(t), "int32") for t in texts], dtype=object)

    return extract(text)


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> ToxicityChain:
    """Fit a chain on about ``sample`` labelled documents, chosen by a hash of
    their key; ``labels`` has a 0/1 column for each category.

    The bound on the sample is what limits the broadcast and what the Spark driver
    holds.  Labels that are NULL count as 0.
    """
    marked = labels.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in categories))
    parts = max(1, -(-marked.count() // sample))
    chosen = marked.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == 0).dropDuplicates(["key"])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), "key").select("key", feature_list("text").alias("features"), *categories).toPandas()
    rows = rows.sort_values("key", kind="stable")
    return ToxicityChain.fit(categories, [np.sort(f) for f in rows["features"]], rows[list(categories)].to_numpy())


def scored(text: str | Column, chain: ToxicityChain) -> Column:
    """Probability of each category, as an array in the chain's order.  NULL and
    empty texts are scored as texts without words."""
    known = frozenset(int(c) for model in chain.models for c in model.columns)

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        features = Features(known)
        documents = [np.fromiter(features.of(t), "int32") for t in texts]
        return pd.Series(list(chain.probabilities(documents)), dtype=object)

    return score(text)


def with_toxicity(docs: DataFrame, chain: ToxicityChain, text: str = "text") -> DataFrame:
    """``docs`` with ``p_<category>`` and ``is_<category>`` added for each
    category (replacing such columns)."""
    out = docs.withColumn("p_", scored(text, chain))
    for i, (category, threshold) in enumerate(zip(chain.categories, chain.thresholds, strict=True)):
        out = out.withColumns({f"p_{category}": F.col("p_")[i], f"is_{category}": F.col("p_")[i] >= threshold})
    return out.drop("p_")
