"""Quality classifier: a regularised quadratic discriminant over statistics of a text.

Each text becomes a short vector of transformed statistics (symbol, capital and digit
shares, repetition, word length). Each class is a Gaussian whose covariance is shrunk
towards a scaled identity, so a rare class with few labelled texts still has a proper
density. The score is the posterior of the good class, from the difference of the two
Mahalanobis log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.common import fold, read_table

STATISTICS = ["symbols", "capitals", "digits", "repeated", "distinct", "word_length", "words", "breaks"]
FOLDS, HELD_OUT_FOLD = 5, 0
ACCEPT_FROM = 0.3

# Byte classes of UTF-8 text: 1 symbol, 2 capital, 3 digit, 4 line break, 5 blank, 0 other.
_BYTE_CLASS = np.zeros(256, np.uint8)
_BYTE_CLASS[33:127] = 1
_BYTE_CLASS[ord("a") : ord("z") + 1] = 0
_BYTE_CLASS[ord("A") : ord("Z") + 1] = 2
_BYTE_CLASS[ord("0") : ord("9") + 1] = 3
_BYTE_CLASS[ord("\n")] = 4
_BYTE_CLASS[ord(" ")] = 5


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text; an empty or NULL text has none of anything."""
    text = text or ""
    n = np.bincount(_BYTE_CLASS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=6)
    chars, words = len(text), text.split()
    count = len(words)
    repeated = sum(map(str.__eq__, words, words[1:]))
    # Shares start from a usual value that weighs a few words, so a short text isn't an outlier.
    return [
        np.log((n[1] + 6.0) / (chars + 200)),
        np.log((n[2] + 5.0) / (chars + 200)),
        np.log((n[3] + 2.0) / (chars + 200)),
        np.log((repeated + 0.5) / (count + 50)),
        # Distinct words grow slower than words do, so their logs are compared.
        np.log(len(set(words)) + 30) / np.log(count + 30),
        np.log((chars + 300) / (count + 50)),
        np.log(count + 30),
        np.log((n[4] + 1.5) / (count + 50)),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(text_statistics)


@dataclass(frozen=True)
class Gaussian:
    """A class density, kept as its mean and the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whiten: np.ndarray
    log_norm: float

    @staticmethod
    def fit(n: float, sums: np.ndarray, products: np.ndarray, shrink_rows: float) -> Gaussian:
        mean = sums / n
        cov = products / n - np.outer(mean, mean)
        weight = shrink_rows / (shrink_rows + n)
        target = np.eye(len(mean)) * max(np.trace(cov) / len(mean), 1e-3)
        factor = np.linalg.cholesky((1 - weight) * cov + weight * target + 1e-6 * np.eye(len(mean)))
        return Gaussian(mean, np.linalg.inv(factor), -float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) @ self.whiten.T
        return self.log_norm - 0.5 * (z * z).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 to 1. Without texts of both classes every score is ``prior``."""

    prior: float
    bad: Gaussian | None = None
    good: Gaussian | None = None

    def score_statistics(self, x: np.ndarray) -> np.ndarray:
        if self.bad is None or self.good is None:
            return np.full(len(x), self.prior)
        odds = self.good.log_density(x) - self.bad.log_density(x) + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))

    def score(self, text: Column) -> Column:
        """The probability that a text is good; NULL is scored as an empty text."""

        @F.pandas_udf("double")
        def quality_score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                rows = np.array([text_statistics(t) for t in batch]).reshape(-1, len(STATISTICS))
                yield pd.Series(self.score_statistics(rows))

        return quality_score(text)


def fit_quality(docs: DataFrame, labels: DataFrame, shrink_rows: float = 10.0) -> QualityModel:
    """Fit both class densities on every document that ``labels`` (doc_id, label 0/1) marks.

    The moments are plain sums, so Spark adds them up and only one row per class returns.
    ``shrink_rows`` is how many rows the shrinkage target weighs. Rows of other labels and
    of NULL labels are ignored.
    """
    d = range(len(STATISTICS))
    marked = labels.select(F.col("doc_id").alias("marked_id"), F.col("label").alias("mark")).where("mark in (0, 1)")
    x = docs.select(F.col("doc_id").alias("id"), statistics_of(F.col("text")).alias("x"))
    rows = (
        x.join(marked, F.col("id") == F.col("marked_id"))
        .groupBy("mark")
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(F.col("x")[i]) for i in d]).alias("sums"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in d for j in d]).alias("products"),
        )
        .collect()
    )
    n = {r.mark: r.n for r in rows}
    prior = (n.get(1, 0) + 1) / (sum(n.values()) + 2)
    if min(n.get(0, 0), n.get(1, 0)) < 2:
        return QualityModel(prior)
    fitted = {
        r.mark: Gaussian.fit(r.n, np.array(r.sums), np.array(r.products).reshape(len(d), len(d)), shrink_rows)
        for r in rows
    }
    return QualityModel(prior, fitted[0], fitted[1])


def training_labels(labels: DataFrame) -> DataFrame:
    """Quality marks outside the held-out fold."""
    return labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD).select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's whole text for quality: doc_id, held_out, score, predicted.

    One fifth of the documents is held out of training, so accuracy can be measured there.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, training_labels(read_table(spark, source_dir, "labels")))
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), model.score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))
