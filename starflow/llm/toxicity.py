"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct hashed character n-grams of its lower-cased words, with
white space marking word edges. Each feature counts by how much more often toxic than clean
training texts hold it; a logistic model learns weights on those scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.common import fold, materialized, read_table

GRAM_LENGTHS = (4, 5, 6)
HASH_BITS = 20
FOLDS, HELD_OUT_FOLD = 3, 1
TOXIC_FROM = 0.7
# Labelled texts the classifier is fitted on at most, and features it keeps at most.
MAX_TRAINING_TEXTS = 20_000
MAX_FEATURES = 4_096


def gram_hashes(text: str | None) -> np.ndarray:
    """Hashed character n-grams of a text, repeats included; empty for an empty text."""
    clean = " ".join((text or "").lower().split())
    if not clean:
        return np.zeros(0, np.int64)
    points = np.frombuffer(f" {clean} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found, h = [], np.zeros(len(points), np.uint64)
    for n in range(1, max(GRAM_LENGTHS) + 1):
        if len(points) < n:
            break
        h = h[: len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1 :] + np.uint64(1)
        if n in GRAM_LENGTHS:
            found.append((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - HASH_BITS))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Adds up the coefficients of a text's distinct features. Without any, it returns ``bias`` alone."""

    bias: float
    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic; NULL is scored as an empty text."""

        @F.pandas_udf("double")
        def toxicity_score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            table = np.zeros(1 << HASH_BITS)
            table[self.features] = self.coefficients
            for batch in texts:
                yield pd.Series([self._score(t, table) for t in batch], dtype="float64")

        return toxicity_score(text)

    def _score(self, text: str | None, table: np.ndarray) -> float:
        h = gram_hashes(text)
        known = np.unique(h[table[h] != 0])
        return 1 / (1 + np.exp(-np.clip(self.bias + table[known].sum(), -500, 500)))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each feature, added up within a partition."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for b in batches:
        for text, mark in zip(b["text"].to_pylist(), b["mark"].to_pylist(), strict=True):
            counts[mark, np.unique(gram_hashes(text))] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(seen, len(seen) // 65_536 + 1):
        yield pa.RecordBatch.from_pydict({"feature": part, "clean": counts[0, part].astype(np.int64), "toxic": counts[1, part].astype(np.int64)})


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS, max_features: int = MAX_FEATURES, penalty: float = 1e-3
) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, label 0/1) marks.

    At most ``max_texts`` marked documents are used, chosen by a hash of their id, so what
    reaches the driver is bounded: their ids, then which of ``max_features`` features each
    holds. The features kept are those whose rates differ most surely between the classes.
    Without texts of both classes every score is the share of toxic ones (smoothed).
    """
    chosen = (
        labels.where("label in (0, 1)").select(F.col("doc_id").alias("marked_id"), F.col("label").cast("int").alias("mark"))
        .orderBy(F.xxhash64("marked_id"), "marked_id").limit(max_texts)
    )
    marked = materialized(
        docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), F.col("id") == F.col("marked_id")).select("text", "mark")
    )
    sizes = {r["mark"]: r["count"] for r in marked.groupBy("mark").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    prior = (toxic + 1) / (clean + toxic + 2)
    if not clean or not toxic:
        return ToxicityModel(float(np.log(prior / (1 - prior))))
    c, t = F.col("clean"), F.col("toxic")
    pooled = (c + t) / F.lit(clean + toxic)
    kept = (
        marked.mapInArrow(_gram_counts, "feature long, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(c + t >= 2)
        .select(
            "feature",
            F.log((t + 1) / (toxic + 2) * (clean + 2) / (c + 1)).alias("ratio"),
            (F.abs(t / toxic - c / clean) / F.sqrt(pooled * (1.0001 - pooled))).alias("surety"),
        )
        .orderBy(F.desc("surety"), "feature").limit(max_features).toPandas()
    )
    features, ratios = kept["feature"].to_numpy(np.int64), kept["ratio"].to_numpy()

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << HASH_BITS, -1, np.int32)
        place[features] = np.arange(len(features))
        for b in batches:
            rows = [np.unique(place[gram_hashes(x)]) for x in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[r >= 0] for r in rows], pa.list_(pa.int32())), b["mark"]], ["held", "mark"]
            )

    rows = marked.mapInArrow(held, "held array<int>, mark int").toArrow()
    lists = rows["held"].combine_chunks()
    at = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    weights, bias = _fit_logistic(at, lists.flatten().to_numpy(), ratios, rows["mark"].to_numpy(), penalty)
    return ToxicityModel(bias, features, weights * ratios)


def _fit_logistic(at: np.ndarray, feature: np.ndarray, scale: np.ndarray, y: np.ndarray, penalty: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows (``at``, ``feature``) with values ``scale``, by Adam.

    Both classes weigh the same in total, so a rare class isn't scored low for its rarity.
    """
    n, k = len(y), len(scale)
    w, m, v = np.zeros(k + 1), np.zeros(k + 1), np.zeros(k + 1)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for step in range(1, steps + 1):
        odds = np.bincount(at, (w[:k] * scale)[feature], n) + w[k]
        error = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - y
        error *= weight
        g = np.append(np.bincount(feature, error[at], k) * scale / n + penalty * w[:k], error.mean())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w[:k], float(w[k])


def training_labels(labels: DataFrame) -> DataFrame:
    """Toxicity marks outside the held-out fold."""
    return labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD).select("doc_id", F.col("toxic").alias("label"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's whole text for toxicity: doc_id, held_out, score, predicted.

    One third of the documents is held out of training, so accuracy can be measured there.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(read_table(spark, source_dir, "labels")))
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), model.score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
