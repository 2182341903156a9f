"""Mixing a corpus to target weights when documents belong to several domains in part.

A naive Bayes classifier over hashed words learns the domains from a labelled table and gives
every document its domain probabilities. Each document then gets a rate, the number of times
to read it: projected gradient descent on least squares moves all rates from 1, never below
0, until the expected tokens of each domain match the targets. Rates depend only on the
probabilities, so a step needs one small aggregate and no rates are stored between steps.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.common import WHITE_SPACE, materialized, read_table, text_or_empty

WORD_BUCKETS = 4_096
# Labelled documents the classifier learns from at most.
MAX_TRAINING_TEXTS = 20_000
# A text's evidence counts as that of so many words at most, so long texts keep soft memberships.
EVIDENCE_WORDS = 40
MAX_STEPS, TOLERANCE = 60, 1e-4
# The share of tokens each language should have.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def word_buckets(text: Column) -> Column:
    """The hash bucket of every lower-cased word of a text; none for an empty or NULL one."""
    trimmed = F.trim(F.lower(text_or_empty(text)), F.lit(WHITE_SPACE))
    words = F.transform(F.split(trimmed, r"\s+"), lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_BUCKETS)).cast("int"))
    return F.when(trimmed == "", F.array().cast("array<int>")).otherwise(words)


def _constants(values: np.ndarray) -> Column:
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


def _sum_of(table: Column, places: Column) -> Column:
    return F.aggregate(places, F.lit(0.0), lambda total, i: total + F.get(table, i))


@dataclass(frozen=True)
class DomainModel:
    """Log probabilities of domains and of their words."""

    domains: list[str]
    priors: np.ndarray
    words: np.ndarray

    def memberships(self, buckets: Column) -> Column:
        """Domain probabilities of a text, in the order of ``domains``; the priors for an empty one."""
        trust = F.lit(float(EVIDENCE_WORDS)) / F.greatest(F.size(buckets), F.lit(EVIDENCE_WORDS))
        logs = F.array(*[
            _sum_of(_constants(row), buckets) * trust + float(prior) for row, prior in zip(self.words, self.priors, strict=True)
        ])
        odds = F.transform(F.array(logs), lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))[0]
        return F.transform(F.array(odds), lambda x: F.transform(x, lambda v: v / F.aggregate(x, F.lit(0.0), lambda a, b: a + b)))[0]


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], max_texts: int = MAX_TRAINING_TEXTS) -> DomainModel:
    """Learn ``domains`` from the documents that ``labelled`` (doc_id, domain) marks.

    At most ``max_texts`` of them are used, chosen by a hash of their id. Domains without a
    labelled text look like any other text, so the rest decides. Other labels are ignored.
    """
    marked = (
        labelled.where(F.col("domain").isin(domains)).select(F.col("doc_id").alias("marked_id"), F.col("domain").alias("mark"))
        .orderBy(F.xxhash64("marked_id"), "marked_id").limit(max_texts)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(marked), F.col("doc_id") == F.col("marked_id"))
        .select("mark", F.explode(word_buckets(F.col("text"))).alias("bucket")).groupBy("mark", "bucket").count().collect()
    )
    counts = np.full((len(domains), WORD_BUCKETS), 0.1)
    for r in rows:
        counts[domains.index(r["mark"]), r["bucket"]] += r["count"]
    totals = counts.sum(axis=1, keepdims=True)
    return DomainModel(domains, np.log(totals[:, 0] / totals.sum()), np.log(counts / totals))


def fit_rates(members: DataFrame, targets: list[float], max_steps: int = MAX_STEPS, tolerance: float = TOLERANCE) -> list[np.ndarray]:
    """The gradient steps that bring ``members`` (tokens, p) to the shares ``targets``, for ``rate``.

    The total of tokens stays as it is. Targets that no rates can meet are met as nearly as
    least squares allows. An empty table needs no steps.
    """
    d = range(len(targets))
    p, tokens = F.col("p"), F.col("tokens")
    first = members.agg(F.sum("tokens"), *[F.sum(tokens * p[i] * p[j]) for i in d for j in d]).first()
    if not first[0]:
        return []
    wanted = np.array(targets) / sum(targets) * first[0]
    gram = np.array(first[1:], float).reshape(len(d), len(d))
    scale = np.maximum(np.diag(gram), 1e-9 * first[0])
    step = 1 / np.linalg.eigvals(gram / scale).real.max()
    steps: list[np.ndarray] = []
    while len(steps) < max_steps:
        held = np.array(members.agg(*[F.sum(tokens * p[i] * rate(p, steps)) for i in d]).first(), float)
        if np.abs(held - wanted).max() <= tolerance * first[0]:
            break
        steps.append(step * (held - wanted) / scale)
    return steps


def rate(p: Column, steps: list[np.ndarray]) -> Column:
    """How often to read a document with domain probabilities ``p``: 0 or more."""
    value = F.lit(1.0)
    for s in steps:
        value = F.greatest(F.lit(0.0), value - sum((p[i] * float(x) for i, x in enumerate(s)), F.lit(0.0)))
    return value


def with_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` (doc_id, text, ...) with tokens, memberships (domain to probability) and rate.

    Columns of ``docs`` under these names, or named p, are replaced. NULL and empty texts have no tokens
    and get the rate of an average document.
    """
    domains = sorted(targets)
    model = fit_domains(docs, labelled, domains)
    own = [c for c in docs.columns if c not in ("tokens", "memberships", "rate", "p")]
    steps = fit_rates(materialized(with_memberships(docs.select("text"), model).drop("text")), [targets[d] for d in domains])
    return with_memberships(docs.select(*own), model).select(
        *own, "tokens", named(domains, F.col("p")).alias("memberships"), rate(F.col("p"), steps).alias("rate")
    )


def with_memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``docs`` with the number of words as ``tokens`` and the domain probabilities as ``p``."""
    own = docs.columns
    words = docs.select(*own, word_buckets(F.col("text")).alias("p"))
    return words.select(*own, F.size("p").alias("tokens"), model.memberships(F.col("p")).alias("p"))


def named(domains: list[str], p: Column) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(d) for d in domains]), p)


def reviewed_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled table: reviewed documents (those in ``labels``) with their language as domain."""
    ids = labels.select(F.col("doc_id").alias("reviewed_id")).distinct()
    own = docs.select("doc_id", F.col("lang").alias("domain"))
    return own.join(ids, F.col("doc_id") == F.col("reviewed_id"), "left_semi")


def mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rate at which to read each document so that languages reach their target shares of tokens.

    Columns: doc_id, tokens, memberships (language to probability), rate.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    domains = sorted(LANGUAGE_TARGETS)
    model = fit_domains(docs, reviewed_languages(docs, read_table(spark, source_dir, "labels")), domains)
    # Without the texts the table is small, so memberships are computed once and kept.
    parts = materialized(with_memberships(docs.select("doc_id", "text"), model).drop("text"))
    steps = fit_rates(parts, [LANGUAGE_TARGETS[d] for d in domains])
    return parts.select("doc_id", "tokens", named(domains, F.col("p")).alias("memberships"), rate(F.col("p"), steps).alias("rate"))
