"""Documents drawn so that their words resemble a target collection.

Texts become counts of hashed words and word pairs. A bucket that is more frequent in the
target than in the documents gains a positive log ratio, and a document weighs the mean of its
gains. Adding Gumbel noise to the weights and keeping the highest scores draws documents
without replacement in proportion to their importance. The cut-off is found by counting: each
job counts the documents above some thresholds and narrows the range the cut-off lies in, so
only the drawn documents are ever sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.llm.common import materialized, read_table, text_or_empty

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
# Words are runs of digits, letters and everything outside ASCII; A to Z count as a to z.
WORD_BYTES = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower())
# Thresholds counted by one job: four halvings of the range at once.
THRESHOLDS = 15
LAST_ID = 2**63 - 1


def feature_buckets(text: bytes, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of each word and each pair of neighbours."""
    words = text.translate(WORD_BYTES).split()
    single = list(map(crc32, words))
    # A checksum can be continued, so the first word of a pair is not read again.
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return len(words), np.array([*single, *pairs], dtype=np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(text_or_empty(F.col("text")).cast("binary")).mapInArrow(count, "bucket long, n long")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy(np.int64)] = found["n"]
    return total


def gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    s, t = counts.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_words, n_features and weight, the mean gain rounded down."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words, found = feature_buckets(text, len(gain))
            rows.append((n_words, len(found), int(gain[found].sum()) // max(1, len(found))))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh(text_or_empty(F.col("text")).cast("binary")).alias("w")).select("doc_id", "w.*")


def noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate, rounded down, that depends on the document's id and ``seed`` only."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def cut_off(rows: DataFrame, column: str, count: int, low: int, high: int) -> tuple[int, int]:
    """The largest value in [low, high] that at least ``count`` rows reach, and how many rows exceed it.

    ``low`` must be reached by at least ``count`` rows. Every job counts exactly, over all rows.
    """
    above = 0
    while low < high:
        cuts = sorted({low + (high - low) * i // (THRESHOLDS + 1) + 1 for i in range(THRESHOLDS + 1)})
        found = rows.agg(*[F.count_if(F.col(column) >= c) for c in cuts]).first()
        reached = [c for c, n in zip(cuts, found) if n >= count]
        missed = [(c, n) for c, n in zip(cuts, found) if n < count]
        low = reached[-1] if reached else low
        if missed:
            high, above = missed[0][0] - 1, missed[0][1]
    return low, above


def with_ranks(scored: DataFrame, able: Column, count: int) -> DataFrame:
    """``scored`` (doc_id, score, ...) with ``rank``: 1 for the highest score, NULL below the first ``count``.

    Only rows that are ``able`` take part. Ties go to the smaller doc_id, and rows without one come last
    among them. ``scored`` should be stored, as it is read several times.
    """
    rows = scored.withColumn("tie", F.coalesce("doc_id", F.lit(LAST_ID))).withColumn("able", able)
    ranked = rows.where("able")
    ends = ranked.agg(F.min("score"), F.max("score")).first()
    if count <= 0 or ends[0] is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    score, above = cut_off(ranked, "score", count, ends[0], ends[1])
    # Within the last score the smallest ids are wanted, so their order is turned round.
    tied = ranked.where(F.col("score") == score).select(F.bitwise_not("tie").alias("order"))
    ends = tied.agg(F.min("order"), F.max("order")).first()
    order, _ = cut_off(tied, "order", count - above, ends[0], ends[1])
    best = F.col("able") & ((F.col("score") > score) | ((F.col("score") == score) & (F.bitwise_not("tie") >= order)))
    ranges = materialized(
        rows.where(best).repartitionByRange(F.desc("score"), "tie").withColumn("range", F.spark_partition_id())
    )
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(F.desc("score"), "tie"))
    rank = F.col("start") + F.col("within")
    # Repeated rows can tie with the last one drawn; then only so many of them get a rank.
    drawn = ranges.withColumn("within", within).join(starts, "range").withColumn("rank", F.when(rank <= count, rank))
    others = rows.where(~best).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(*scored.columns, "rank").union(others.select(*scored.columns, "rank"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, buckets: int = BUCKETS
) -> DataFrame:
    """``docs`` (doc_id, text) with n_features, weight, score and ``rank``, NULL for documents not drawn.

    Draws ``percent`` of the documents that have at least ``least_words`` words. ``target`` (text) is the
    collection to resemble. A NULL text counts as an empty one and weighs 0.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    score = (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score")
    scored = materialized(with_weights(docs, gain).select("doc_id", "n_words", "n_features", "weight", score))
    able = F.col("n_words") >= least_words
    count = percent * scored.where(able).count() // 100
    return with_ranks(scored, able, count).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its importance for resembling the benchmark, and the rank of those drawn."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, source_dir, "benchmark").select("text"))
