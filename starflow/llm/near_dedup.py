"""Near-duplicate documents by BagMinHash signatures of their five-word shingles.

A text is a bag: shingles with their counts as weights. For each shingle, a Poisson process
runs over the discretised weight axis, cut into ranges that double in width, so a weight w
needs only about log2(w) processes. Each point has a time, a signature slot and a weight
cell; a text keeps the points whose cell its count reaches, and each slot keeps the earliest.
Two texts then agree in a slot with a probability equal to their weighted Jaccard similarity.

Equal texts are merged first. Bands of slots bring similar texts into shared buckets, and
their exact multiset overlap is checked. How that is done without comparing all pairs of a
bucket is described in ``set_links``, so a large group of copies doesn't become all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.common import materialized, read_table, word_hashes
from starflow.llm.graph import connected_components
from starflow.llm.hashing import mix, shingles
from starflow.llm.set_links import shared_buckets, similar_links
from starflow.session import broadcast_if_bounded

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At least one of 32 bands of 8 slots agrees with probability 0.997 at a similarity of 0.8, 0.12 at 0.5.
BANDS, SLOTS_PER_BAND = 32, 8
SLOTS = BANDS * SLOTS_PER_BAND


def bag_signature(words: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """The earliest point of each slot, for the bag of a text's shingles; empty for an empty text."""
    elements, counts = np.unique(shingles(words, SHINGLE_WORDS), return_counts=True)
    if not len(elements):
        return np.zeros(0)
    # So much time nearly always fills every slot; if not, twice as much is tried.
    until = slots * (np.log(slots) + 3) / counts.sum()
    while True:
        first = np.full(slots, np.inf)
        _add_points(first, elements, counts, 0, until)
        below = 1
        while (own := counts > below).any():
            _add_points(first, elements[own], counts[own], below, until)
            below *= 2
        if first.max() <= until:
            return first
        until *= 2


def _add_points(first: np.ndarray, elements: np.ndarray, counts: np.ndarray, below: int, until: float) -> None:
    """Run the processes of one weight range up to a time, lowering ``first`` where a point is earlier.

    The range starts above weight ``below`` and ends at twice that; the first is (0, 1].
    """
    cells = max(1, below)
    seeds = mix(elements + np.uint64(below + 1))
    expected = until * cells
    points = int(expected + 4 * np.sqrt(expected) + 4)
    while True:
        h = mix(seeds[:, None] + np.arange(1, points + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(((h >> np.uint64(20)).astype(np.float64) + 0.5) * 2.0**-44) / cells
        times = np.cumsum(gaps, axis=1)
        if times[:, -1].min() > until:
            break
        points *= 2
    keep = times <= until
    if below:
        cell = below + 1 + (mix(h) >> np.uint64(11)).astype(np.float64) * 2.0**-53 * cells
        keep &= np.floor(cell) <= counts[:, None]
    np.minimum.at(first, ((h & np.uint64(0xFFFFF)) % np.uint64(len(first)))[keep].astype(np.int64), times[keep])


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_keys(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """One key per band of a text's signature; none for an empty text."""
    for batch in words:
        keys = []
        for w in batch:
            s = bag_signature(w).view(np.uint64).reshape(-1, SLOTS_PER_BAND)
            h = np.arange(len(s), dtype=np.uint64)
            for slot in s.T:
                h = mix(h + slot)
            keys.append(h.view(np.int64))
        yield pd.Series(keys)


@F.pandas_udf(T.ArrayType(T.LongType()))
def bag_units(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A bag of shingles as a set: the k-th copy of a shingle is an element of its own."""
    for batch in words:
        units = []
        for w in batch:
            s = np.sort(shingles(w, SHINGLE_WORDS))
            starts = np.flatnonzero(np.append(True, s[1:] != s[:-1])) if len(s) else np.zeros(0, np.int64)
            copy = np.arange(len(s)) - np.repeat(starts, np.diff(np.append(starts, len(s))))
            units.append(mix(s + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64))
        yield pd.Series(units)


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of each of ``docs`` (doc_id, text): doc_id, class_id (the least doc_id of the class).

    Texts whose words are equal share a class, as do those joined by a chain of texts that
    are each at least ``similarity`` alike. Case and white space don't matter. A NULL text
    counts as an empty one, and all empty texts are copies of each other.
    """
    words = word_hashes(F.col("text"))
    signed = materialized(
        docs.select("doc_id", words.alias("w")).select(
            "doc_id", F.xxhash64("w").alias("k1"), F.xxhash64(F.lit(1), "w").alias("k2"), band_keys("w").alias("bands")
        )
    )
    texts = signed.groupBy("k1", "k2").agg(F.min("doc_id").alias("rep"))
    buckets = (
        signed.join(texts.select("rep"), F.col("doc_id") == F.col("rep"), "left_semi")
        .select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"))
    )
    members = shared_buckets(buckets)
    candidates = broadcast_if_bounded(materialized(members.select("node").distinct()))
    bags = materialized(
        docs.join(candidates, F.col("doc_id") == F.col("node"), "left_semi").select(
            F.col("doc_id").alias("node"), bag_units(words).alias("units")
        )
    )
    joined = connected_components(similar_links(members, bags, similarity))
    return (
        signed.select("doc_id", "k1", "k2").join(texts, ["k1", "k2"])
        .join(joined, F.col("rep") == F.col("node"), "left")
        .select("doc_id", F.coalesce("component", "rep").alias("class_id"))
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document: doc_id, class_id."""
    return near_duplicate_classes(read_table(spark, source_dir, "documents").select("doc_id", "text"))
