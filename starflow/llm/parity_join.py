"""Documents joined by the Jaccard similarity of their word shingles, found by parity sketches.

A sketch gives each shingle of a set one bit and keeps the parity of every bit. One shingle
that only one of two sets holds changes one bit, so sketches differ in at most as many bits
as the sets differ in shingles. Sets of one size band that are similar enough differ in at
most ``d`` shingles: of ``d + 1`` blocks of the sketch at least one is equal, and an equality
join on blocks finds every similar pair. Its candidates are then compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.common import materialized, read_table, text_or_empty
from starflow.llm.graph import connected_components
from starflow.llm.hashing import mix, shingles
from starflow.llm.set_links import SLACK, shared_buckets, similar_links
from starflow.session import broadcast_if_bounded

SHINGLE_WORDS = 3
SIMILARITY = 0.9
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
# A block with so few bits set says little: unrelated sets often agree in it. This share of blocks is like that.
POOR_BITS, POOR_SHARE = 2, 0.02


def word_ids(text: Column) -> Column:
    """64-bit hashes of a text's words, in order: A to Z in lower case, split at ASCII white space."""
    trimmed = F.trim(F.translate(text_or_empty(text), UPPER, LOWER), F.lit(BLANKS))
    words = F.transform(F.split(trimmed, r"[ \t-\r]+"), lambda w: F.xxhash64(w))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(words)


def parity_blocks(tokens: np.ndarray, blocks: int) -> np.ndarray:
    """A sketch of ``blocks`` times 64 bits: the parity of the tokens that fall on each bit."""
    h = mix(tokens)
    sketch = np.zeros(blocks, np.uint64)
    np.bitwise_xor.at(sketch, (h >> np.uint64(6)) % np.uint64(blocks), np.uint64(1) << (h & np.uint64(63)))
    return sketch


def block_keys(tokens: np.ndarray, similarity: float) -> np.ndarray:
    """Keys of the sketch blocks of a set, one of which it shares with every set that is similar but not equal.

    Similar sets lie in the same size band or in neighbouring ones, so a set is entered in its own
    band and the next. Bands whose similar sets are always equal have no keys. A sketch has some
    spare blocks, so similar sets agree in more than one. If at most the spare ones have few bits
    set, those are left out, as one of the others then agrees too.
    """
    width = max(1 / similarity, 1.05) * (1 + 1e-6)
    band, keys = int(math.log(len(tokens)) / math.log(width)), [np.zeros(0, np.uint64)]
    for b in (band, band + 1):
        largest = math.ceil(width ** (b + 1))
        apart = math.floor((1 - similarity + SLACK) / (1 + similarity - SLACK) * 2 * largest)
        if apart:
            expected = POOR_SHARE * (apart + 1)
            spare = round(expected + 2 * math.sqrt(expected))
            sketch = parity_blocks(tokens, apart + 1 + spare)
            at = np.arange(len(sketch), dtype=np.uint64) + (np.uint64(b) << np.uint64(40))
            rich = np.bitwise_count(sketch) > POOR_BITS
            keep = rich if (~rich).sum() <= spare else slice(None)
            keys.append(mix(sketch + mix(at))[keep])
    return np.concatenate(keys)


def _sketches(shingle_words: int, similarity: float):
    @F.pandas_udf("n long, k1 long, k2 long, keys array<long>")
    def sketches(words: pd.Series) -> pd.DataFrame:
        rows = []
        for w in words:
            tokens = np.unique(shingles(w, shingle_words))
            # Two hashes of the whole set stand for it when equal sets are merged.
            k1, k2 = (mix(tokens ^ np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64) for seed in (1, 2))
            keys = block_keys(tokens, similarity) if len(tokens) else tokens
            rows.append((len(tokens), k1, k2, keys.view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "k1", "k2", "keys"])

    return sketches


def _tokens(shingle_words: int):
    @F.pandas_udf("array<long>")
    def tokens(words: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles(w, shingle_words)).view(np.int64) for w in words])

    return tokens


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) with the number of distinct shingles and the component of each.

    Two documents are linked when their sets of shingles share at least ``similarity`` of their
    union. ``component_id`` is the least doc_id that links lead to. A text of fewer words than a
    shingle is one shingle; NULL and blank texts have none and are linked with nothing. Repeated
    rows are returned as often as they occur; a missing doc_id links like any other, and the
    component of documents that all lack one is NULL.
    """
    row_key = F.xxhash64("doc_id", "text")
    words = word_ids(F.col("text"))
    signed = materialized(
        docs.select("doc_id", row_key.alias("row"), _sketches(shingle_words, similarity)(words).alias("s"))
        .select("doc_id", "row", "s.*")
    )
    filled = signed.where("n > 0")
    sets = materialized(
        filled.groupBy("k1", "k2").agg(F.min("doc_id").alias("least"), F.min("row").alias("row"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    # One row of each set stands for all of them.
    first = broadcast_if_bounded(sets.select("row", "node"))
    buckets = filled.select("row", "keys").join(first, "row").select("node", F.explode("keys").alias("bucket"))
    members = shared_buckets(buckets)
    chosen = materialized(sets.join(members.select("node").distinct(), "node").select("row", "node"))
    bags = materialized(
        docs.select(row_key.alias("row"), "text").join(broadcast_if_bounded(chosen), "row")
        .select("node", _tokens(shingle_words)(words).alias("units"))
    )
    joined = connected_components(similar_links(members, bags, similarity))
    least = joined.join(sets, "node").groupBy("component").agg(F.min("least").alias("component_id"))
    linked = joined.join(least, "component").select("node", "component_id")
    named = sets.join(linked, "node", "left").select("k1", "k2", F.coalesce("component_id", "least").alias("component_id"))
    empty = signed.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return filled.join(named, ["k1", "k2"]).select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(empty)


def linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its number of shingles and the component of documents that share most of them."""
    return similar_documents(read_table(spark, source_dir, "documents").select("doc_id", "text"))
