"""Benchmark decontamination: find training passages that hold test items.

The test items form an inverted index scored by BM25, each item's score being scaled so that
a passage with all of its words scores 1. Items lie in blocks, and the index keeps each
word's greatest score per block. Every passage of every document is a query: a block is
opened only if the bounds of the passage's words can reach the threshold there, as in
block-max WAND, and then all its items above the threshold are taken. For those, the
overlap of five-word shingles with the item's question and answer is checked.

A benchmark too large for one index is cut into several. The documents are then read once for
each, so that no process ever holds more of the benchmark than an index or two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.common import materialized, read_table, word_hashes
from starflow.llm.hashing import shingles

SHINGLE_WORDS = 5
# BM25 score a passage must reach, and the share of an item's shingles it must hold.
LEAST_SCORE, LEAST_OVERLAP = 0.6, 0.8
# What the question and the answer must each hold at least.
LEAST_PART_OVERLAP = 0.5
ITEMS_PER_BLOCK = 8
# Items of one index at most, and distinct words times items, the size of its table of scores.
ITEMS_PER_INDEX, CELLS_PER_INDEX = 1_000, 8_000_000
K1, B = 1.2, 0.75

MATCH = T.ArrayType(
    T.StructType([
        T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()),
        T.StructField("question_overlap", T.DoubleType()), T.StructField("answer_overlap", T.DoubleType()),
    ])
)


def shingles_held(part: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Which shingles of a question or answer a passage holds. One of fewer words is a single shingle."""
    size = min(SHINGLE_WORDS, len(part))
    return np.isin(shingles(part, size), shingles(passage, size))


@dataclass(frozen=True)
class ItemIndex:
    """Scaled BM25 scores by word and item, and their greatest values by word and block.

    Only the items' words are sent to other processes, which build the tables again.
    """

    ids: list[int]
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    words: np.ndarray
    scores: np.ndarray
    bounds: np.ndarray
    stride: int

    @staticmethod
    def build(items: list[tuple[int, np.ndarray, np.ndarray]]) -> ItemIndex:
        """Index items (id, question's word hashes, answer's word hashes)."""
        texts = [np.concatenate([q, a]) for _, q, a in items]
        words, place = np.unique(np.concatenate(texts), return_inverse=True)
        counts = np.zeros((len(words), len(texts)), np.float32)
        lengths = np.array([len(t) for t in texts])
        np.add.at(counts, (place, np.repeat(np.arange(len(texts)), lengths)), 1)
        holders = (counts > 0).sum(axis=1, keepdims=True)
        rarity = np.log1p((len(texts) - holders + 0.5) / (holders + 0.5))
        scores = rarity * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / lengths.mean()))
        scores = (scores / scores.sum(axis=0)).astype(np.float32)
        cuts = np.arange(0, len(texts), ITEMS_PER_BLOCK)
        return ItemIndex(
            [i for i, _, _ in items], [q for _, q, _ in items], [a for _, _, a in items], words, scores, np.maximum.reduceat(scores, cuts, axis=1), int(lengths.max()),
        )

    def __reduce__(self) -> tuple:
        return ItemIndex.build, (list(zip(self.ids, self.questions, self.answers, strict=True)),)

    def matches(self, text: np.ndarray) -> list[tuple[int, float, float, float]]:
        """The items that passages of a text (word hashes) hold, with their best scores and overlaps."""
        at = np.minimum(np.searchsorted(self.words, text), len(self.words) - 1)
        spots = np.flatnonzero(self.words[at] == text)
        if not len(spots):
            return []
        # A passage is two neighbouring pieces as long as the longest item, so each item fits into one.
        piece = spots // self.stride
        key = np.unique(piece * len(self.words) + at[spots])
        piece, word = key // len(self.words), key % len(self.words)
        starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
        pieces = piece[starts]
        bound = np.add.reduceat(self.bounds[word], starts, axis=0)
        follows = np.append(pieces[1:] == pieces[:-1] + 1, False)
        bound[:-1] += bound[1:] * follows[:-1, None]
        found: dict[int, tuple[int, float, float, float]] = {}
        for k, block in zip(*np.nonzero(bound >= LEAST_SCORE - 1e-4), strict=True):
            end = k + 1 + int(follows[k])
            held = np.unique(word[starts[k] : starts[end] if end < len(starts) else None])
            items = slice(block * ITEMS_PER_BLOCK, (block + 1) * ITEMS_PER_BLOCK)
            scores = self.scores[held, items].sum(axis=0)
            for i in np.flatnonzero(scores >= LEAST_SCORE - 1e-4) + items.start:
                passage = text[pieces[k] * self.stride : (pieces[k] + 2) * self.stride]
                q, a = shingles_held(self.questions[i], passage), shingles_held(self.answers[i], passage)
                match = (self.ids[i], float(scores[i - items.start]), float(q.mean()) if len(q) else 1.0, float(a.mean()) if len(a) else 1.0)
                enough = q.sum() + a.sum() >= LEAST_OVERLAP * (len(q) + len(a)) - 1e-9 and min(match[2:]) >= LEAST_PART_OVERLAP
                if enough and match > found.get(i, (match[0], -1.0)):
                    found[i] = match
        return [found[i] for i in sorted(found)]


def split_items(items: DataFrame) -> DataFrame:
    """Items (item_id, text) as item_id, question, answer: cut after the last question mark, or else in the middle."""
    words = F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " ")
    half = F.ceil(F.size(words) / 2).cast("int")
    asked = F.regexp_extract("text", r"(?s)^(.*\?)\s*\S", 1)
    return items.where("trim(text) != ''").select(
        "item_id",
        F.when(asked != "", asked).otherwise(F.array_join(F.slice(words, 1, half), " ")).alias("question"),
        F.when(asked != "", F.expr("substring(text, length(regexp_extract(text, '(?s)^(.*\\\\?)\\\\s*\\\\S', 1)) + 1)"))
        .otherwise(F.array_join(F.slice(words, half + 1, F.size(words)), " ")).alias("answer"),
    )


def build_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of ``items`` (item_id, question, answer) one by one, each within the bounds on its size.

    An item too large for them has an index of its own. Items without words are left out;
    repeated item ids stay as they are.
    """
    rows = items.select("item_id", word_hashes(F.col("question")).alias("q"), word_hashes(F.col("answer")).alias("a"))
    group: list[tuple[int, np.ndarray, np.ndarray]] = []
    words: set[int] = set()
    for r in rows.where("size(q) + size(a) > 0").orderBy("item_id").toLocalIterator():
        own = {*r.q, *r.a}
        if group and (len(group) == ITEMS_PER_INDEX or (len(words) + len(own - words)) * (len(group) + 1) > CELLS_PER_INDEX):
            yield ItemIndex.build(group)
            group, words = [], set()
        group.append((r.item_id, np.array(r.q, np.int64), np.array(r.a, np.int64)))
        words |= own
    if group:
        yield ItemIndex.build(group)


def benchmark_matches(text: Column, indexes: Iterable[ItemIndex]) -> Column:
    """The items a text holds: an array of item_id, score, question_overlap, answer_overlap.

    Empty for NULL and empty texts, and without items. Every task holds all of ``indexes``.
    """
    held = list(indexes)

    @F.pandas_udf(MATCH)
    def matches(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in words:
            yield pd.Series([[m for index in held for m in index.matches(w)] for w in batch], dtype=object)

    return matches(word_hashes(text))


def stored_passes(items: DataFrame, search: Callable[[list[ItemIndex]], DataFrame]) -> tuple[list[DataFrame], list[ItemIndex]]:
    """Run ``search`` with one index of ``items`` after another, storing each result; the last index is left to the caller.

    A benchmark of one index is thus searched without storing anything; one without items leaves no index.
    """
    stored: list[DataFrame] = []
    last: list[ItemIndex] = []
    for index in build_indexes(items):
        if last:
            stored.append(materialized(search(last)))
        last = [index]
    return stored, last


def matching_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) that holds an item, once per item, with score and overlaps."""

    def search(indexes: list[ItemIndex]) -> DataFrame:
        return docs.select("doc_id", F.inline(benchmark_matches(F.col("text"), indexes)))

    stored, last = stored_passes(items, search)
    return reduce(DataFrame.union, stored, search(last))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no item. Texts found earlier are known by their digest, so ids may repeat or be NULL."""
    digest, held = F.sha2("text", 256), F.col("held_digest")

    def holds(indexes: list[ItemIndex]) -> Column:
        return F.size(benchmark_matches(F.col("text"), indexes)) > 0

    stored, last = stored_passes(items, lambda indexes: docs.where(holds(indexes)).select(digest.alias("held_digest")).distinct())
    kept = docs.where(~holds(last))
    return kept.join(reduce(DataFrame.union, stored), digest == held, "left_anti") if stored else kept


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, once per item, with score and overlaps."""
    docs = read_table(spark, source_dir, "documents")
    return matching_documents(docs, split_items(read_table(spark, source_dir, "benchmark")))
