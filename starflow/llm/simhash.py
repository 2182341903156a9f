"""Document fingerprints: SimHash over weighted word runs, and a search within a Hamming radius.

Every run of three words votes on each bit of the fingerprint with its hash's bit as sign and
the damped count of the run as weight. Similar texts share most votes, so their fingerprints
differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.common import word_hashes
from starflow.llm.hashing import mix, shingles

BITS = 256
TERM_WORDS = 3
# Terms whose votes are added up at once, so a very long text needs no large matrix.
TERMS_AT_ONCE = 8_192


def simhash(words: np.ndarray) -> str:
    """The fingerprint of a text's word hashes as hexadecimal digits; all zeros for an empty text."""
    terms, counts = np.unique(shingles(words, TERM_WORDS), return_counts=True)
    weights, votes = 1 + np.log(counts, dtype=np.float32), np.zeros(BITS)
    lanes = np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for at in range(0, len(terms), TERMS_AT_ONCE):
        part = slice(at, at + TERMS_AT_ONCE)
        bits = np.unpackbits(mix(terms[part, None] ^ lanes).view(np.uint8), axis=1)
        votes += weights[part] @ bits.astype(np.float32) - weights[part].sum() / 2
    return np.packbits(votes > 0).tobytes().hex()


@F.pandas_udf(T.StringType())
def _simhash_of(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in words:
        yield pd.Series([simhash(w) for w in batch], dtype=object)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text. Equal texts have equal ones; NULL counts as empty."""
    return _simhash_of(word_hashes(text))


def lanes(print_: Column) -> Column:
    """A fingerprint's bits as an array of longs (32 bits each)."""
    return F.array(*[F.conv(F.substring(print_, i * 8 + 1, 8), 16, 10).cast("long") for i in range(BITS // 32)])


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    both = F.zip_with(lanes(a), lanes(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(both, F.lit(0), lambda total, n: total + n)


def likeness(a: Column, b: Column) -> Column:
    """The cosine similarity, from 0 to 1, that the differing bits of two fingerprints point to."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (np.pi / BITS)))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """All pairs of distinct fingerprints at most ``radius`` bits apart: fingerprint, match, distance.

    Both inputs have a column ``fingerprint``; NULL ones match nothing. The bits are cut into
    radius + 1 blocks. Two fingerprints within the radius are equal in at least one block, so
    each block in turn is put first, as the key of a table of its own, and only rows that
    share a key are compared. Repeated fingerprints are merged first; join the pairs back to
    the documents that carry them.
    """
    digits = BITS // 4
    if not 0 <= radius < digits:
        raise ValueError(f"radius must be from 0 to {digits - 1}")
    cuts = [digits * i // (radius + 1) for i in range(radius + 2)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        own = df.where(F.col("fingerprint").isNotNull()).select(F.col("fingerprint").alias(name)).distinct()
        blocks = [F.struct(F.lit(i).alias("block"), F.substring(name, a + 1, b - a).alias("key")) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
        return own.select(name, F.inline(F.array(*blocks)))

    pairs = tables(queries, "fingerprint").join(tables(prints, "match"), ["block", "key"])
    apart = distance(F.col("fingerprint"), F.col("match"))
    return pairs.select("fingerprint", "match", apart.alias("distance")).where(F.col("distance") <= radius).distinct()
