"""Set joins, importance resampling and whitening against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starflow.llm import parity_join, resampling, set_links, whitening
from starflow.llm.graph import connected_components

DOCS = "doc_id long, text string, score string, n long, node string"


def components(n: int, linked) -> list[int]:
    classes = list(range(n))
    for i in range(n):
        for j in range(i):
            if classes[i] != classes[j] and linked(i, j):
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    return classes


@pytest.mark.parametrize("similarity", [0.8, 0.9])
def test_large_groups_of_near_copies_lose_no_link_and_few_pairs_are_compared(spark, monkeypatch, similarity):
    rng, base = random.Random(4), list(range(100))
    bags = []
    for i in range(219):
        # Every tenth is a copy of an earlier copy, which may itself be far from the base.
        bag = set(rng.choice(bags) if i % 10 == 9 else base)
        for _ in range(rng.randint(1, 3) if i % 10 == 9 else rng.randint(0, 16)):
            bag.discard(rng.choice(base))
            bag.add(rng.randrange(100, 3000))
        bags.append(bag)
    bags.append(set(base))
    rows = spark.createDataFrame([(i, sorted(b)) for i, b in enumerate(bags)], "node long, units array<long>")
    compared, plain = [], set_links.differences
    monkeypatch.setattr(set_links, "differences", lambda pairs, b: compared.append(pairs.count()) or plain(pairs, b))
    members = set_links.shared_buckets(rows.select("node", F.lit(1).alias("bucket")))
    joined = {r.node: r.component for r in connected_components(set_links.similar_links(members, rows, similarity)).collect()}
    expected = components(len(bags), lambda i, j: len(bags[i] & bags[j]) >= similarity * len(bags[i] | bags[j]) - 1e-9)
    assert [joined.get(i, i) for i in range(len(bags))] == expected
    assert len(set(expected)) > 20
    assert sum(compared) < 220 * 219 / 2 / 8


def shingle_set(text: str | None) -> frozenset:
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
    k = min(3, len(found))
    return frozenset(tuple(found[i : i + k]) for i in range(len(found) - k + 1)) if found else frozenset()


def test_parity_join_matches_brute_force(spark):
    rng = random.Random(11)
    texts = [None, "", " \t\n", None, "one", "ONE", "one two", "one two", "É a b", "é a b", "x " * 50]
    for size in (8, 21, 40, 300, 4000):
        for _ in range(4):
            base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            for _ in range(5):
                base = list(base)
                base[rng.randrange(size)] = "Edited"
                texts.append(" ".join(base))
            texts.append(texts[-1].upper() + "\n")
    sets = [shingle_set(t) for t in texts]
    rows = [(i, t, "extra", 1, "clash") for i, t in enumerate(texts)]
    got = parity_join.similar_documents(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    linked = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])
    assert [r.component_id for r in got] == components(len(sets), linked)


def test_parity_join_of_repeated_missing_and_no_ids(spark):
    rows = [(5, "a b c d", None, 1, ""), (5, "a b c d", None, 1, ""), (5, "e f g h", None, 1, ""), (None, "e f g h", None, 1, ""), (None, "i", None, 1, "")]
    got = parity_join.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(map(tuple, got)) == {(5, 2, 5): 3, (None, 2, 5): 1, (None, 1, None): 1}
    assert parity_join.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_differing_sketch_bits_never_exceed_differing_tokens():
    rng = np.random.default_rng(2)
    for _ in range(50):
        a = rng.integers(0, 2**62, 200).astype(np.uint64)
        b = np.concatenate([a[rng.integers(0, 30) :], rng.integers(0, 2**62, 20).astype(np.uint64)])
        bits = np.bitwise_count(parity_join.parity_blocks(a, 7) ^ parity_join.parity_blocks(b, 7)).sum()
        assert bits <= len(np.setxor1d(a, b))


def expected_draw(docs: list[tuple], target: list[str], percent: int, least: int) -> Counter:
    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        return len(found), [zlib.crc32(f.encode()) % 10_000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]

    each = [(i, *features(t)) for i, t, *_ in docs]
    s, t = Counter(b for _, _, f in each for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, n, f in each:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((n >= least, i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    rows.sort(key=lambda r: (not r[0], -r[4], r[1] is None, r[1]))
    count = percent * sum(r[0] for r in rows) // 100
    return Counter((*r[1:], k + 1 if k < count else None) for k, r in enumerate(rows))


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_resampling_matches_brute_force(spark, percent):
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choices("ab cd Ef gh é2 ij-k l'm".split(), k=rng.randint(0, 9))), "extra", 0, "") for i in range(300)]
    docs += [(None, "ab cd ab cd ab", "", 0, ""), (7, docs[7][1], "", 0, ""), (301, None, "", 0, ""), (302, "", "", 0, "")]
    target = ["ab ab cd", None, "é2 gh"]
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(spark.createDataFrame(docs, DOCS), frame, percent=percent, least_words=4)
    assert Counter(map(tuple, got.collect())) == expected_draw(docs, target, percent, 4)


def test_ties_at_the_cut_off_go_to_smaller_ids_and_repeats_share_none(spark):
    rows = [(i, 5) for i in (9, 3, 3, 3, -2, None)] + [(100, 8), (101, 1)]
    got = resampling.with_ranks(spark.createDataFrame(rows, "doc_id long, score long"), F.lit(True), 4).collect()
    ranked = Counter(map(tuple, got))
    assert ranked == {(100, 8, 1): 1, (-2, 5, 2): 1, (3, 5, 3): 1, (3, 5, 4): 1, (3, 5, None): 1, (9, 5, None): 1, (None, 5, None): 1, (101, 1, None): 1}


def test_resampling_nothing(spark):
    nothing = spark.createDataFrame([], DOCS)
    assert resampling.resample(nothing, nothing).count() == 0


@pytest.mark.parametrize("kind", ["random", "clustered", "diagonal", "rank one", "one"])
def test_leading_components_are_eigenvectors(kind):
    rng = np.random.default_rng(1)
    root = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    values = {"random": rng.random(30), "clustered": np.repeat([3.0, 1.0, 1e-3], 10), "rank one": np.eye(30)[0]}.get(kind)
    matrix = np.diag([2.0] * 5 + [1.0] * 25) if kind == "diagonal" else np.ones((1, 1)) if kind == "one" else root * values @ root.T
    found, vectors = whitening.leading_components(matrix, 8)
    every = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert len(found) == {"rank one": 1, "one": 1}.get(kind, 8)
    assert np.allclose(found, every[: len(found)], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_whitening_matches_a_direct_computation(spark):
    rng = np.random.default_rng(9)
    vectors = (rng.normal(size=(80, 6)) * [3, 2, 1, 1, 0.5, 0.2]).tolist()
    odd = [None, [], [1.0] * 5, [None] + [0.0] * 5, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1e30] + [0.0] * 5]
    rows = [(i, v, "extra") for i, v in enumerate(vectors + vectors[:50] + odd)] + [(0, vectors[0], "repeated")]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string"), 4).toPandas()
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    centred = x - x.sum(0) / 80
    values, directions = (a[..., ::-1][..., :4] for a in np.linalg.eigh(centred.T @ centred / 80))
    assert len(got) == 4 * 131 and got.identity_error.max() < 1e-9 and set(got.n) == {80}
    first = got[got.vec_id < 80].drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    found, wanted = first.whitened.to_numpy().reshape(80, 4), centred @ directions / np.sqrt(values)
    assert np.allclose(found * np.sign((found * wanted).sum(0)), wanted, atol=1e-9)
    assert first.deviation.tolist()[::4] == ((80 * x - x.sum(0)) ** 2).sum(1).tolist()


def test_whitening_without_vectors_or_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
