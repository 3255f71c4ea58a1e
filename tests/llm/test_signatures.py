"""Near duplicates by signatures against all pairs of whole sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from routewatch.llm import signatures


def _words(rng, n):
    return ["".join(rng.choice("abdegilmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def _expected(texts):
    """doc_id: (n_shingles, component_id, kept), by comparing every pair."""
    sets = {}
    for i, text in texts:
        words = [w.lower() for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        sets[i] = {tuple(words[k:k + 4]) for k in range(len(words) - 3)} if len(words) > 3 else {tuple(words)} if words else set()
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def _found(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], "doc_id long, text string, signature string, n int")
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in signatures.near_duplicate_classes(docs).collect()}


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "One", "one", "two words", "a b c d", "A b c  d", "a b c d e"]
    for _ in range(30):
        base = _words(rng, rng.choice([9, 12, 40, 200]))
        texts += [" ".join(base), "  ".join(base).upper()]
        for _ in range(rng.randint(0, 6)):
            other = list(base)
            for _ in range(rng.randint(1, 4)):
                other[rng.randrange(len(other))] = _words(rng, 1)[0]
            texts.append(" ".join(other))
    texts += [" ".join(_words(rng, 20_000)), "x" * 50_000]
    rows = list(enumerate(texts, 3))
    expected = _expected(rows)
    assert _found(spark, rows) == expected
    assert sum(not kept for _, _, kept in expected.values()) > 40


def test_a_crowd_of_edited_copies_equals_all_pairs(spark):
    rng = random.Random(4)
    base, texts = _words(rng, 150), []
    for _ in range(200):
        copy = list(base)
        for _ in range(rng.randint(0, 10)):
            at = rng.randrange(len(copy) - 5)
            copy[at:at + rng.randint(0, 4)] = _words(rng, rng.randint(0, 3))
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    expected = _expected(rows)
    assert _found(spark, rows) == expected
    assert 10 < len({component for _, component, _ in expected.values()}) < 150


def test_no_documents(spark):
    assert _found(spark, []) == {}


def test_pairs_within_the_distance_meet_at_a_chunk(spark):
    rng = np.random.default_rng(2)
    most = 2 * signatures.VALUES // signatures.CHUNK - 1
    rows = []
    for i in range(100):
        one = rng.integers(0, 2 ** 16, signatures.VALUES).astype(np.uint16)
        other = one.copy()
        other[rng.choice(signatures.VALUES, most, replace=False)] += 1
        rows.append((i, bytearray(one.tobytes()), bytearray(other.tobytes())))
    found = spark.createDataFrame(rows, "i int, one binary, other binary").select(
        signatures.chunk_points("one").alias("a"), signatures.chunk_points("other").alias("b")).collect()
    assert all(set(r.a) & set(r.b) for r in found)


def test_values_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(9)
    agree = []
    for _ in range(300):
        x = rng.integers(0, 2 ** 63, 1200).astype(np.uint64)
        a, b = signatures.signatures([x[:1000], x[200:]])  # 800 of 1200 in common
        agree.append((a == b).mean())
    assert np.mean(agree) == pytest.approx(2 / 3, abs=0.02)
    assert np.std(agree) == pytest.approx((2 / 9 / signatures.VALUES) ** 0.5, rel=0.15)
