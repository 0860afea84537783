"""The metric join against comparing all pairs, also where regions must be split."""

from __future__ import annotations

import random

import numpy as np
import pytest

from newsloom.llm import metric_join
from newsloom.llm.words import shingles

SCHEMA = "doc_id long, text string, cell int, label string"


def edited(rng, words, edits):
    words = words[:]
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 2)] = rng.choices("qrstuvw", k=rng.randint(0, 2))
    return words


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(4), []
    for family in range(12):
        base = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(8, 500))]
        chain = base
        for i in range(25):
            chain = edited(rng, chain, rng.randint(0, 2))
            texts += [" ".join(chain), " ".join(edited(rng, base, rng.randint(0, 1 + len(base) // 60)))]
    texts += [None, "", " \n", "one", "One", "one two", "one two three", "a b c d", "a b c e", "A b c d"]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(60)]
    texts += ["long " + " ".join(str(i) for i in range(30_000)), " ".join(str(i) for i in range(30_000))]
    rng.shuffle(texts)
    return [(10 + i, t, None, "x") for i, t in enumerate(texts)]


def expected(rows, size, percent):
    sets = {i: shingles(t, size) for i, t, *_ in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and len(sets[a]) and len(sets[b]):
                if percent * max(len(sets[a]), len(sets[b])) > 100 * min(len(sets[a]), len(sets[b])):
                    continue
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    one, other = sorted((root(a), root(b)))
                    label[other] = one
    return {(i, len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize(("size", "percent", "cell"), [(3, 90, 3000), (3, 90, 12), (5, 80, 12)])
def test_groups_equal_all_pairs(spark, rows, monkeypatch, size, percent, cell):
    monkeypatch.setattr(metric_join, "CELL_ROWS", cell)
    got = metric_join.similar_groups(spark.createDataFrame(rows, SCHEMA), size=size, percent=percent)
    assert {tuple(r) for r in got.collect()} == expected(rows, size, percent)


def test_linked_sets_share_a_key():
    """Also for sets whose elements crowd into few slices."""
    rng = np.random.default_rng(1)
    for _ in range(3000):
        n = int(rng.integers(1, 400))
        x = np.unique(rng.integers(0, 1 << int(rng.integers(40, 64)), n, dtype=np.uint64))
        out = int(rng.integers(0, 1 + len(x) // 10))
        y = np.union1d(rng.permutation(x)[out:], rng.integers(0, 1 << 63, out // 2, dtype=np.uint64))
        both = len(np.intersect1d(x, y))
        if 10 * both >= 9 * (len(x) + len(y) - both) and len(np.setxor1d(x, y)):
            assert len(np.intersect1d(metric_join.slice_keys(x, 90), metric_join.slice_keys(y, 90)))


def test_no_documents_give_no_rows(spark):
    assert metric_join.similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []
