"""Ranked search against scoring every document for every item in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from newsloom.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    bags = {i: Counter(terms(text)) for i, text, *_ in docs if terms(text)}
    n, length = len(bags), sum(sum(b.values()) for b in bags.values())
    df, out = Counter(t for b in bags.values() for t in b), set()
    for item, text in set(items):
        scores = []
        for doc, bag in bags.items():
            m = 10 + 90 * sum(bag.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if bag[t])
            scores += [(-score, doc)] if score else []
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block", [256, 15])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(ranked_search, "SAMPLE_ROWS", 100)
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abÉ日9K", k=rng.randint(1, 4))) for _ in range(400)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))), "x") for i in range(900)]
    docs += [(1000 + i, docs[7][1], None) for i in range(15)]  # ties
    docs += [(2000, None, None), (2001, "", None), (2002, "?!", None), (2003, "a " * 50_000 + "zz", None)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 25)))) for i in range(40)]
    items += [(50, docs[7][1]), (51, None), (52, "..."), (53, "unknown"), (54, "ZZ zz"), items[0]]
    got = ranked_search.search(
        spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"), k=10).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(docs, items, 10)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []
