"""Divergence between sources, against one term after the other in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from newsloom.llm.source_divergence import scaled_share, source_divergence
from newsloom.llm.terms import cut_terms

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, value int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows, least, top):
    counts, langs = defaultdict(Counter), defaultdict(Counter)
    docs, groups = Counter(), {((r[2] or ""), (r[3] or "")) for r in rows}
    for _, text, lang, source, *_ in rows:
        found = TERM.findall(lower(text))
        counts[lang or "", source or ""].update(found)
        langs[lang or ""].update(found)
        docs.update((lang or "", t) for t in set(found))
    out = set()
    for lang, source in groups:
        kept = [t for t in langs[lang] if docs[lang, t] >= least]

        def rate(c, kept=kept):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        own, whole = rate(counts[lang, source]), rate(langs[lang])
        pairs = []
        for other_lang, other in groups:
            if other_lang == lang and other != source:
                q = rate(counts[lang, other])
                pairs.append((-sum((own[t] - q[t])**2 // (own[t] + q[t]) for t in kept), other.encode()))
        terms = [(-((own[t] - whole[t])**2 // (own[t] + whole[t])), t.encode()) for t in kept
                 if counts[lang, source][t] and own[t] > whole[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, i.decode(), -v, n) for n, (v, i) in enumerate(items, 1)}
    return out


def test_divergence_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeÉ日🙂K", k=rng.randint(1, 4))) for _ in range(120)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 90))) + rng.choice(["", "7x9", "\n!A"]),
             rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", "é", None]), "t", 1)
            for i in range(150)]
    rows += [(900, None, "en", "s1", None, None), (901, "", "xx", "only", None, None),
             (902, "12 !", "xx", "second", None, None), (903, "rare word", "yy", "alone", None, None)]
    rows += [rows[0]] * 5 + [(904, "common " * 3000, "en", "s2", None, None)]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=10, top=10).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert {tuple(r) for r in got} == expected(rows, 10, 10)


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_terms_end_with_their_text():
    texts = ["ab", "cd1", None, "", "É-x", "9", "Z"]
    for digits, terms in ((False, ["ab", "cd", "É", "x", "z"]), (True, ["ab", "cd1", "É", "x", "9", "z"])):
        got, doc = cut_terms(pa.array([t or "" for t in texts], pa.large_string()), digits)
        assert got.to_pylist() == terms
        assert doc.tolist() == ([0, 1, 4, 4, 6] if not digits else [0, 1, 4, 4, 5, 6])


def test_shares_of_large_counts_are_exact():
    count, total = np.array([9 * 10**14, 7]), np.array([9 * 10**14 + 7, 7])
    assert scaled_share(count, total).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(count, total)]
