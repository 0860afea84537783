"""TF-IDF and article scores against independent pure-Python models on generated input."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsloom.operators.tfidf import tfidf_scores

WORDS = ["a", "b", "c", "d", "e", "f"]

docs_strategy = st.lists(
    st.tuples(st.sampled_from(["g1", "g2"]), st.lists(st.sampled_from(WORDS), max_size=8)),
    min_size=1, max_size=12)


def model(docs, k):
    """Sublinear, L2-normalised TF-IDF summed per term over each group's
    k most frequent terms (ties by term); empty documents still count in N."""
    out = {}
    for g in sorted({g for g, _ in docs}):
        group = [toks for gg, toks in docs if gg == g]
        total = Counter(t for toks in group for t in toks)
        vocab = sorted(total, key=lambda t: (-total[t], t))[:k]
        n = len(group)
        df = {t: sum(1 for toks in group if t in toks) for t in vocab}
        sums = Counter()
        for toks in group:
            tf = Counter(t for t in toks if t in vocab)
            w = {t: (1 + math.log(c)) * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in tf.items()}
            norm = math.sqrt(sum(x * x for x in w.values()))
            for t, x in w.items():
                sums[t] += x / norm
        for t, x in sums.items():
            out[(g, t)] = x
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=docs_strategy, k=st.integers(min_value=1, max_value=6))
def test_tfidf_matches_model(spark, docs, k):
    rows = [(g, str(i), toks) for i, (g, toks) in enumerate(docs)]
    df = spark.createDataFrame(rows, "g string, doc_id string, tokens array<string>")
    got = {(r.g, r.term): r.score for r in tfidf_scores(df, ["g"], "doc_id", "tokens", k).collect()}
    want = model(docs, k)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9), key


POLARITY = {"up": 0.8, "gain": 0.35, "flat": 0.0, "down": -0.6, "loss": -0.05}

token_lists = st.lists(st.lists(st.sampled_from(list(POLARITY) + ["unknown"]), max_size=7),
                       min_size=1, max_size=10)


def score_model(tokens):
    """Mean polarity over every token (unknown words count as 0), means and
    sums of the positive and negative ones, rounded half to even at two
    places, and the class of the rounded mean.  Each value comes with a flag
    saying whether its exact value sits on a rounding tie, where the order
    of a floating-point sum may round it either way."""
    def r2(x):
        if x is None:
            return None, False
        tie = abs(abs(x * 100) % 1 - 0.5) < 1e-9
        return float(round(x * 100)) / 100, tie

    def mean(xs):
        return math.fsum(xs) / len(xs) if xs else None
    ps = [POLARITY.get(t, 0.0) for t in tokens]
    pos = [p for p in ps if p > 0]
    neg = [p for p in ps if p < 0]
    score = r2(mean(ps))
    label = 0 if score[0] is None else (1 if score[0] >= 0.15 else -1 if score[0] <= -0.05 else 0)
    return (score, r2(mean(pos)), r2(mean(neg)), r2(math.fsum(pos)), r2(math.fsum(neg)),
            (label, score[1]))
