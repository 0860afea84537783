"""Word-vector training, subword vectors and trained scoring, checked by their laws."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from newsloom.plans import training as tr
from tests.oracle import duck_rows

DAY = "2024-03-14"


def test_trained_vocabulary_is_exact(spark, sf001):
    got = tr.train_word_vectors(spark, sf001, "2024-03-15").collect()
    _, rows = duck_rows(sf001, f"""
        SELECT w FROM (SELECT unnest(list_filter(string_split_regex(body_terms, '\\s+'),
          lambda x: x <> '')) AS w FROM news_articles
          WHERE news_day = DATE '{DAY}' AND body <> 'blank')
        GROUP BY w HAVING count(*) >= 5""")
    assert {r.word for r in got} == {w for (w,) in rows}
    assert all(r.day == dt.date(2024, 3, 14) and len(r.vector) == 100
               and all(math.isfinite(x) for x in r.vector) for r in got)


def test_a_large_day_is_trained_on_more_cores(spark, monkeypatch):
    docs = spark.createDataFrame([(["a", "b"] * 60,)] * 100, "tokens array<string>")
    assert tr.training_partitions(docs) == tr.PARTITIONS
    monkeypatch.setattr(tr, "PARTITIONS", 1)
    monkeypatch.setattr(tr, "PARTITION_TOKENS", 5_000)
    assert tr.training_partitions(docs) == min(2, spark.sparkContext.defaultParallelism)
    assert tr.training_partitions(docs.limit(0)) == 1


def test_no_core_is_idle_on_a_day_of_several_hundred_thousand_tokens(spark, monkeypatch):
    monkeypatch.setattr(tr, "PARTITIONS", 1)
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(60 * cores).select(F.array_repeat(F.lit("a"), 1_000).alias("tokens"))
    assert tr.training_partitions(docs) == cores


def test_vectors_reflect_shared_contexts(spark):
    # Made-up corpus: words of one group always appear together.
    rng = random.Random(3)
    groups = [[f"a{i}" for i in range(5)], [f"b{i}" for i in range(5)], [f"c{i}" for i in range(5)]]
    docs = []
    for _ in range(300):
        g = rng.choice(groups)
        docs.append((" ".join(rng.choice(g) for _ in range(12)),))
    df = spark.createDataFrame(docs, "t string").select(F.split("t", " ").alias("tokens"))
    vec = {r.word: np.array(r.vector) for r in
           tr.train_vectors(df, dim=20, epochs=5, num_partitions=1, seed=1).collect()}

    def cos(a, b):
        return float(vec[a] @ vec[b] / np.linalg.norm(vec[a]) / np.linalg.norm(vec[b]))

    same = np.mean([cos(g[i], g[j]) for g in groups for i in range(5) for j in range(i + 1, 5)])
    cross = np.mean([cos(a, b) for a in groups[0] for b in groups[1] + groups[2]])
    assert same > cross + 0.2, (same, cross)


def test_subword_vectors_brute_force(spark):
    known = spark.createDataFrame(
        [("삼성전자", [1.0, 0.0]), ("삼성물산", [0.0, 1.0]), ("전자", [1.0, 1.0])],
        "word string, vector array<double>")
    words = spark.createDataFrame([("삼성전기",), ("xyz",)], "word string")
    got = {r.word: (r.vector, r.n_ngrams) for r in tr.subword_vectors_for(words, known).collect()}

    def grams(w):
        s = f"<{w}>"
        return {s[i:i + n] for n in range(3, 7) for i in range(len(s) - n + 1)}

    kv = {r.word: np.array(r.vector) for r in known.collect()}
    gram_vec = {}
    for g in set().union(*(grams(w) for w in kv)):
        have = [kv[w] for w in kv if g in grams(w)]
        gram_vec[g] = np.mean(have, axis=0)
    hit = [gram_vec[g] for g in grams("삼성전기") if g in gram_vec]
    assert "xyz" not in got
    assert got["삼성전기"][1] == len(hit)
    assert np.allclose(got["삼성전기"][0], np.mean(hit, axis=0))


def test_trained_scoring_laws(spark, sf001):
    out = tr.score_articles_trained(spark, sf001).collect()
    _, keys = duck_rows(sf001, f"""SELECT DISTINCT section, article_id FROM news_articles
                                   WHERE news_day = DATE '{DAY}' AND body <> 'blank'""")
    assert Counter((r.section, r.article_id) for r in out) == Counter(map(tuple, keys))
    for r in out:
        if r.score is not None:
            assert -1 <= r.score <= 1
            assert r.label == (1 if r.score >= 0.15 else -1 if r.score <= -0.05 else 0)
        assert r.pos_sum >= 0 >= r.neg_sum
        assert (r.pos_mean is None) == (r.pos_sum == 0)
        assert (r.neg_mean is None) == (r.neg_sum == 0)


def test_trained_scoring_writes(spark, sf001):
    import os
    from newsloom.session import scratch_path
    base = scratch_path(spark, "trained-run")
    table = os.path.join(base, "articles")
    spark.read.parquet(os.path.join(sf001, "news_articles.parquet")).write \
        .partitionBy("news_day").parquet(table)
    lexicon = spark.read.parquet(os.path.join(sf001, "seed_lexicon.parquet"))
    res = tr.run_trained_scoring(spark, table, lexicon, os.path.join(base, "vectors"),
                                 os.path.join(base, "snapshots"), "2024-03-15")
    assert res["unmatched"] == 0 and res["matched"] > 0
    day = dt.date(2024, 3, 14)
    vecs = spark.read.parquet(os.path.join(base, "vectors"))
    assert vecs.filter(F.col("day") == F.lit(day)).count() > 0
    after = spark.read.parquet(table)
    assert after.count() == spark.read.parquet(os.path.join(sf001, "news_articles.parquet")).count()
    scored = after.filter((F.col("news_day") == F.lit(day)) & (F.col("body") != "blank"))
    for r in scored.collect():
        if r.score is not None:
            assert r.label == (1 if r.score >= 0.15 else -1 if r.score <= -0.05 else 0)


def test_day_without_frequent_words_gives_no_vectors(spark):
    # Made-up corpus where no word reaches the minimum count of five.
    df = spark.createDataFrame([(["a", "b", "c"],), (["a", "d"],)], "tokens array<string>")
    assert tr.train_vectors(df).count() == 0
