"""Keyword rankings and product links against DuckDB and worked examples."""

import pytest
from pyspark.sql import functions as F

from newsloom.operators.products import match_products, product_lists
from newsloom.operators.scaling import minmax_scale
from newsloom.operators.surface import surface_of
from newsloom.operators.tfidf import rank_terms, tfidf_scores
from newsloom.plans import keywords as k
from tests.oracle import assert_same

CASES = [
    (k.tfidf_keywords_by_day, k.TFIDF_KEYWORDS_BY_DAY_SQL),
    (k.tfidf_bigrams_by_day, k.TFIDF_BIGRAMS_BY_DAY_SQL),
    (k.tfidf_keywords_weekly, k.TFIDF_KEYWORDS_WEEKLY_SQL),
    (k.top_terms_raw_count, k.TOP_TERMS_RAW_COUNT_SQL),
    (k.surface_form_lookup, k.SURFACE_FORM_LOOKUP_SQL),
    (k.link_keywords_to_products, k.LINK_KEYWORDS_TO_PRODUCTS_SQL),
    (k.keyword_product_rows, k.KEYWORD_PRODUCT_ROWS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


@pytest.mark.parametrize("vocab,expected", [
    (3, {"chip": (2.453513, 1.0), "bank": (1.630484, 0.397151), "export": (1.088281, 0.0)}),
    (50, {"chip": (2.453513, 1.0), "bank": (1.497856, 0.502334), "export": (1.009949, 0.248253),
          "rate": (0.533235, 0.0)}),
])
def test_tfidf_worked_example(spark, vocab, expected):
    docs = spark.createDataFrame(
        [("g", "1", ["chip", "chip", "export"]), ("g", "2", ["chip", "bank"]),
         ("g", "3", ["bank", "rate", "export", "bank"]), ("g", "4", ["chip"]), ("g", "5", [])],
        "g string, doc_id string, tokens array<string>")
    out = minmax_scale(tfidf_scores(docs, ["g"], "doc_id", "tokens", vocab), "score", ["g"], "scaled")
    got = {r.term: (round(r.score, 6), round(r.scaled, 6)) for r in out.collect()}
    assert got == expected


def test_surface_example(spark):
    df = spark.createDataFrame([('Shares of "biotech"·pharma rise', "bio"), ("no match", "bio")],
                               "title string, term string")
    got = [r[0] for r in df.select(surface_of(F.col("title"), F.col("term"))).collect()]
    assert got == ["biotech", None]


def test_large_catalogues_give_the_same_matches(spark):
    """Made-up products, with repeated substrings, a short and an empty description."""
    products = spark.createDataFrame(
        [(1, "a", "A", "f", "banana bread"), (2, "b", "B", "f", "ban"), (3, "c", "C", "f", ""),
         (4, "d", "D", "f", None), (5, "e", "E", "f", "an"), (6, "g", "G", "f", "bandana")],
        "ord int, product_code string, product_name string, fund_code string, description string")
    keywords = spark.createDataFrame([("an",), ("ban",), ("bread",), ("x",), ("banana breads",)], "keyword string")
    small = match_products(keywords, products)
    large = match_products(keywords, products, broadcast_rows=0)
    assert sorted(map(tuple, large.collect())) == sorted(map(tuple, small.collect()))
    lists = {r.keyword: [p.ord for p in r.products] for r in product_lists(large, top=3).collect()}
    assert lists == {"an": [1, 2, 5], "ban": [1, 2, 6]}


def test_documents_are_computed_once(spark):
    """Ranking and scaling read the scores several times; the documents are not computed again."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([("a", i, ["x", f"w{i % 3}"]) for i in range(12)],
                                 "g string, doc_id long, tokens array<string>")
    docs = docs.mapInArrow(counted, docs.schema)
    scores = rank_terms(tfidf_scores(docs, ["g"], "doc_id", "tokens", 5), ["g"])
    assert minmax_scale(scores, "score", ["g"], "scaled").count() == 4
    assert seen.value == 12
