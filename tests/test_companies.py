"""Company reports against DuckDB statements of the same rules."""

import pytest

from newsloom.plans import companies as c
from tests.oracle import assert_same

CASES = [
    (c.normalize_company_list, c.NORMALIZE_COMPANY_LIST_SQL),
    (c.entity_sentiment_daily, c.ENTITY_SENTIMENT_DAILY_SQL),
    (c.entity_sentiment_weekly, c.ENTITY_SENTIMENT_WEEKLY_SQL),
    (c.entity_sentiment_backfill, c.ENTITY_SENTIMENT_BACKFILL_SQL),
    (c.entity_mentions_daily, c.ENTITY_MENTIONS_DAILY_SQL),
    (c.entity_sentiment_trend_7d, c.ENTITY_SENTIMENT_TREND_7D_SQL),
    (c.entity_cooccurrence, c.ENTITY_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ngram_matching_equals_broadcast(spark, request, which):
    from newsloom.operators.entities import company_names, match_entities
    from newsloom.sources.tables import read_table
    root = request.getfixturevalue(which)
    rows = read_table(spark, root, "news_articles").select("section", "article_id", "title_terms")
    names = company_names(read_table(spark, root, "companies")).select("name")
    # Made-up edge names: one character, one inside another, punctuation, Latin.
    extra = spark.createDataFrame([("전",), ("전자",), ("S&P 500",), ("A.B",), ("ETF",)], "name string")
    names = names.unionByName(extra).distinct()
    a = match_entities(rows, names, strategy="broadcast").collect()
    b = match_entities(rows, names, strategy="ngram").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_sentiment_backfill_equals_daily_runs(spark, sf001):
    from newsloom.sources.tables import read_table
    arts, comps = read_table(spark, sf001, "news_articles"), read_table(spark, sf001, "companies")
    back = sorted(map(tuple, c.entity_sentiment_runs(arts, comps, "2024-02-10", "2024-02-16")
                      .collect()))
    daily = []
    for d in range(10, 17):
        daily += map(tuple, c.entity_sentiment(arts, comps, f"2024-02-{d:02d}").collect())
    assert back == sorted(daily)
