"""Fund-theme, trending and ESG keyword jobs, checked by their laws."""

import datetime as dt

import pytest

from newsloom.plans import themes as t
from newsloom.plans.keywords import link_keywords_to_products
from newsloom.sources.tables import read_table


@pytest.fixture(scope="module")
def etf(spark, sf001):
    return t.etf_theme_keywords(spark, sf001).collect()


def test_theme_keywords_laws(spark, sf001, etf):
    assert 0 < len(etf) <= t.THEME_KEYWORDS
    products = t.etf_theme_products(spark, sf001).collect()
    for r in etf:
        assert r.type == "ETF" and r.day == dt.date(2024, 3, 14)
        assert r.keyword != "etf"
        n = sum(p.keyword == r.keyword for p in products)
        assert 2 <= n <= 10
        assert r.product_codes.split(" / ") == [p.product_code for p in products
                                                if p.keyword == r.keyword]
        assert 5.0 - 1e-9 <= r.score <= 105.0 + 1e-9


def test_trending_excludes_theme_keywords(spark, sf001, etf):
    rows = t.trending_keywords_daily(spark, sf001).collect()
    assert 0 < len(rows) <= 6
    assert not {r.keyword for r in rows} & {r.keyword for r in etf}
    assert all(r.product_names is None and 0 <= r.score <= 100 for r in rows)


def test_weekend_data_day_publishes_nothing(spark, sf001):
    # 2024-03-17 is a Sunday, so its data day 2024-03-16 is a Saturday.
    assert t.trending_keywords_daily(spark, sf001, "2024-03-17").count() == 0
    assert t.etf_theme_keywords(spark, sf001, "2024-03-17").count() == 0


def test_esg_keywords_are_allowed_and_linked(spark, sf001):
    rows = t.esg_weekly_keywords(spark, sf001).collect()
    assert rows
    allowed = {r.word for r in read_table(spark, sf001, "esg_terms").collect()}
    allowed |= set(t.ESG_KEYWORD_REPAIRS.values())
    linked = {r.keyword: r for r in link_keywords_to_products(spark, sf001).collect()}
    for r in rows:
        assert r.type == "ESG" and r.day == dt.date(2024, 3, 8)
        assert r.keyword in allowed and r.keyword != "esg"
        if r.keyword in linked:
            assert r.product_codes == linked[r.keyword].product_codes


def test_no_keyword_is_known_as_another_kind_of_word(spark, sf001):
    tags = {}
    for r in read_table(spark, sf001, "word_tags").collect():
        tags.setdefault(r.word.lower(), set()).add(r.tag)
    first, last = "2024-02-10", "2024-02-20"
    found = {r.keyword.lower() for job in (t.trending_keywords_daily, t.etf_theme_keywords)
             for r in job(spark, sf001, first, last).collect()}
    assert len(found) > 6
    assert all(tags.get(w, {"NNG"}) & {"NNG", "NNP", "SL"} for w in found)
