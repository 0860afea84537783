"""Company article picks (against DuckDB) and company keywords (by their laws)."""

import pytest

from newsloom.plans import company_news as cn
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_news_picks_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(cn.entity_news_picks(spark, root), root, cn.ENTITY_NEWS_PICKS_SQL)


@pytest.mark.parametrize("run_date", ["2024-02-15", "2024-01-23"])
def test_keyword_laws(spark, sf001, run_date):
    out = cn.entity_keywords_daily(spark, sf001, run_date)
    rows = out.collect()
    assert rows, "some company has keywords"
    per_name = {}
    for r in rows:
        per_name.setdefault(r.name, []).append(r)
        assert r.label in (-1, 0, 1)
        assert 0.05 - 1e-9 <= r.score <= 1.0 + 1e-9
        assert r.keyword != r.name
    for name, rs in per_name.items():
        assert len(rs) <= 10
        assert len({r.keyword for r in rs}) == len(rs)
        for lab in (-1, 0, 1):
            assert sum(r.label == lab for r in rs) <= 5
    quota = {r.name: r for r in cn.neutral_keyword_quota(spark, sf001, run_date).collect()}
    for name, rs in per_name.items():
        q = quota[name]
        assert q.quota == max(0, 10 - q.n_negative - q.n_positive)
        assert sum(r.label == 0 for r in rs) <= q.quota
