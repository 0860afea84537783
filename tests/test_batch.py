"""The daily batch end to end: publication, keyed reruns and resuming after a stop."""

import datetime as dt
import os

import pytest

from newsloom.plans import batch
from newsloom.session import scratch_path
from newsloom.sources.tables import read_table
from tests.oracle import assert_same

DATES = ["2024-02-14", "2024-02-15"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_publish_entity_reports(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(batch.publish_entity_reports(spark, root), root, batch.PUBLISH_ENTITY_REPORTS_SQL)


def test_rerun_rows_are_rejected(spark, sf001):
    target = os.path.join(scratch_path(spark, "publish-test"), "t")
    counts = batch.publish_runs(spark, sf001, target)
    assert counts[-1]["inserted"] == 0
    assert counts[-1]["rejected"] == counts[1]["inserted"] + counts[1]["rejected"]


def _tables(spark, work):
    out = {}
    for name in batch.REPORT_KEYS:
        path = os.path.join(work, "published", name)
        if os.path.exists(path):
            out[name] = sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)
    arts = spark.read.parquet(os.path.join(work, "news_articles.parquet"))
    out["articles"] = sorted(map(tuple, arts.select(
        "section", "article_id", "news_day", "score", "label").collect()), key=repr)
    return out


@pytest.fixture(scope="module")
def one_run(spark, sf001):
    work = scratch_path(spark, "range")
    log = batch.run_dates(spark, sf001, work, DATES)
    assert {r.step for r in log.collect()} == set(batch.STEPS)
    return work


def test_a_range_equals_single_dates(spark, sf001, one_run):
    single = scratch_path(spark, "single")
    for date in DATES:
        batch.run_dates(spark, sf001, single, [date])
    assert _tables(spark, one_run) == _tables(spark, single)


def test_resume_equals_clean_run(spark, sf001, one_run):
    stopped = scratch_path(spark, "stopped")
    with pytest.raises(batch.BatchStopped):
        batch.run_dates(spark, sf001, stopped, DATES, stop_after="entity_news")
    batch.run_dates(spark, sf001, stopped, DATES)
    assert _tables(spark, one_run) == _tables(spark, stopped)
    # Running the finished dates again publishes nothing new.
    batch.run_dates(spark, sf001, stopped, DATES)
    assert _tables(spark, one_run) == _tables(spark, stopped)


def test_backfills_cover_every_stored_day(spark, sf001, monkeypatch):
    ran = []
    monkeypatch.setattr(batch, "run_dates", lambda spark, root, work, dates, **_: ran.append(dates))
    monkeypatch.setattr(batch, "published_summary", lambda spark, work: None)
    batch.backfill_date_range(spark, sf001)
    batch.resume_after_stop(spark, sf001)
    days = {r.news_day for r in read_table(spark, sf001, "news_articles").select("news_day").collect()}
    assert all(days <= {d - dt.timedelta(days=1) for d in dates} for dates in ran) and len(ran) == 3


def test_daily_run_publishes(spark, sf001):
    out = batch.daily_batch_run(spark, sf001).collect()
    assert any(r.output == "scored_articles" for r in out)
    assert all(r.n_rows > 0 for r in out)
