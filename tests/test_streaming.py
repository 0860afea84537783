"""Streaming jobs: final results against DuckDB, and restarts mid-stream."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from newsloom.streaming import jobs as sj
from newsloom.streaming.runner import StreamRun
from tests.oracle import assert_same

CASES = [
    (sj.stream_top_terms, sj.STREAM_TOP_TERMS_SQL),
    (sj.stream_article_dedupe, sj.STREAM_ARTICLE_DEDUPE_SQL),
    (sj.stream_daily_volume, sj.STREAM_DAILY_VOLUME_SQL),
    (sj.stream_entity_mentions, sj.STREAM_ENTITY_MENTIONS_SQL),
    (sj.stream_sentiment_alerts, sj.STREAM_SENTIMENT_ALERTS_SQL),
    (sj.stream_score_merge, sj.STREAM_SCORE_MERGE_SQL),
    (sj.stream_page_extraction, sj.STREAM_PAGE_EXTRACTION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_final_result_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def _split_table(src_root: str, dst_root: str, table: str, order: str, parts: int) -> list[str]:
    """Sorted slices of one table as separate Parquet files (not yet visible)."""
    data = pq.read_table(os.path.join(src_root, f"{table}.parquet")).sort_by(order)
    n = data.num_rows
    staged = []
    for i in range(parts):
        piece = data.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst_root, f"_{table}-{i}.parquet")
        pq.write_table(piece, path)
        staged.append(path)
    os.makedirs(os.path.join(dst_root, f"{table}.parquet"), exist_ok=True)
    return staged


def _arrive(dst_root: str, table: str, staged: str, i: int) -> None:
    shutil.copy(staged, os.path.join(dst_root, f"{table}.parquet", f"part-{i:03d}.parquet"))


@pytest.fixture
def arriving(sf001):
    """A table folder whose article and update tables arrive in three slices."""
    root = tempfile.mkdtemp(prefix="newsloom-arrive-")
    for name in ("companies", "stop_words"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    arts = _split_table(sf001, root, "news_articles", "stored_at", 3)
    ups = _split_table(sf001, root, "score_updates", "scored_at", 3)
    return root, arts, ups


def test_restarts_keep_results_whole(spark, sf001, arriving):
    root, arts, ups = arriving
    runs = {name: StreamRun(spark, name)
            for name in ("terms", "dedupe", "merge", "volume", "mentions", "alerts")}
    for i in range(3):
        _arrive(root, "news_articles", arts[i], i)
        _arrive(root, "score_updates", ups[i], i)
        # Each pass stops after what has arrived; the next one resumes.
        sj.start_top_terms(spark, root, runs["terms"], max_files=1)
        sj.start_article_dedupe(spark, root, runs["dedupe"], max_files=1)
        sj.start_score_merge(spark, root, runs["merge"], max_files=1)
        sj.start_daily_volume(spark, root, runs["volume"], max_files=1)
        sj.start_entity_mentions(spark, root, runs["mentions"], max_files=1)
        sj.start_sentiment_alerts(spark, root, runs["alerts"], max_files=1)
    # A rerun with nothing new changes nothing.
    sj.start_top_terms(spark, root, runs["terms"])
    assert_same(sj.top_terms_result(spark, runs["terms"]), sf001, sj.STREAM_TOP_TERMS_SQL)
    assert_same(sj.article_dedupe_result(spark, runs["dedupe"]), sf001,
                sj.STREAM_ARTICLE_DEDUPE_SQL)
    assert_same(sj.score_merge_result(spark, sf001, runs["merge"]), sf001,
                sj.STREAM_SCORE_MERGE_SQL)
    assert_same(sj.daily_volume_result(spark, runs["volume"]), sf001, sj.STREAM_DAILY_VOLUME_SQL)
    assert_same(sj.entity_mentions_result(spark, runs["mentions"]), sf001,
                sj.STREAM_ENTITY_MENTIONS_SQL)
    assert_same(sj.sentiment_alerts_result(spark, runs["alerts"]), sf001,
                sj.STREAM_SENTIMENT_ALERTS_SQL)
    final = sj.final_days(spark, runs["volume"]).collect()
    assert final and all(r.n_articles >= 0 for r in final)
    # Each final day was emitted once, with its final on-time count.
    emitted = sj.emitted_days(spark, runs["volume"]).collect()
    keys = [(r.section, r.news_day) for r in emitted]
    assert len(keys) == len(set(keys)) == len(final)
    want = {(r.section, r.news_day): r.n_articles
            for r in sj.daily_volume_result(spark, runs["volume"]).collect()}
    assert all(want[(r.section, r.news_day)] == r.n_articles for r in emitted)


def test_score_merge_upserts_target(spark, sf001, arriving):
    root, arts, ups = arriving
    target = os.path.join(tempfile.mkdtemp(prefix="newsloom-target-"), "articles")
    spark.read.parquet(os.path.join(sf001, "news_articles.parquet")).write \
        .partitionBy("news_day").parquet(target)
    run = StreamRun(spark, "merge-target")
    for i in range(3):
        _arrive(root, "score_updates", ups[i], i)
        sj.start_score_merge(spark, root, run, max_files=1, target=target)
    got = spark.read.parquet(target).select(
        "article_id", "section", "stored_at", "pos_mean", "neg_mean", "pos_sum", "neg_sum",
        "label", "score")
    assert_same(got, sf001, sj.STREAM_SCORE_MERGE_SQL)


def test_page_extraction_across_restarts(spark, sf001):
    from newsloom.plans.ingest import PAGE_FETCH_FAILURES_SQL
    root = tempfile.mkdtemp(prefix="newsloom-pages-")
    staged = _split_table(sf001, root, "news_pages", "fetched_at", 3)
    run = StreamRun(spark, "pages")
    for i in range(3):
        _arrive(root, "news_pages", staged[i], i)
        sj.start_page_extraction(spark, root, run, max_files=1)
    assert_same(sj.page_extraction_result(spark, run), sf001, sj.STREAM_PAGE_EXTRACTION_SQL)
    assert_same(sj.page_quarantine(spark, run), sf001, PAGE_FETCH_FAILURES_SQL)
