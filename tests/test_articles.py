"""Article-table reports against DuckDB statements of the same rules."""

import pytest

from newsloom.plans import articles as a
from newsloom.plans import upkeep
from newsloom.session import scratch_path
from newsloom.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (a.dedupe_article_table, a.DEDUPE_ARTICLE_TABLE_SQL),
    (a.duplicate_rows_report, a.DUPLICATE_ROWS_REPORT_SQL),
    (a.section_id_collisions, a.SECTION_ID_COLLISIONS_SQL),
    (a.append_articles_keyed, a.APPEND_ARTICLES_KEYED_SQL),
    (a.daily_article_volume, a.DAILY_ARTICLE_VOLUME_SQL),
    (a.publisher_reaction_stats, a.PUBLISHER_REACTION_STATS_SQL),
    (a.top_liked_articles, a.TOP_LIKED_ARTICLES_SQL),
    (a.late_arrival_report, a.LATE_ARRIVAL_REPORT_SQL),
    (a.sentiment_distribution_daily, a.SENTIMENT_DISTRIBUTION_DAILY_SQL),
    (a.publisher_sentiment_bias, a.PUBLISHER_SENTIMENT_BIAS_SQL),
    (a.preferred_publisher_share, a.PREFERRED_PUBLISHER_SHARE_SQL),
    (a.theme_article_counts, a.THEME_ARTICLE_COUNTS_SQL),
    (a.weekday_keyword_gate, a.WEEKDAY_KEYWORD_GATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


@pytest.mark.parametrize("fn", [a.append_articles_keyed, a.dedupe_article_table,
                                upkeep.apply_score_updates])
def test_results_are_read_from_a_written_table(spark, sf001, fn):
    files = fn(spark, sf001).inputFiles()
    assert files and not any(sf001 in f for f in files)


def test_appending_reports_rejected_rows_per_batch(spark, sf001):
    rows, target = read_table(spark, sf001, "news_articles"), scratch_path(spark, "append-test")
    rejected = a.append_batches(spark, rows, target, target + "-1")
    kept = spark.read.parquet(target).count()
    assert sum(rejected.values()) == rows.count() - kept > 0 and len(rejected) > 1
    again = a.append_batches(spark, rows, target, target + "-2")
    assert sum(again.values()) == rows.count() and spark.read.parquet(target).count() == kept


def test_unmatched_score_updates_are_counted(spark, sf001):
    rows, target = read_table(spark, sf001, "news_articles"), scratch_path(spark, "merge-test")
    rows.write.partitionBy("news_day").parquet(target)
    updates = read_table(spark, sf001, "score_updates")
    missing = updates.select(*a.KEY).distinct().join(rows, a.KEY, "left_anti").count()
    assert upkeep.rewrite_scores(spark, updates, target) == missing
    assert spark.read.parquet(target).count() == rows.count()
