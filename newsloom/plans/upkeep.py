"""Keeping the article table current: score merges, drift, charset repair, snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.charset import repair_charset
from newsloom.operators.rows import distinct_rows, pick_per_key
from newsloom.session import scratch_path, stage
from newsloom.sources.sinks import update_by_key
from newsloom.sources.snapshots import read_snapshot, select_snapshot, write_snapshot
from newsloom.sources.tables import ARTICLES, SCORE_UPDATES, as_date, copied_articles, read_table

log = logging.getLogger(__name__)

KEY = ["section", "article_id"]
SCORE_COLS = ["pos_mean", "neg_mean", "pos_sum", "neg_sum", "label", "score"]


def latest_updates(updates: DataFrame) -> DataFrame:
    """The winning update per key: latest scored_at, ties by the largest update_id."""
    return pick_per_key(updates, KEY, [F.col("scored_at"), F.col("update_id")],
                        cols=SCORE_COLS + ["run_day", "scored_at", "update_id"])


def merge_scores(articles: DataFrame, winners: DataFrame) -> DataFrame:
    """Every article row whose key has a winner takes its six score values, nulls
    included; other rows and all other columns stay.  Inserts nothing.

    Applying the same winners twice gives the same table.
    """
    hit = winners.select(*KEY, F.lit(True).alias("_hit"),
                         *[F.col(c).alias(f"_new_{c}") for c in SCORE_COLS])
    merged = articles.join(hit, KEY, "left")
    return merged.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in SCORE_COLS else F.col(c) for c in articles.columns])


def rewrite_scores(spark: SparkSession, updates: DataFrame, target: str) -> int:
    """Give every row of the article table at ``target`` (partitioned by news_day) the six
    score values of its key's winning update, nulls included.  Inserts nothing.

    Returns how many winners match no article.  A second merge changes nothing.
    """
    unmatched = update_by_key(spark, target, latest_updates(updates), KEY, SCORE_COLS)
    log.info("score updates without an article: %d", unmatched)
    return unmatched


def apply_score_updates(spark: SparkSession, root: str) -> DataFrame:
    """The whole article table after merging the winning score updates by key.

    The merge rewrites a copy in the work folder; the given table stays as it is.
    """
    target = copied_articles(spark, root)
    rewrite_scores(spark, read_table(spark, root, SCORE_UPDATES), target)
    return spark.read.parquet(target).select(
        "article_id", "section", "stored_at", *SCORE_COLS[:4], "label", "score")


def unmatched_updates(spark: SparkSession, root: str) -> DataFrame:
    """Winning updates whose key matches no article (they are never inserted)."""
    arts = read_table(spark, root, ARTICLES).select(*KEY).distinct()
    return latest_updates(read_table(spark, root, SCORE_UPDATES)).join(arts, KEY, "left_anti")


APPLY_SCORE_UPDATES_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY section, article_id
                                   ORDER BY scored_at DESC, update_id DESC) AS rn
                          FROM score_updates) WHERE rn = 1)
SELECT a.article_id, a.section, a.stored_at,
  CASE WHEN w.update_id IS NOT NULL THEN w.pos_mean ELSE a.pos_mean END AS pos_mean,
  CASE WHEN w.update_id IS NOT NULL THEN w.neg_mean ELSE a.neg_mean END AS neg_mean,
  CASE WHEN w.update_id IS NOT NULL THEN w.pos_sum ELSE a.pos_sum END AS pos_sum,
  CASE WHEN w.update_id IS NOT NULL THEN w.neg_sum ELSE a.neg_sum END AS neg_sum,
  CASE WHEN w.update_id IS NOT NULL THEN w.label ELSE a.label END AS label,
  CASE WHEN w.update_id IS NOT NULL THEN w.score ELSE a.score END AS score
FROM news_articles a LEFT JOIN w ON a.section = w.section AND a.article_id = w.article_id
"""


def score_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run day, how many stored classes the winning updates would change."""
    winners = latest_updates(read_table(spark, root, SCORE_UPDATES)).select(
        *KEY, "run_day", F.col("label").alias("new_label"), F.col("score").alias("new_score"))
    stored = distinct_rows(read_table(spark, root, ARTICLES), keep=KEY + ["label", "score"])
    stored = stored.select(*KEY, F.lit(True).alias("_hit"), F.col("label").alias("old_label"),
                           F.col("score").alias("old_score"))
    pairs = winners.join(stored, KEY, "left")
    both = F.col("new_score").isNotNull() & F.col("old_score").isNotNull()
    per = pairs.groupBy(*KEY, "run_day").agg(
        F.max(F.coalesce(F.col("_hit"), F.lit(False))).alias("matched"),
        F.max(F.col("_hit") & ~F.col("new_label").eqNullSafe(F.col("old_label"))).alias("changed"),
        F.sum(F.when(both, F.abs(F.col("new_score") - F.col("old_score")))).alias("abs_sum"),
        F.count(F.when(both, F.lit(1))).alias("abs_n"))
    return per.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.count(F.when(F.col("matched"), F.lit(1))).alias("n_matched"),
        F.count(F.when(F.col("changed"), F.lit(1))).alias("n_label_changed"),
        F.try_divide(F.sum("abs_sum"), F.sum("abs_n")).alias("mean_abs_change"))


SCORE_DRIFT_REPORT_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY section, article_id
                                   ORDER BY scored_at DESC, update_id DESC) AS rn
                          FROM score_updates) WHERE rn = 1),
a AS (SELECT section, article_id, label, score FROM (SELECT DISTINCT * FROM news_articles)),
j AS (SELECT w.section, w.article_id, w.run_day, w.label AS nl, w.score AS ns,
             a.label AS ol, a.score AS os, a.article_id IS NOT NULL AS hit
      FROM w LEFT JOIN a ON a.section = w.section AND a.article_id = w.article_id),
per AS (SELECT section, article_id, run_day, bool_or(hit) AS matched,
               bool_or(hit AND nl IS DISTINCT FROM ol) AS changed
        FROM j GROUP BY section, article_id, run_day),
m AS (SELECT run_day, avg(abs(ns - os)) AS mean_abs_change FROM j
      WHERE hit AND ns IS NOT NULL AND os IS NOT NULL GROUP BY run_day)
SELECT run_day, count(*) AS n_updates, count(*) FILTER (WHERE matched) AS n_matched,
  count(*) FILTER (WHERE changed) AS n_label_changed, any_value(m.mean_abs_change) AS mean_abs_change
FROM per LEFT JOIN m USING (run_day) GROUP BY run_day
"""


def repaired_titles(articles: DataFrame) -> DataFrame:
    """Distinct rows with title and title_terms repaired, plus flags.

    ``ok`` is false when either text needed repair and could not be decoded.
    """
    rows = distinct_rows(articles, keep=["section", "article_id", "stored_at", "title", "title_terms"])
    t, tt = repair_charset(F.col("title")), repair_charset(F.col("title_terms"))
    return rows.select("section", "article_id", "stored_at", t.alias("_t"), tt.alias("_tt")).select(
        "section", "article_id", "stored_at",
        F.col("_t.text").alias("title"), F.col("_tt.text").alias("title_terms"),
        (F.col("_t.changed") | F.col("_tt.changed")).alias("repaired"),
        (F.col("_t.ok") & F.col("_tt.ok")).alias("ok"))


def repair_mojibake(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Titles repaired from EUC-KR-read-as-Latin-1.

    Rows that can't be repaired are written to ``rejects`` (by default a new table in the
    work folder) instead.
    """
    checked = stage(repaired_titles(read_table(spark, root, ARTICLES)), "repaired-titles")
    checked.filter("not ok").drop("ok", "repaired").write.mode("append").parquet(
        rejects or scratch_path(spark, "unrepaired-titles"))
    return checked.filter("ok").drop("ok")


DEFAULT_SNAPSHOT_DAY = "2024-03-14"


def snapshot_day(spark: SparkSession, articles: DataFrame, day, base: str) -> DataFrame:
    """Write one day's rows as a CSV snapshot under ``base`` and read it back."""
    d = as_date(day)
    write_snapshot(select_snapshot(articles.filter(F.col("news_day") == F.lit(d))), base)
    return read_snapshot(spark, base, d)


def snapshot_articles_csv(spark: SparkSession, root: str, day=DEFAULT_SNAPSHOT_DAY,
                          base: str | None = None) -> DataFrame:
    """Round trip of one day of the article table through its dated CSV snapshot."""
    base = base or scratch_path(spark, "snapshots")
    return snapshot_day(spark, read_table(spark, root, ARTICLES), day, base)


SNAPSHOT_ARTICLES_CSV_SQL = """
SELECT article_id, section, published_at, title, body, url, title_terms, body_terms, score, label,
       likes, angry, publisher
FROM news_articles WHERE news_day = DATE '2024-03-14'
"""
