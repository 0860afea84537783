"""Incremental versions of the article-table jobs, as Structured Streaming queries.

Each job has three parts:

* ``start_*`` runs the query over what has arrived and stops; calling it again
  with the same :class:`StreamRun` resumes from the checkpoint;
* ``*_result`` reads the job's current result from its batch log;
* the ``(spark, table_folder)`` function runs the job once over the whole
  table folder and returns the final result, which equals the batch job.

Exact repeats (a rerun that appended the same rows twice) are removed with
streaming de-duplication on a 128-bit row fingerprint; running counts,
latest-per-key picks and de-duplication keep their state in the state store,
so each micro-batch only touches its own rows and the keys they hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.text import split_words
from newsloom.operators import pages as pg
from newsloom.operators.entities import company_names, match_entities
from newsloom.operators.rows import FP, pick_per_key, with_fingerprint
from newsloom.operators.scaling import COMPARE_PLACES
from newsloom.plans.ingest import ARTICLE_FIELDS_SQL
from newsloom.plans.keywords import TOP_RAW_TERMS, TOP_TERMS_RAW_COUNT_SQL
from newsloom.plans.upkeep import APPLY_SCORE_UPDATES_SQL, KEY, SCORE_COLS, merge_scores
from newsloom.sources.sinks import insert_new, update_by_key
from newsloom.sources.tables import (ARTICLES, COMPANIES, PAGES, SCORE_UPDATES, read_table,
                                     table_path)
from newsloom.streaming.runner import (StreamRun, all_logged, latest_per_key, log_batch,
                                       read_stream, run_available)

# Days an article may arrive after its news day ends and still be counted.
LATE_DAYS = 2

# A company's daily mean score at or below this is negative.
NEGATIVE_MEAN = -0.05

# Scored articles a company needs on a day for its mean to count.
MIN_DAILY_SCORED = 3


def exact_once(stream: DataFrame) -> DataFrame:
    """Drop exact repeats of earlier rows (by full-row fingerprint)."""
    return with_fingerprint(stream).dropDuplicates(list(FP))


def _articles_stream(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, table_path(root, ARTICLES), max_files)


def _to_log(run: StreamRun, name: str):
    path = run.log(name)
    return lambda df, batch_id: log_batch(df, path, batch_id)


# --------------------------------------------------------------------------
# Daily term counts
# --------------------------------------------------------------------------

def start_top_terms(spark: SparkSession, root: str, run: StreamRun,
                    max_files: int | None = None) -> None:
    rows = exact_once(_articles_stream(spark, root, max_files))
    docs = rows.select("news_day", split_words(F.lower("title_terms")).alias("tokens"))
    per_doc = (docs.withColumn("term", F.explode(F.array_distinct("tokens")))
               .withColumn("occ", F.size(F.filter("tokens", lambda t: t == F.col("term")))))
    counts = per_doc.groupBy("news_day", "term").agg(
        F.sum("occ").cast("long").alias("count"), F.count(F.lit(1)).alias("n_docs"))
    run_available(counts, _to_log(run, "counts"), run.checkpoint)


def top_terms_result(spark: SparkSession, run: StreamRun, k: int = TOP_RAW_TERMS) -> DataFrame:
    counts = latest_per_key(spark, run.log("counts"), ["news_day", "term"],
                            "news_day date, term string, count bigint, n_docs bigint")
    w = Window.partitionBy("news_day").orderBy(F.col("count").desc(), F.col("term"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("news_day", "term", "count", "n_docs", "rank"))


def stream_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """Running daily headline-term counts; the final top 15 per day."""
    run = StreamRun(spark, "top-terms")
    start_top_terms(spark, root, run)
    return top_terms_result(spark, run)


# --------------------------------------------------------------------------
# One row per article key
# --------------------------------------------------------------------------

DEDUPE_COLUMNS = ("stored_at", "news_day", "title", "url", "score")


def start_article_dedupe(spark: SparkSession, root: str, run: StreamRun,
                         max_files: int | None = None) -> None:
    """Keep the earliest-stored row per (section, article_id), ties by url then body.

    The kept row of a key lives in the state store; a later row only replaces
    it if it sorts first, which in stored_at order happens only on ties.
    """
    rows = _articles_stream(spark, root, max_files)
    kept = rows.groupBy(*KEY).agg(F.min_by(
        F.struct(*[F.col(c) for c in DEDUPE_COLUMNS]),
        F.struct(F.col("stored_at"), F.col("url"), F.col("body"))).alias("row"))
    flat = kept.select(*KEY, *[F.col("row")[c].alias(c) for c in DEDUPE_COLUMNS])
    run_available(flat, _to_log(run, "kept"), run.checkpoint)


def article_dedupe_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    out = latest_per_key(spark, run.log("kept"), KEY,
                         "section string, article_id string, stored_at timestamp_ntz, "
                         "news_day date, title string, url string, score double")
    return out.select(*KEY, *DEDUPE_COLUMNS)


def stream_article_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The article table as a stream, one row per key, the earliest stored."""
    run = StreamRun(spark, "article-dedupe")
    start_article_dedupe(spark, root, run)
    return article_dedupe_result(spark, run)


# --------------------------------------------------------------------------
# Daily volume with a lateness cut-off
# --------------------------------------------------------------------------

def start_daily_volume(spark: SparkSession, root: str, run: StreamRun,
                       max_files: int | None = None, late_days: int = LATE_DAYS) -> None:
    """Running counts per (section, news day); after each micro-batch, days
    that became final are appended once to the ``final`` table (keyed)."""
    rows = exact_once(_articles_stream(spark, root, max_files))
    deadline = F.to_timestamp_ntz(F.date_add("news_day", late_days + 1))
    flagged = rows.select("section", "news_day", "stored_at",
                          (F.col("stored_at") < deadline).alias("on_time"))
    counts = flagged.groupBy("section", "news_day").agg(
        F.count(F.when(F.col("on_time"), 1)).alias("n_articles"),
        F.count(F.when(~F.col("on_time"), 1)).alias("n_dropped"),
        F.max("stored_at").alias("last_stored"))
    log, final = run.log("counts"), run.log("final")

    def handle(df: DataFrame, batch_id: int) -> None:
        log_batch(df, log, batch_id)
        done = final_days(df.sparkSession, run, late_days)
        insert_new(df.sparkSession, done, final, ["section", "news_day"])

    run_available(counts, handle, run.checkpoint)


def daily_volume_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    out = latest_per_key(spark, run.log("counts"), ["section", "news_day"],
                         "section string, news_day date, n_articles bigint, n_dropped bigint, "
                         "last_stored timestamp_ntz")
    return out.select("section", "news_day", "n_articles", "n_dropped")


def final_days(spark: SparkSession, run: StreamRun, late_days: int = LATE_DAYS) -> DataFrame:
    """Days whose on-time count can no longer change: the newest stored row
    seen so far is at or past the day's deadline (stored_at is arrival time)."""
    out = latest_per_key(spark, run.log("counts"), ["section", "news_day"],
                         "section string, news_day date, n_articles bigint, n_dropped bigint, "
                         "last_stored timestamp_ntz")
    newest = out.agg(F.max("last_stored").alias("_newest"))
    deadline = F.to_timestamp_ntz(F.date_add("news_day", late_days + 1))
    return (out.crossJoin(F.broadcast(newest)).filter(F.col("_newest") >= deadline)
            .select("section", "news_day", "n_articles"))


def emitted_days(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Days emitted as final, each once, with the count they were emitted with."""
    return all_logged(spark, run.log("final"),
                      "section string, news_day date, n_articles bigint")


def stream_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Articles per section and day counted as they arrive; rows stored more
    than two days after their day ends are reported as dropped."""
    run = StreamRun(spark, "daily-volume")
    start_daily_volume(spark, root, run)
    return daily_volume_result(spark, run)


# --------------------------------------------------------------------------
# Company mentions and negative-turn alerts
# --------------------------------------------------------------------------

def _names(spark: SparkSession, root: str) -> DataFrame:
    return company_names(read_table(spark, root, COMPANIES)).select("name")


def start_entity_mentions(spark: SparkSession, root: str, run: StreamRun,
                          max_files: int | None = None) -> None:
    """Per (company, day, article key): whether any row of the key is scored."""
    rows = _articles_stream(spark, root, max_files).select(
        *KEY, "news_day", "title_terms", "score")
    m = match_entities(rows, _names(spark, root))
    keys = m.groupBy("name", "news_day", *KEY).agg(
        F.max(F.col("score").isNotNull().cast("int")).alias("scored"))
    run_available(keys, _to_log(run, "mentions"), run.checkpoint)


def entity_mentions_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    keys = latest_per_key(spark, run.log("mentions"), ["name", "news_day", *KEY],
                          "name string, news_day date, section string, article_id string, "
                          "scored int")
    return keys.groupBy("name", "news_day").agg(
        F.count(F.lit(1)).alias("n_articles"), F.sum("scored").cast("long").alias("n_scored"))


def stream_entity_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Company mentions per news day, counted as articles arrive."""
    run = StreamRun(spark, "entity-mentions")
    start_entity_mentions(spark, root, run)
    return entity_mentions_result(spark, run)


def start_sentiment_alerts(spark: SparkSession, root: str, run: StreamRun,
                           max_files: int | None = None) -> None:
    """Running (count, sum) of scores per company and day over scored rows."""
    rows = exact_once(_articles_stream(spark, root, max_files)).filter(
        F.col("score").isNotNull()).select("news_day", "title_terms", "score")
    m = match_entities(rows, _names(spark, root))
    daily = m.groupBy("name", "news_day").agg(F.count(F.lit(1)).alias("n_scored"),
                                              F.sum("score").alias("score_sum"))
    run_available(daily, _to_log(run, "daily"), run.checkpoint)


def sentiment_alerts_result(spark: SparkSession, run: StreamRun,
                            threshold: float = NEGATIVE_MEAN,
                            min_scored: int = MIN_DAILY_SCORED) -> DataFrame:
    """Days on which a company's mean turns negative after a non-negative
    (or no) previous qualifying day."""
    daily = latest_per_key(spark, run.log("daily"), ["name", "news_day"],
                           "name string, news_day date, n_scored bigint, score_sum double")
    qual = (daily.filter(F.col("n_scored") >= min_scored)
            .withColumn("mean_score", F.col("score_sum") / F.col("n_scored")))
    # Means are compared at nine places, so summation order cannot flip a
    # mean that sits exactly on the threshold.
    mean = F.round("mean_score", COMPARE_PLACES)
    prev = F.lag(mean).over(Window.partitionBy("name").orderBy("news_day"))
    flagged = qual.withColumn("_mean", mean).withColumn("_prev", prev)
    return (flagged.filter((F.col("_mean") <= threshold)
                           & (F.col("_prev").isNull() | (F.col("_prev") > threshold)))
            .select("name", "news_day", "n_scored", "mean_score"))


def stream_sentiment_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose daily mean score turns negative, found as articles arrive."""
    run = StreamRun(spark, "sentiment-alerts")
    start_sentiment_alerts(spark, root, run)
    return sentiment_alerts_result(spark, run)


# --------------------------------------------------------------------------
# Score updates merged as they arrive
# --------------------------------------------------------------------------

WINNER_COLUMNS = (*SCORE_COLS, "scored_at", "update_id")


def start_score_merge(spark: SparkSession, root: str, run: StreamRun,
                      max_files: int | None = None, target: str | None = None) -> None:
    """Keep the winning update per key (latest scored_at, then largest id) in
    state; each micro-batch logs the keys whose winner changed and, when a
    ``target`` article table is given, rewrites their score columns there."""
    updates = read_stream(spark, table_path(root, SCORE_UPDATES), max_files)
    winners = updates.groupBy(*KEY).agg(F.max_by(
        F.struct(*[F.col(c) for c in WINNER_COLUMNS]),
        F.struct(F.col("scored_at"), F.col("update_id"))).alias("w"))
    flat = winners.select(*KEY, *[F.col("w")[c].alias(c) for c in WINNER_COLUMNS])
    log = run.log("winners")

    def handle(df: DataFrame, batch_id: int) -> None:
        log_batch(df, log, batch_id)
        if target is not None:
            changed = df.sparkSession.read.parquet(log).filter(F.col("_batch") == batch_id)
            update_by_key(df.sparkSession, target, changed.drop("_batch"), KEY, SCORE_COLS)

    run_available(flat, handle, run.checkpoint)


def score_merge_result(spark: SparkSession, root: str, run: StreamRun) -> DataFrame:
    winners = latest_per_key(spark, run.log("winners"), KEY,
                             "section string, article_id string, pos_mean double, "
                             "neg_mean double, pos_sum double, neg_sum double, label int, "
                             "score double, scored_at timestamp_ntz, update_id bigint")
    merged = merge_scores(read_table(spark, root, ARTICLES), winners)
    return merged.select("article_id", "section", "stored_at", *SCORE_COLS)


def stream_score_merge(spark: SparkSession, root: str) -> DataFrame:
    """The article table after merging score updates as they stream in."""
    run = StreamRun(spark, "score-merge")
    start_score_merge(spark, root, run)
    return score_merge_result(spark, root, run)


# --------------------------------------------------------------------------
# Page extraction as pages are fetched
# --------------------------------------------------------------------------

PAGE_RESULT = ("section", "url", "page_id", "batch_day", "title", "published_at", "origin_url")


def start_page_extraction(spark: SparkSession, root: str, run: StreamRun,
                          max_files: int | None = None) -> None:
    """Extract every article page; accepted pages go to one log, rejected
    pages with their reason to the quarantine log."""
    pages = read_stream(spark, table_path(root, PAGES), max_files)
    checked = pg.with_reject_reason(pg.article_fields(
        pages.filter(F.col("kind") == "article")))
    accepted_log, quarantine_log = run.log("accepted"), run.log("quarantine")

    def handle(df: DataFrame, batch_id: int) -> None:
        df = df.select(*PAGE_RESULT, "fetched_at", "reason")
        ok = df.filter(F.col("reason").isNull()).drop("reason")
        latest = pick_per_key(ok, ["section", "url"], [F.col("fetched_at"), F.col("page_id")])
        log_batch(latest, accepted_log, batch_id)
        log_batch(df.filter(F.col("reason").isNotNull())
                  .select("page_id", "section", "batch_day", "url", "reason"),
                  quarantine_log, batch_id)

    run_available(checked, handle, run.checkpoint, output_mode="append")


def page_extraction_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    ok = all_logged(spark, run.log("accepted"),
                    "section string, url string, page_id bigint, batch_day date, "
                    "title string, published_at timestamp_ntz, origin_url string, "
                    "fetched_at timestamp_ntz")
    return (pick_per_key(ok, ["section", "url"], [F.col("fetched_at"), F.col("page_id")])
            .select(*PAGE_RESULT))


def page_quarantine(spark: SparkSession, run: StreamRun) -> DataFrame:
    return all_logged(spark, run.log("quarantine"),
                      "page_id bigint, section string, batch_day date, url string, "
                      "reason string").dropDuplicates(["page_id"])


def stream_page_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Article fields extracted as pages are fetched; the latest accepted
    fetch of each url wins."""
    run = StreamRun(spark, "page-extraction")
    start_page_extraction(spark, root, run)
    return page_extraction_result(spark, run)


# --------------------------------------------------------------------------
# DuckDB statements for the final results
# --------------------------------------------------------------------------

STREAM_TOP_TERMS_SQL = TOP_TERMS_RAW_COUNT_SQL

STREAM_SCORE_MERGE_SQL = APPLY_SCORE_UPDATES_SQL

STREAM_ARTICLE_DEDUPE_SQL = """
SELECT section, article_id, stored_at, news_day, title, url, score FROM (
  SELECT *, row_number() OVER (PARTITION BY section, article_id ORDER BY stored_at, url, body)
    AS rn FROM news_articles) WHERE rn = 1
"""

STREAM_DAILY_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT * FROM news_articles)
SELECT section, news_day,
  count(*) FILTER (WHERE stored_at < CAST(news_day + INTERVAL 3 DAY AS TIMESTAMP)) AS n_articles,
  count(*) FILTER (WHERE stored_at >= CAST(news_day + INTERVAL 3 DAY AS TIMESTAMP)) AS n_dropped
FROM r GROUP BY section, news_day
"""

STREAM_ENTITY_MENTIONS_SQL = """
WITH names AS (SELECT DISTINCT name FROM companies WHERE length(name) > 0),
m AS (SELECT c.name, r.* FROM news_articles r JOIN names c ON contains(r.title_terms, c.name))
SELECT name, news_day,
  count(DISTINCT (section, article_id)) AS n_articles,
  count(DISTINCT CASE WHEN score IS NOT NULL THEN (section, article_id) END) AS n_scored
FROM m GROUP BY name, news_day
"""

STREAM_SENTIMENT_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM news_articles WHERE score IS NOT NULL),
names AS (SELECT DISTINCT name FROM companies WHERE length(name) > 0),
m AS (SELECT c.name, r.news_day, r.score FROM r JOIN names c ON contains(r.title_terms, c.name)),
d AS (SELECT name, news_day, count(*) AS n_scored, sum(score) / count(*) AS mean_score
      FROM m GROUP BY name, news_day HAVING count(*) >= 3),
l AS (SELECT *, lag(round(mean_score, 9)) OVER (PARTITION BY name ORDER BY news_day) AS prev
      FROM d)
SELECT name, news_day, n_scored, mean_score FROM l
WHERE round(mean_score, 9) <= -0.05 AND (prev IS NULL OR prev > -0.05)
"""

STREAM_PAGE_EXTRACTION_SQL = "WITH " + ARTICLE_FIELDS_SQL + """,
k AS (SELECT *, row_number() OVER (PARTITION BY section, url ORDER BY fetched_at DESC,
        page_id DESC) AS rk FROM c WHERE reason IS NULL)
SELECT section, url, page_id, batch_day, title, published_at, origin_url FROM k WHERE rk = 1
"""
