"""The daily batch: ingest, scoring, company reports and keyword jobs, published.

A run date D processes batch day D - 1 in dependency order:

1. ``ingest``: stored pages of D - 1 become article rows, appended to the
   article table with keys already present skipped;
2. ``score``: the data day's articles are scored with the given vectors, a
   dated snapshot is written, and the six score columns of its article rows
   are rewritten (partitions of touched days only);
3. ``companies``: company sentiment, representative articles and company
   keywords are inserted into keyed report tables (first row per key wins);
4. ``keywords``: fund-theme, trending and weekly ESG keywords and their
   product rows are inserted into keyed keyword tables.

A range of dates runs each step once, as one job over all its dates.  Ingested
rows carry the date from which they are available, and every job looks only at
rows that a run date could know, so the outcome equals running the dates one
after the other.

Every step is idempotent (keyed inserts, key-matched rewrites), and a finished
step is recorded per run date, so a stopped run resumes by skipping what is
finished and repeating the rest, and ends as one clean run would.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.plans import companies, company_news, ingest, scoring, themes
from newsloom.session import materialize, scratch_path, stage
from newsloom.sources.sinks import insert_new, read_if_exists
from newsloom.sources.tables import (ARTICLES, COMPANIES, ESG_TERMS, FUND_PRODUCTS, PAGES,
                                     SEED_LEXICON, STOP_WORDS, WORD_TAGS, WORD_VECTORS, as_date,
                                     day_range, read_table, table_path)

STEPS = ("ingest", "score", "companies", "keywords")
DIMENSIONS = (COMPANIES, WORD_VECTORS, SEED_LEXICON, FUND_PRODUCTS, ESG_TERMS, STOP_WORDS, WORD_TAGS)

# Published tables and their keys.
REPORT_KEYS = {
    "entity_sentiment": ["day", "name"],
    "entity_news": ["day", "name", "section", "article_id"],
    "entity_keywords": ["day", "name", "keyword"],
    "keywords": ["day", "type", "keyword"],
    "keyword_products": ["day", "type", "keyword", "product_code", "fund_code"],
}

STEP_SCHEMA = "run_date date, step string, output string, inserted bigint, rejected bigint"


class BatchStopped(RuntimeError):
    """Raised when a run is told to stop after a given step."""


def prepare_work_root(spark: SparkSession, root: str, work: str) -> None:
    """Give the work folder its own article table (partitioned by news day)
    and copies of the small dimension tables, unless it has them already."""
    target = table_path(work, ARTICLES)
    if read_if_exists(spark, target) is None:
        (read_table(spark, root, ARTICLES)
         .withColumn(companies.AVAILABLE_FROM, F.lit(None).cast("date")).hint("rebalance", "news_day")
         .write.partitionBy("news_day").parquet(target))
    for name in DIMENSIONS:
        if read_if_exists(spark, table_path(work, name)) is None:
            read_table(spark, root, name).write.parquet(table_path(work, name))


def _steps_path(work: str) -> str:
    return os.path.join(work, "steps")


def unfinished(spark: SparkSession, work: str, dates: Sequence, step: str) -> list[dt.date]:
    """The run dates, in order, for which ``step`` isn't recorded as finished."""
    done = step_log(spark, work).filter(F.col("step") == step).select("run_date").distinct()
    known = {r["run_date"] for r in done.collect()}
    return sorted({as_date(d) for d in dates} - known)


def _record(spark: SparkSession, work: str, dates: Sequence[dt.date], step: str,
            counts: Sequence[tuple[str, int, int]]) -> None:
    """One row per run date and output; the counts are those of the whole job."""
    rows = [(day, step, out, int(i), int(r)) for day in dates for out, i, r in counts]
    insert_new(spark, spark.createDataFrame(rows, STEP_SCHEMA), _steps_path(work),
               ["run_date", "step", "output"])


def _publish(spark: SparkSession, work: str, name: str, rows: DataFrame) -> tuple[str, int, int]:
    res = insert_new(spark, rows, os.path.join(work, "published", name), REPORT_KEYS[name],
                     rejects=os.path.join(work, "rejected", name))
    return name, res["inserted"], res["rejected"]


Counts = Iterator[tuple[str, int, int]]


def _ingest(spark, root, work, first, last) -> Counts:
    day = dt.timedelta(days=1)
    rows = ingest.ingest_articles(spark, root, batch_day=(first - day, last - day))
    # An article id begins with its batch day.
    batch_day = F.to_date(F.substring("article_id", 1, 6), "yyMMdd")
    res = insert_new(spark, rows.withColumn(companies.AVAILABLE_FROM, F.date_add(batch_day, 1)),
                     table_path(work, ARTICLES), ["section", "article_id"],
                     order=[F.col("stored_at"), F.col("url")], partition_by=["news_day"])
    yield "news_articles", res["inserted"], res["rejected"]


def _score(spark, root, work, first, last) -> Counts:
    articles, vectors, lexicon = (read_table(spark, work, t) for t in (ARTICLES, WORD_VECTORS, SEED_LEXICON))
    known = companies.with_run_dates(articles, first, last, 1).drop("run_date")
    day = dt.timedelta(days=1)
    scores = scoring.score_days(known, vectors, lexicon, first - day, last - day)
    res = scoring.publish_scores(spark, stage(scores.withColumnRenamed("day", "news_day"), "scores"),
                                 table_path(work, ARTICLES), os.path.join(work, "snapshots"),
                                 ["news_day", "section", "article_id"])
    yield "news_articles", res["matched"], res["unmatched"]


def _companies(spark, root, work, first, last) -> Counts:
    tables = read_table(spark, work, ARTICLES), read_table(spark, work, COMPANIES)
    yield _publish(spark, work, "entity_sentiment", companies.entity_sentiment_runs(*tables, first, last))
    yield _publish(spark, work, "entity_news", company_news.entity_news_runs(*tables, first, last))
    yield _publish(spark, work, "entity_keywords", company_news.entity_keyword_runs(*tables, first, last))


def _keywords(spark, root, work, first, last) -> Counts:
    themed = materialize(themes.theme_keyword_lists(spark, work, first, last))
    esg = materialize(themes.esg_keyword_lists(spark, work, first, last))
    yield _publish(spark, work, "keywords", themes.keyword_rows(themed, "ETF")
                   .unionByName(themes.trending_keywords(spark, work, themed, first, last))
                   .unionByName(themes.keyword_rows(esg, "ESG")))
    yield _publish(spark, work, "keyword_products", themes.product_rows(themed, "ETF")
                   .unionByName(themes.product_rows(esg, "ESG")))


STEP_FUNCTIONS: dict[str, Callable[..., Counts]] = {
    "ingest": _ingest, "score": _score, "companies": _companies, "keywords": _keywords,
}


def run_dates(spark: SparkSession, root: str, work: str, dates: Sequence,
              stop_after: str | None = None) -> DataFrame:
    """Run the daily batch for every date of a range, each step once for all dates
    that haven't finished it.

    ``stop_after`` names an output; the run stops right after writing it, before its
    step is recorded, as an interrupted run would.  Returns the step log.
    """
    prepare_work_root(spark, root, work)
    for step in STEPS:
        pending = unfinished(spark, work, dates, step)
        if not pending:
            continue
        counts = []
        for count in STEP_FUNCTIONS[step](spark, root, work, pending[0], pending[-1]):
            counts.append(count)
            if count[0] == stop_after:
                raise BatchStopped(f"stopped after writing {stop_after}")
        _record(spark, work, pending, step, counts)
    return step_log(spark, work)


def step_log(spark: SparkSession, work: str) -> DataFrame:
    done = read_if_exists(spark, _steps_path(work))
    if done is None:
        return spark.createDataFrame([], STEP_SCHEMA)
    return done.select("run_date", "step", "output", "inserted", "rejected")


def published(spark: SparkSession, work: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(work, "published", name))


def published_summary(spark: SparkSession, work: str) -> DataFrame:
    """Rows per published table and day, plus the article table's scored rows per day."""
    parts = []
    for name in REPORT_KEYS:
        df = read_if_exists(spark, os.path.join(work, "published", name))
        if df is not None:
            parts.append(df.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
                         .select(F.lit(name).alias("output"), "day", "n_rows"))
    arts = spark.read.parquet(table_path(work, ARTICLES))
    parts.append(arts.filter(F.col("score").isNotNull()).groupBy(F.col("news_day").alias("day"))
                 .agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit("scored_articles").alias("output"), "day", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DEFAULT_RUN_DATE = "2024-03-15"


def backfill_dates(spark: SparkSession, root: str, first=None, last=None) -> list[dt.date]:
    """Every run date from ``first`` to ``last``.  Without them the range begins and
    ends on the day after the first and the last day of the stored articles and pages."""
    if first is None or last is None:
        days = read_table(spark, root, ARTICLES).select(F.col("news_day").alias("day")).union(
            read_table(spark, root, PAGES).select("batch_day"))
        lo, hi = days.agg(F.date_add(F.min("day"), 1), F.date_add(F.max("day"), 1)).first()
        first, last = first or lo, last or hi
    return day_range(first, last) if first and last else []


def daily_batch_run(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One run date end to end; returns the published rows per table and day."""
    work = scratch_path(spark, "batch")
    run_dates(spark, root, work, [run_date])
    return published_summary(spark, work)


def backfill_date_range(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Every run date of a range (by default of all stored days) into one set of
    published tables, one job per step and output."""
    work = scratch_path(spark, "backfill")
    run_dates(spark, root, work, backfill_dates(spark, root, first, last))
    return published_summary(spark, work)


def resume_after_stop(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """A backfill stopped with its company reports half published, then restarted on the
    same work folder; the published tables end as after one clean run."""
    work = scratch_path(spark, "resume")
    dates = backfill_dates(spark, root, first, last)
    try:
        run_dates(spark, root, work, dates, stop_after="entity_news")
    except BatchStopped:
        pass
    run_dates(spark, root, work, dates)
    return published_summary(spark, work)


# --------------------------------------------------------------------------
# Keyed publication of company sentiment
# --------------------------------------------------------------------------

PUBLISH_RUNS = ("2024-03-13", "2024-03-14", "2024-03-15", "2024-03-14")


def publish_runs(spark: SparkSession, root: str, target: str,
                 runs: Sequence = PUBLISH_RUNS) -> list[dict[str, int]]:
    """Insert each run's company sentiment into the keyed table at ``target``
    (first row per (day, name) wins; rejects go to ``target`` + '_rejected')."""
    return [insert_new(spark, companies.entity_sentiment_daily(spark, root, r), target,
                       REPORT_KEYS["entity_sentiment"], rejects=target + "_rejected")
            for r in runs]


def publish_entity_reports(spark: SparkSession, root: str) -> DataFrame:
    """The keyed company sentiment table after three runs and a rerun."""
    target = os.path.join(scratch_path(spark, "publish"), "entity_sentiment")
    publish_runs(spark, root, target)
    return spark.read.parquet(target).select("day", "name", "sentiment", "label")


PUBLISH_ENTITY_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({companies.sentiment_sql(*w)})" for w in (
        ("2024-03-10", "2024-03-12", "2024-03-12"),
        ("2024-03-11", "2024-03-13", "2024-03-13"),
        ("2024-03-12", "2024-03-14", "2024-03-14")))
