"""Company reports: mentions, sentiment, trends and co-occurrence.

A company is mentioned by an article when the article's tokenized title
(``title_terms``) contains the company name as a literal, case-sensitive
substring.  Company names may repeat in the list; reports are per distinct
name, and a name's position is its first ``ord``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.operators.entities import company_names, match_entities
from newsloom.operators.rows import distinct_rows
from newsloom.operators.scaling import classify
from newsloom.sources.tables import ARTICLES, COMPANIES, as_date, read_table

DEFAULT_RUN_DATE = "2024-03-15"


def normalize_companies(companies: DataFrame) -> DataFrame:
    """Stock codes left-padded with zeros to six digits; longer codes stay whole."""
    code = F.col("code")
    return companies.select(
        F.col("ord").cast("int").alias("ord"),
        F.lpad(code, F.greatest(F.length(code), F.lit(6)), "0").alias("code"),
        F.col("name"))


def normalize_company_list(spark: SparkSession, root: str) -> DataFrame:
    """The company list with zero-padded codes and file order kept."""
    return normalize_companies(read_table(spark, root, COMPANIES))


NORMALIZE_COMPANY_LIST_SQL = """
SELECT ord, CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code, name
FROM companies
"""


# --------------------------------------------------------------------------
# Sentiment per company over a trailing window of days
# --------------------------------------------------------------------------

# Column of the batch's article table: the first run date that knows the row (null: all do).
AVAILABLE_FROM = "available_from"


def known_columns(articles: DataFrame, *columns: str) -> list[str]:
    """``columns``, and when a row became available if the table tells."""
    return [*columns, *[c for c in articles.columns if c == AVAILABLE_FROM]]


def with_run_dates(rows: DataFrame, first_run, last_run, window_days: int) -> DataFrame:
    """Each row once per run date in the range whose window, the ``window_days`` days
    before it, holds the row's news_day.  Rows that came later are left out, so a
    range gives each run date what a run on that date alone would see."""
    runs = F.explode(F.sequence(F.date_add("news_day", 1), F.date_add("news_day", window_days)))
    out = rows.withColumn("run_date", runs).filter(
        F.col("run_date").between(F.lit(as_date(first_run)), F.lit(as_date(last_run))))
    if AVAILABLE_FROM in rows.columns:
        out = out.filter(F.col(AVAILABLE_FROM).isNull() | (F.col(AVAILABLE_FROM) <= F.col("run_date")))
        out = out.drop(AVAILABLE_FROM)
    return out


def entity_sentiment_runs(articles: DataFrame, companies: DataFrame, first_run, last_run,
                          window_days: int = 3, day_offset: int = 1,
                          min_mentions: int = 3) -> DataFrame:
    """Company sentiment for every run date D in [first_run, last_run], one plan.

    For run date D the window is news_day in [D - window_days, D - 1], bodies
    not ``blank``, exact repeats once.  Each run scales by the min and max
    score of its own window; a company needs at least ``min_mentions``
    mentioning window articles (scored or not) and one scored one.  The class
    uses the unscaled mean, which equals classifying the scaled mean against
    scaled thresholds.  Output day is D - ``day_offset``.

    An article is matched once and then fanned out to the (at most
    ``window_days``) run dates whose windows hold it, so a backfill costs the
    same joins as one day.
    """
    first, last = as_date(first_run), as_date(last_run)
    lo_day, hi_day = first - dt.timedelta(days=window_days), last - dt.timedelta(days=1)
    window = distinct_rows(
        articles.filter(F.col("news_day").between(F.lit(lo_day), F.lit(hi_day))
                        & (F.col("body") != "blank")),
        keep=known_columns(articles, "news_day", "title_terms", "score"))
    fanned = with_run_dates(window, first, last, window_days)
    bounds = fanned.groupBy("run_date").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))

    names = company_names(companies).select("name")
    mentions = (with_run_dates(match_entities(window, names), first, last, window_days)
                .groupBy("run_date", "name")
                .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("m"))
                .filter((F.col("n") >= min_mentions) & F.col("m").isNotNull()))
    # One bounds row per run date: bounded by the length of the date range.
    joined = mentions.join(F.broadcast(bounds), "run_date")
    lo, hi, m = F.col("lo"), F.col("hi"), F.col("m")
    return joined.select(
        F.date_sub("run_date", day_offset).alias("day"),
        F.col("name"),
        F.when(hi == lo, F.lit(0.0)).otherwise((m - lo) / (hi - lo) * F.lit(100.0)).alias("sentiment"),
        classify(m).alias("label"))


def entity_sentiment(articles: DataFrame, companies: DataFrame, run_date=DEFAULT_RUN_DATE,
                     window_days: int = 3, day_offset: int = 1) -> DataFrame:
    """Company sentiment for one run date."""
    return entity_sentiment_runs(articles, companies, run_date, run_date, window_days, day_offset)


def entity_sentiment_daily(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Scaled mean sentiment per company over the three days before ``run_date``."""
    return entity_sentiment(read_table(spark, root, ARTICLES), read_table(spark, root, COMPANIES),
                            run_date)


def entity_sentiment_weekly(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Company sentiment over the seven days before ``run_date``, dated the week's first day."""
    return entity_sentiment(read_table(spark, root, ARTICLES), read_table(spark, root, COMPANIES),
                            run_date, window_days=7, day_offset=7)


def entity_sentiment_backfill(spark: SparkSession, root: str, first_run="2024-01-04",
                              last_run="2024-04-01") -> DataFrame:
    """Daily company sentiment for every run date of a range, in one job."""
    return entity_sentiment_runs(read_table(spark, root, ARTICLES),
                                 read_table(spark, root, COMPANIES), first_run, last_run)


def sentiment_sql(window_start: str, window_end: str, day: str) -> str:
    return f"""
WITH win AS (
  SELECT DISTINCT * FROM news_articles
  WHERE news_day BETWEEN DATE '{window_start}' AND DATE '{window_end}' AND body <> 'blank'
), b AS (SELECT min(score) AS lo, max(score) AS hi FROM win),
names AS (SELECT DISTINCT name FROM companies WHERE length(name) > 0),
m AS (
  SELECT c.name, count(*) AS n, avg(w.score) AS m
  FROM win w JOIN names c ON contains(w.title_terms, c.name)
  GROUP BY c.name
)
SELECT DATE '{day}' AS day, name,
  CASE WHEN hi = lo THEN 0.0 ELSE (m - lo) / (hi - lo) * 100 END AS sentiment,
  CAST(CASE WHEN round(m, 9) >= 0.15 THEN 1 WHEN round(m, 9) <= -0.05 THEN -1 ELSE 0 END AS INTEGER)
    AS label
FROM m, b WHERE n > 2 AND m IS NOT NULL
"""


ENTITY_SENTIMENT_DAILY_SQL = sentiment_sql("2024-03-12", "2024-03-14", "2024-03-14")
ENTITY_SENTIMENT_WEEKLY_SQL = sentiment_sql("2024-03-08", "2024-03-14", "2024-03-08")

ENTITY_SENTIMENT_BACKFILL_SQL = """
WITH runs AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM range(DATE '2024-01-04', DATE '2024-04-02', INTERVAL 1 DAY) t(d)
), rows AS (SELECT DISTINCT * FROM news_articles WHERE body <> 'blank'),
win AS (
  SELECT r.run_date, a.* FROM runs r JOIN rows a
    ON a.news_day BETWEEN r.run_date - 3 AND r.run_date - 1
), b AS (SELECT run_date, min(score) AS lo, max(score) AS hi FROM win GROUP BY run_date),
names AS (SELECT DISTINCT name FROM companies WHERE length(name) > 0),
m AS (
  SELECT w.run_date, c.name, count(*) AS n, avg(w.score) AS m
  FROM win w JOIN names c ON contains(w.title_terms, c.name)
  GROUP BY w.run_date, c.name
)
SELECT CAST(m.run_date - 1 AS DATE) AS day, name,
  CASE WHEN hi = lo THEN 0.0 ELSE (m - lo) / (hi - lo) * 100 END AS sentiment,
  CAST(CASE WHEN round(m, 9) >= 0.15 THEN 1 WHEN round(m, 9) <= -0.05 THEN -1 ELSE 0 END AS INTEGER)
    AS label
FROM m JOIN b USING (run_date) WHERE n > 2 AND m IS NOT NULL
"""


# --------------------------------------------------------------------------
# Mentions, trends and co-occurrence over the whole table
# --------------------------------------------------------------------------

def _mentions(spark: SparkSession, root: str, keep: list[str]) -> DataFrame:
    rows = distinct_rows(read_table(spark, root, ARTICLES), keep=sorted(set(keep) | {"title_terms"}))
    names = company_names(read_table(spark, root, COMPANIES)).select("name")
    return match_entities(rows, names)


def entity_mentions_daily(spark: SparkSession, root: str) -> DataFrame:
    """Articles naming each company per news day, with scored count and likes."""
    m = _mentions(spark, root, ["section", "article_id", "news_day", "score", "likes"])
    return (m.groupBy("name", "news_day").agg(
        F.count_distinct("section", "article_id").alias("n_articles"),
        F.count_distinct(F.when(F.col("score").isNotNull(), F.struct("section", "article_id")))
        .alias("n_scored"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("likes")))


ENTITY_MENTIONS_DAILY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM news_articles),
names AS (SELECT DISTINCT name FROM companies WHERE length(name) > 0),
m AS (SELECT c.name, r.* FROM rows r JOIN names c ON contains(r.title_terms, c.name))
SELECT name, news_day,
  count(DISTINCT (section, article_id)) AS n_articles,
  count(DISTINCT CASE WHEN score IS NOT NULL THEN (section, article_id) END) AS n_scored,
  CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes
FROM m GROUP BY name, news_day
"""


def entity_sentiment_trend_7d(spark: SparkSession, root: str) -> DataFrame:
    """Per company and mention day, the trailing seven-day mean of raw scores.

    Mentions are first reduced to one row per (company, day) with the sum and
    count of scores; the trailing frame then runs over those daily rows, a
    range frame of seven days, so no task holds more than a company's days.
    """
    m = _mentions(spark, root, ["section", "article_id", "news_day", "score"])
    daily = m.groupBy("name", "news_day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.count("score").alias("c"))
    day_num = F.unix_date("news_day")
    w = Window.partitionBy("name").orderBy(day_num).rangeBetween(-6, 0)
    return daily.select(
        "name", "news_day",
        F.sum("n").over(w).cast("long").alias("n_7d"),
        F.try_divide(F.sum("s").over(w), F.sum("c").over(w)).alias("mean_7d"),
        F.try_divide(F.col("s"), F.col("c")).alias("mean_1d"))


ENTITY_SENTIMENT_TREND_7D_SQL = """
WITH rows AS (SELECT DISTINCT * FROM news_articles),
names AS (SELECT DISTINCT name FROM companies WHERE length(name) > 0),
m AS (SELECT c.name, r.news_day, r.score FROM rows r JOIN names c ON contains(r.title_terms, c.name)),
days AS (SELECT DISTINCT name, news_day FROM m)
SELECT d.name, d.news_day,
  count(*) AS n_7d,
  avg(m.score) AS mean_7d,
  avg(CASE WHEN m.news_day = d.news_day THEN m.score END) AS mean_1d
FROM days d JOIN m ON m.name = d.name AND m.news_day BETWEEN d.news_day - 6 AND d.news_day
GROUP BY d.name, d.news_day
"""


def entity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of companies named in the same headline.

    An article stored with several headlines counts once for each pair that one
    of them names.  Pairs come from a headline's (short) list of names, so
    the work is linear in mentions; it never pairs articles with each other.
    """
    m = _mentions(spark, root, ["section", "article_id", "news_day", "title_terms"])
    per_article = (m.groupBy("section", "article_id", "title_terms")
                   .agg(F.array_sort(F.collect_set("name")).alias("names"),
                        F.min("news_day").alias("day")))
    idx = F.sequence(F.lit(0), F.size("names") - 1)
    pairs = per_article.filter(F.size("names") >= 2).select(
        "section", "article_id", "day",
        F.explode(F.flatten(F.transform(idx, lambda i: F.transform(
            F.slice("names", i + 2, F.size("names")),
            lambda b: F.struct(F.element_at("names", i + 1).alias("a"), b.alias("b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.a").alias("name_a"), F.col("p.b").alias("name_b"))
            .agg(F.count_distinct("section", "article_id").alias("n_articles"),
                 F.min("day").alias("first_day")))


ENTITY_COOCCURRENCE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM news_articles),
names AS (SELECT DISTINCT name FROM companies WHERE length(name) > 0),
m AS (SELECT DISTINCT c.name, r.section, r.article_id, r.news_day, r.title_terms
      FROM rows r JOIN names c ON contains(r.title_terms, c.name))
SELECT a.name AS name_a, b.name AS name_b,
  count(DISTINCT (a.section, a.article_id)) AS n_articles, min(least(a.news_day, b.news_day)) AS first_day
FROM m a JOIN m b ON a.section = b.section AND a.article_id = b.article_id
  AND a.title_terms = b.title_terms AND a.name < b.name
GROUP BY a.name, b.name
"""
