"""Per-company article picks and keywords for the daily company page.

Both jobs start from the company sentiment window (three days before the run
date, bodies not ``blank``, exact repeats once) and its title mentions.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.charset import with_repaired
from newsloom.functions.text import display_title, rewrite_substrings, split_words
from newsloom.operators.entities import company_names, match_entities
from newsloom.operators.rows import distinct_rows_with_id, pick_per_key
from newsloom.operators.scaling import minmax_scale, nudge
from newsloom.operators.surface import recover_surface
from newsloom.operators.tfidf import rank_terms, tfidf_scores
from newsloom.plans.articles import PREFERRED_HOST
from newsloom.plans.companies import (DEFAULT_RUN_DATE, entity_sentiment_runs, known_columns,
                                      with_run_dates)
from newsloom.session import materialize, scratch_path
from newsloom.sources.sinks import insert_new
from newsloom.sources.tables import ARTICLES, COMPANIES, as_date, read_table

OTHER_PICKS = 3
KEYWORD_VOCABULARY = 15
KEYWORD_SLOTS = 10
PER_CLASS = 5


def _window(articles: DataFrame, first_run, last_run, keep: list[str], days: int = 3) -> DataFrame:
    """The distinct rows that any run date of the range looks at."""
    rows = articles.filter(F.col("news_day").between(
        F.lit(as_date(first_run) - dt.timedelta(days=days)),
        F.lit(as_date(last_run) - dt.timedelta(days=1))) & (F.col("body") != "blank"))
    return distinct_rows_with_id(rows, keep=known_columns(articles, "news_day", *keep))


# --------------------------------------------------------------------------
# Representative articles
# --------------------------------------------------------------------------

def entity_news_runs(articles: DataFrame, companies: DataFrame, first_run, last_run,
                     host: str = PREFERRED_HOST, others: int = OTHER_PICKS) -> DataFrame:
    """Per run date, scored company and class (1, -1): every preferred-host article plus
    ``others`` more; then one pick per tokenized headline across all companies.

    Positive picks are the newest (time, then score, descending); negative
    picks the oldest (both ascending).  Headline duplicates keep the pick of
    the company listed first, positive before negative, preferred first.
    """
    window = _window(articles, first_run, last_run, [
        "section", "article_id", "published_at", "title", "title_terms", "body", "url", "publisher",
        "label", "score"])
    scored = entity_sentiment_runs(articles, companies, first_run, last_run).select(
        F.date_add("day", 1).alias("run_date"), "name")
    found = match_entities(window.filter(F.col("label").isin(1, -1)), company_names(companies))
    cand = (with_run_dates(found, first_run, last_run, 3)
            .join(scored, ["run_date", "name"], "left_semi")
            .withColumn("preferred", F.col("url").contains(F.lit(host))))
    t = F.unix_micros(F.col("published_at").cast("timestamp"))
    pos = F.col("label") == 1
    cand = cand.withColumns({
        "_k1": F.when(pos, -t).otherwise(t),
        "_k2": F.coalesce(F.when(pos, -F.col("score")).otherwise(F.col("score")),
                          F.lit(float("inf")))})
    order = [F.col("_k1"), F.col("_k2"), F.col("section"), F.col("article_id")]
    w = Window.partitionBy("run_date", "name", "label").orderBy(*order)
    top_others = (cand.filter(~F.col("preferred")).withColumn("_r", F.row_number().over(w))
                  .filter(F.col("_r") <= others).drop("_r"))
    picks = cand.filter(F.col("preferred")).unionByName(top_others)
    first = pick_per_key(
        picks, ["run_date", "title_terms"],
        [F.col("ord"), -F.col("label"), ~F.col("preferred"), *order], latest=False)
    return first.select(
        F.date_sub("run_date", 1).alias("day"), "name", "section", "article_id", "title",
        display_title(F.col("publisher"), F.col("title")).alias("display_title"),
        "body", F.when(F.col("preferred"), F.col("url")).alias("url"),
        F.col("label").cast("int").alias("label"))


def entity_news_picks(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Representative positive and negative articles per scored company."""
    return entity_news_runs(read_table(spark, root, ARTICLES), read_table(spark, root, COMPANIES),
                            run_date, run_date)


ENTITY_NEWS_PICKS_SQL = """
WITH win AS (SELECT DISTINCT * FROM news_articles
             WHERE news_day BETWEEN DATE '2024-03-12' AND DATE '2024-03-14' AND body <> 'blank'),
b AS (SELECT min(score) AS lo, max(score) AS hi FROM win),
names AS (SELECT name, min(ord) AS ord FROM companies WHERE length(name) > 0 GROUP BY name),
ment AS (SELECT c.name, c.ord, w.* FROM win w JOIN names c ON contains(w.title_terms, c.name)),
kept AS (SELECT name FROM ment GROUP BY name HAVING count(*) > 2 AND avg(score) IS NOT NULL),
cand AS (SELECT m.*, contains(url, 'news.daolledger.example') AS preferred,
           CASE WHEN label = 1 THEN -epoch_us(published_at) ELSE epoch_us(published_at) END AS k1,
           coalesce(CASE WHEN label = 1 THEN -score ELSE score END, 'inf'::DOUBLE) AS k2
         FROM ment m WHERE name IN (SELECT name FROM kept) AND label IN (1, -1)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name, label
                                        ORDER BY k1, k2, section, article_id) AS r
           FROM cand WHERE NOT preferred),
picks AS (SELECT * FROM cand WHERE preferred
          UNION ALL SELECT * EXCLUDE (r) FROM ranked WHERE r <= 3),
firsts AS (SELECT *, row_number() OVER (PARTITION BY title_terms
             ORDER BY ord, -label, NOT preferred, k1, k2, section, article_id) AS f FROM picks)
SELECT DATE '2024-03-14' AS day, name, section, article_id, title,
  '[' || coalesce(publisher, '') || '] ' || title AS display_title, body,
  CASE WHEN preferred THEN url END AS url, CAST(label AS INTEGER) AS label
FROM firsts WHERE f = 1
"""


# --------------------------------------------------------------------------
# Keywords per company and class
# --------------------------------------------------------------------------

# Literal deletions applied to headlines before company keywords: the word
# for "target" is removed from both titles, the corporation mark from the raw title.
TITLE_DELETIONS = [("대상", "")]
RAW_TITLE_DELETIONS = [("㈜", "")]


def _class_keywords(docs: DataFrame, mentions: DataFrame, k, limits: DataFrame | None = None
                    ) -> DataFrame:
    """Steps shared by each class: TF-IDF over the class's headlines, rank,
    min-max scale, nudge, upper-case, surface form over all of the company's
    articles, drop the company's own name, keep the first of each keyword."""
    group = ["run_date", "name", "label"]
    scores = tfidf_scores(docs, group, "doc_id", "tokens", k, limits)
    ranked = minmax_scale(rank_terms(scores, group), "score", group, "scaled")
    kw = ranked.withColumn("term", F.upper("term"))
    surfaced = recover_surface(kw, mentions, ["run_date", "name"], terms_col="terms_u", title_col="title_u")
    kept = surfaced.filter(F.col("surface") != F.col("name"))
    first = pick_per_key(kept, [*group, "surface"], [F.col("rank")], latest=False,
                         cols=["rank", "scaled"])
    w = Window.partitionBy(*group).orderBy("rank")
    return first.select(*group, F.col("surface").alias("keyword"),
                        nudge(F.col("scaled")).alias("score"),
                        F.row_number().over(w).alias("pos"))


def entity_keyword_parts(articles: DataFrame, companies: DataFrame, first_run, last_run):
    """(polar keywords, quota per company, neutral keywords) of every run date, before
    the final cut.  Headlines with a broken charset are repaired, or left out."""
    window = _window(articles, first_run, last_run, ["section", "article_id", "published_at", "title",
                                                     "title_terms", "label"])
    window = with_repaired(window, ["title", "title_terms"])
    window = window.withColumns({
        "title": rewrite_substrings("title", TITLE_DELETIONS),
        "title_terms": rewrite_substrings("title_terms", TITLE_DELETIONS)})
    names = company_names(companies).select("name")
    company = ["run_date", "name"]
    mentions = with_run_dates(match_entities(window, names), first_run, last_run, 3).withColumns({
        "title_u": F.upper(rewrite_substrings("title", RAW_TITLE_DELETIONS)),
        "terms_u": F.upper("title_terms")})
    support = mentions.groupBy(*company).agg(F.count(F.lit(1)).alias("n")).filter("n > 2")
    mentions = materialize(mentions.join(support.select(*company), company, "left_semi"))
    docs = mentions.withColumn("tokens", split_words(F.lower("terms_u")))

    polar = materialize(_class_keywords(docs.filter(F.col("label").isin(1, -1)), mentions,
                                        KEYWORD_VOCABULARY))
    counts = polar.groupBy(*company).agg(
        F.count(F.when(F.col("label") == -1, F.lit(1))).alias("n_negative"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("n_positive"))
    quota = (mentions.select(*company).distinct().join(counts, company, "left")
             .fillna(0, ["n_negative", "n_positive"])
             .withColumn("quota", F.lit(KEYWORD_SLOTS) - F.col("n_negative") - F.col("n_positive")))
    limits = quota.filter(F.col("quota") > 0).select(
        *company, F.lit(0).alias("label"), (F.col("quota") + 1).alias("vocabulary"))
    neutral = _class_keywords(docs.filter(F.col("label") == 0), mentions, "vocabulary", limits)
    neutral = (neutral.join(quota.select(*company, "quota"), company)
               .filter(F.col("pos") <= F.col("quota")).drop("quota"))
    return polar, quota, neutral


def entity_keyword_runs(articles: DataFrame, companies: DataFrame, first_run, last_run) -> DataFrame:
    """Per run date and company up to ten keywords: five per class, positive first,
    then negative, then neutral, each keyword once.  One plan for the whole range."""
    polar, _, neutral = entity_keyword_parts(articles, companies, first_run, last_run)
    both = polar.unionByName(neutral).filter(F.col("pos") <= PER_CLASS)
    prio = F.when(F.col("label") == 1, 0).when(F.col("label") == -1, 1).otherwise(2)
    first = pick_per_key(both.withColumn("_prio", prio), ["run_date", "name", "keyword"],
                         [F.col("_prio"), F.col("pos")], latest=False, cols=["label", "score"])
    return first.select(F.date_sub("run_date", 1).alias("day"), "name", "keyword",
                        F.col("label").cast("int").alias("label"), "score")


def publish_entity_keywords(spark: SparkSession, root: str, target: str, first_run, last_run
                            ) -> dict[str, int]:
    """Insert a range's company keywords into the table at ``target``, keyed by day,
    name and keyword; a day that is run again adds nothing."""
    rows = entity_keyword_runs(read_table(spark, root, ARTICLES), read_table(spark, root, COMPANIES),
                               first_run, last_run)
    return insert_new(spark, rows, target, ["day", "name", "keyword"])


def entity_keywords_backfill(spark: SparkSession, root: str, first_run="2024-01-04",
                             last_run="2024-04-01") -> DataFrame:
    """The company keyword table after one job over every run date of a range."""
    target = os.path.join(scratch_path(spark, "company-keywords"), "entity_keywords")
    publish_entity_keywords(spark, root, target, first_run, last_run)
    return spark.read.parquet(target)


def entity_keywords_daily(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per company, up to ten class keywords from the last three days' headlines."""
    return entity_keyword_runs(read_table(spark, root, ARTICLES), read_table(spark, root, COMPANIES),
                               run_date, run_date)


def neutral_keyword_quota(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per company, how many neutral keywords may fill its ten slots, and the
    vocabulary size used to find them."""
    day = as_date(run_date) - dt.timedelta(days=1)
    _, quota, _ = entity_keyword_parts(read_table(spark, root, ARTICLES),
                                       read_table(spark, root, COMPANIES), run_date, run_date)
    return quota.select(
        F.lit(day).alias("day"), "name", "n_negative", "n_positive",
        F.greatest(F.col("quota"), F.lit(0)).cast("int").alias("quota"),
        F.when(F.col("quota") > 0, F.col("quota") + 1).cast("int").alias("vocabulary"))

