"""Reports over the appended article table: copies, volume, reactions, arrival.

The article table is append-only, so a key (section, article_id) can hold
exact repeats (a rerun appended twice) and several versions.  Each report
states whether it counts distinct rows or distinct keys; both reductions are
aggregates, so a hot publisher or key is combined map-side.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.text import contains_any
from newsloom.operators.rows import FP, distinct_rows, pick_per_key, with_fingerprint
from newsloom.session import scratch_path
from newsloom.sources.sinks import insert_new
from newsloom.sources.tables import ARTICLES, as_date, read_table

log = logging.getLogger(__name__)
KEY = ["section", "article_id"]

# Host of the publisher whose articles the company news picks always keep.
PREFERRED_HOST = "news.daolledger.example"

# Terms that mark an article about ESG themes (searched in the body).
ESG_TERMS = ("ESG", "탄소", "환경")

# Marker of fund-related articles (searched in the title and the body tokens).
FUND_TERM = "ETF"


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ARTICLES)


# --------------------------------------------------------------------------
# Copies and keys
# --------------------------------------------------------------------------

def dedupe_articles(articles: DataFrame) -> DataFrame:
    """One current row per key: latest stored_at, then a scored row, then the
    greatest url, then the greatest body; ``n_copies`` = rows the key had."""
    order = [F.col("stored_at"), F.col("score").isNotNull(), F.col("url"), F.col("body")]
    return pick_per_key(articles.drop("n_copies"), KEY, order, latest=True,
                        extra={"n_copies": F.count(F.lit(1))})


def dedupe_article_table(spark: SparkSession, root: str) -> DataFrame:
    """The article table reduced to one current row per (section, article_id), written
    to the work folder and read back."""
    target = scratch_path(spark, "current-articles")
    dedupe_articles(_articles(spark, root)).write.parquet(target)
    return spark.read.parquet(target).select("section", "article_id", "published_at", "title", "url", "score", "label",
                      "publisher", "news_day", "stored_at", "n_copies")


DEDUPE_ARTICLE_TABLE_SQL = """
SELECT section, article_id, published_at, title, url, score, label, publisher, news_day, stored_at,
       n_copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY section, article_id) AS n_copies,
    row_number() OVER (PARTITION BY section, article_id
      ORDER BY stored_at DESC, (score IS NOT NULL) DESC, url DESC, body DESC) AS rn
  FROM news_articles)
WHERE rn = 1
"""


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by more than one row, and whether the copies are identical."""
    fp = with_fingerprint(_articles(spark, root))
    return (fp.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(*[F.col(c) for c in FP]).alias("n_distinct"),
        F.min("stored_at").alias("first_stored"),
        F.max("stored_at").alias("last_stored"))
        .filter(F.col("n_rows") >= 2)
        .select(*KEY, "n_rows", "n_distinct", (F.col("n_distinct") == 1).alias("identical"),
                "first_stored", "last_stored"))


DUPLICATE_ROWS_REPORT_SQL = """
WITH d AS (SELECT section, article_id, count(*) AS n_distinct
           FROM (SELECT DISTINCT * FROM news_articles) GROUP BY section, article_id),
r AS (SELECT section, article_id, count(*) AS n_rows, min(stored_at) AS first_stored,
             max(stored_at) AS last_stored FROM news_articles GROUP BY section, article_id)
SELECT r.section, r.article_id, n_rows, n_distinct, n_distinct = 1 AS identical,
       first_stored, last_stored
FROM r JOIN d USING (section, article_id) WHERE n_rows >= 2
"""


def section_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Article ids used in more than one section."""
    return (_articles(spark, root).groupBy("article_id")
            .agg(F.array_sort(F.collect_set("section")).alias("sections"),
                 F.count(F.lit(1)).alias("n_rows"))
            .filter(F.size("sections") >= 2))


SECTION_ID_COLLISIONS_SQL = """
SELECT article_id, list_sort(list(DISTINCT section)) AS sections, count(*) AS n_rows
FROM news_articles GROUP BY article_id HAVING count(DISTINCT section) >= 2
"""


def append_batches(spark: SparkSession, articles: DataFrame, target: str, rejects: str
                   ) -> dict[dt.date, int]:
    """Append articles to the keyed table at ``target``; rows whose key is present go
    to ``rejects``, a folder for this call alone.  Returns their number per batch, which
    is the day of stored_at.

    The first row per key by (stored_at, url, body) wins, so inserting all batches at
    once gives the table that appending them day by day gives.
    """
    insert_new(spark, articles, target, KEY, rejects=rejects,
               order=[F.col("stored_at"), F.col("url"), F.col("body")])
    counts = spark.read.parquet(rejects).groupBy(F.to_date("stored_at").alias("batch")).count()
    rejected = {r["batch"]: r["count"] for r in counts.collect()}
    log.info("rejected rows per batch: %s", rejected)
    return rejected


def append_articles_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The keyed article table after appending every batch (and a rerun of the last)."""
    target, rows = scratch_path(spark, "appended-articles"), _articles(spark, root)
    append_batches(spark, rows, target, target + "-rejected")
    last = rows.agg(F.max(F.to_date("stored_at"))).first()[0]
    append_batches(spark, rows.filter(F.to_date("stored_at") == F.lit(last)), target,
                   target + "-rejected-again")
    return spark.read.parquet(target).select(
        "section", "article_id", "published_at", "title", "url", "publisher", "news_day",
        "stored_at")


APPEND_ARTICLES_KEYED_SQL = """
SELECT section, article_id, published_at, title, url, publisher, news_day, stored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY section, article_id ORDER BY stored_at, url, body) AS rn
  FROM news_articles) WHERE rn = 1
"""


# --------------------------------------------------------------------------
# Volume and reactions
# --------------------------------------------------------------------------

def daily_article_volume(spark: SparkSession, root: str) -> DataFrame:
    """Articles per section, news day and publisher, with the share of the day's section."""
    keys = pick_per_key(_articles(spark, root), KEY, [F.col("stored_at"), F.col("url")],
                        cols=["publisher", "news_day"])
    counts = keys.groupBy("section", "news_day", "publisher").agg(
        F.count(F.lit(1)).alias("n_articles"))
    w = Window.partitionBy("section", "news_day")
    return counts.withColumn("share", F.col("n_articles") / F.sum("n_articles").over(w))


DAILY_ARTICLE_VOLUME_SQL = """
WITH k AS (
  SELECT * FROM (
    SELECT section, article_id, publisher, news_day,
      row_number() OVER (PARTITION BY section, article_id ORDER BY stored_at DESC, url DESC) AS rn
    FROM news_articles) WHERE rn = 1
), c AS (SELECT section, news_day, publisher, count(*) AS n_articles FROM k
         GROUP BY section, news_day, publisher)
SELECT section, news_day, publisher, n_articles,
  n_articles / sum(n_articles) OVER (PARTITION BY section, news_day) AS share
FROM c
"""


def publisher_reaction_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher and month: articles, likes, angry reactions and their ratio."""
    rows = distinct_rows(_articles(spark, root), keep=["publisher", "news_day", "likes", "angry"])
    both = F.col("likes").isNotNull() & F.col("angry").isNotNull()
    return (rows.groupBy("publisher", F.trunc("news_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("angry").cast("long").alias("angry"),
        F.avg("likes").alias("mean_likes"),
        F.max("likes").alias("max_likes"),
        F.sum(F.when(both, F.col("angry"))).alias("_a"),
        F.sum(F.when(both, F.col("likes") + F.col("angry"))).alias("_t"))
        .withColumn("angry_ratio", F.when(F.col("_t") != 0, F.col("_a") / F.col("_t")))
        .drop("_a", "_t"))


PUBLISHER_REACTION_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM news_articles)
SELECT publisher, CAST(date_trunc('month', news_day) AS DATE) AS month, count(*) AS n_articles,
  CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(angry) AS BIGINT) AS angry,
  avg(likes) AS mean_likes, max(likes) AS max_likes,
  CASE WHEN sum(CASE WHEN likes IS NOT NULL AND angry IS NOT NULL THEN likes + angry END) <> 0
    THEN sum(CASE WHEN likes IS NOT NULL AND angry IS NOT NULL THEN angry END)
       / sum(CASE WHEN likes IS NOT NULL AND angry IS NOT NULL THEN likes + angry END) END
    AS angry_ratio
FROM r GROUP BY publisher, month
"""


def top_liked_articles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per news day, the ``k`` most-liked articles (a key counts once, at its most-liked row)."""
    rows = _articles(spark, root).filter(F.col("likes").isNotNull())
    keys = pick_per_key(rows, KEY, [F.col("likes"), F.col("stored_at"), F.col("url"),
                                    F.col("title")],
                        cols=["news_day", "likes", "angry", "title", "publisher"])
    w = Window.partitionBy("news_day").orderBy(
        F.col("likes").desc(), F.col("angry").asc_nulls_last(), "section", "article_id")
    return (keys.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("news_day", F.col("rank").cast("int"), "section", "article_id", "title",
                    "publisher", "likes"))


TOP_LIKED_ARTICLES_SQL = """
WITH k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY section, article_id
                                 ORDER BY likes DESC, stored_at DESC, url DESC, title DESC) AS rn
    FROM news_articles WHERE likes IS NOT NULL) WHERE rn = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY news_day
    ORDER BY likes DESC, angry ASC NULLS LAST, section, article_id) AS rank FROM k
)
SELECT news_day, CAST(rank AS INTEGER) AS rank, section, article_id, title, publisher, likes
FROM r WHERE rank <= 10
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch day and section, rows stored after that day's scoring run could read them.

    The batch day is encoded in the id (``yyMMdd``); scoring for it runs on the
    next day, so a row stored after batch day + 1 at 23:59:59 is late.
    """
    rows = distinct_rows(_articles(spark, root), keep=["section", "article_id", "stored_at", "score"])
    batch_day = F.to_date(F.try_to_timestamp(
        F.concat(F.lit("20"), F.substring("article_id", 1, 6)), F.lit("yyyyMMdd")))
    next_day = F.date_add(F.col("batch_day"), 1).cast("timestamp_ntz")
    late = F.col("stored_at") > next_day + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
    delay = F.timestamp_diff("MICROSECOND", next_day, F.col("stored_at")) / F.lit(3.6e9)
    return (rows.withColumn("batch_day", batch_day)
            .groupBy("section", "batch_day").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(late, F.lit(1))).alias("n_late"),
                F.count(F.when(late & F.col("score").isNull(), F.lit(1))).alias("n_late_unscored"),
                F.max(F.when(late, delay)).alias("max_delay_hours")))


LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT DISTINCT *, CAST(strptime('20' || substr(article_id, 1, 6), '%Y%m%d') AS DATE)
                               AS batch_day FROM news_articles),
f AS (SELECT *, stored_at > CAST(batch_day + 1 AS TIMESTAMP) + INTERVAL '23:59:59' AS late,
             (epoch_us(stored_at) - epoch_us(CAST(batch_day + 1 AS TIMESTAMP))) / 3.6e9 AS delay
      FROM r)
SELECT section, batch_day, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
  count(*) FILTER (WHERE late AND score IS NULL) AS n_late_unscored,
  max(CASE WHEN late THEN delay END) AS max_delay_hours
FROM f GROUP BY section, batch_day
"""


# --------------------------------------------------------------------------
# Sentiment and publishers
# --------------------------------------------------------------------------

def sentiment_distribution_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per section and news day: counts per class, unscored rows and the mean score."""
    rows = distinct_rows(_articles(spark, root).filter(F.col("body") != "blank"),
                         keep=["section", "news_day", "label", "score"])
    lab = F.col("label")
    return rows.groupBy("section", "news_day").agg(
        F.count(F.when(lab == -1, F.lit(1))).alias("n_neg"),
        F.count(F.when(lab == 0, F.lit(1))).alias("n_neutral"),
        F.count(F.when(lab == 1, F.lit(1))).alias("n_pos"),
        F.count(F.when(F.col("score").isNull(), F.lit(1))).alias("n_unscored"),
        F.avg("score").alias("mean_score"))


SENTIMENT_DISTRIBUTION_DAILY_SQL = """
SELECT section, news_day, count(*) FILTER (WHERE label = -1) AS n_neg,
  count(*) FILTER (WHERE label = 0) AS n_neutral, count(*) FILTER (WHERE label = 1) AS n_pos,
  count(*) FILTER (WHERE score IS NULL) AS n_unscored, avg(score) AS mean_score
FROM (SELECT DISTINCT * FROM news_articles WHERE body <> 'blank') GROUP BY section, news_day
"""


def publisher_sentiment_bias(spark: SparkSession, root: str) -> DataFrame:
    """Each publisher's mean score against other publishers' mean on the same days.

    Computed from per-(publisher, day) and per-day sums: other publishers' sum
    on a day is the day total minus the publisher's own, so no publisher is
    ever paired with another.
    """
    rows = distinct_rows(
        _articles(spark, root).filter(F.col("score").isNotNull() & F.col("publisher").isNotNull()),
        keep=["publisher", "news_day", "score"])
    per = rows.groupBy("publisher", "news_day").agg(F.sum("score").alias("s"),
                                                    F.count(F.lit(1)).alias("c"))
    day = per.groupBy("news_day").agg(F.sum("s").alias("ds"), F.sum("c").alias("dc"))
    joined = per.join(day, "news_day")
    out = joined.groupBy("publisher").agg(
        F.sum("c").alias("n_scored"),
        (F.sum("s") / F.sum("c")).alias("mean_score"),
        F.sum(F.col("ds") - F.col("s")).alias("_os"),
        F.sum(F.col("dc") - F.col("c")).alias("_oc"))
    others = F.when(F.col("_oc") > 0, F.col("_os") / F.col("_oc"))
    return out.select("publisher", "n_scored", "mean_score", others.alias("others_mean"),
                      (F.col("mean_score") - others).alias("diff"))


PUBLISHER_SENTIMENT_BIAS_SQL = """
WITH r AS (SELECT DISTINCT * FROM news_articles WHERE score IS NOT NULL AND publisher IS NOT NULL),
p AS (SELECT publisher, count(*) AS n_scored, avg(score) AS mean_score FROM r GROUP BY publisher),
days AS (SELECT DISTINCT publisher, news_day FROM r),
o AS (SELECT d.publisher, avg(x.score) AS others_mean
      FROM days d JOIN r x ON x.news_day = d.news_day AND x.publisher <> d.publisher
      GROUP BY d.publisher)
SELECT p.publisher, n_scored, mean_score, others_mean, mean_score - others_mean AS diff
FROM p LEFT JOIN o USING (publisher)
"""


def preferred_publisher_share(spark: SparkSession, root: str,
                              host: str = PREFERRED_HOST) -> DataFrame:
    """Daily share of articles, and of polar articles, from the preferred host."""
    rows = distinct_rows(_articles(spark, root), keep=["news_day", "url", "label"])
    pref = F.col("url").contains(F.lit(host))
    polar = F.col("label").isin(1, -1)
    return (rows.groupBy("news_day").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(F.when(pref, F.lit(1))).alias("n_preferred"),
        F.count(F.when(polar, F.lit(1))).alias("n_polar"),
        F.count(F.when(polar & pref, F.lit(1))).alias("n_polar_preferred"))
        .select("news_day", "n_articles", "n_preferred",
                (F.col("n_preferred") / F.col("n_articles")).alias("share"),
                "n_polar", "n_polar_preferred"))


PREFERRED_PUBLISHER_SHARE_SQL = """
WITH r AS (SELECT DISTINCT * FROM news_articles)
SELECT news_day, count(*) AS n_articles,
  count(*) FILTER (WHERE contains(url, 'news.daolledger.example')) AS n_preferred,
  count(*) FILTER (WHERE contains(url, 'news.daolledger.example')) / count(*) AS share,
  count(*) FILTER (WHERE label IN (1, -1)) AS n_polar,
  count(*) FILTER (WHERE label IN (1, -1) AND contains(url, 'news.daolledger.example'))
    AS n_polar_preferred
FROM r GROUP BY news_day
"""


def theme_article_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per news day and section, articles about funds (ETF) and about ESG themes."""
    rows = distinct_rows(_articles(spark, root),
                         keep=["section", "news_day", "title", "body", "body_terms"])
    not_blank = F.col("body") != "blank"
    etf = not_blank & F.col("title").contains(FUND_TERM) & F.col("body_terms").contains(FUND_TERM)
    esg = not_blank & contains_any("body", ESG_TERMS)
    return rows.groupBy("news_day", "section").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(F.when(etf, F.lit(1))).alias("n_etf"),
        F.count(F.when(esg, F.lit(1))).alias("n_esg"),
        F.count(F.when(etf & esg, F.lit(1))).alias("n_both")).select(
        "section", "news_day", "n_articles", "n_etf", "n_esg", "n_both")


THEME_ARTICLE_COUNTS_SQL = """
WITH r AS (SELECT *, body <> 'blank' AND contains(title, 'ETF') AND contains(body_terms, 'ETF') AS etf,
                  body <> 'blank' AND (contains(body, 'ESG') OR contains(body, '탄소')
                                       OR contains(body, '환경')) AS esg
           FROM (SELECT DISTINCT * FROM news_articles))
SELECT section, news_day, count(*) AS n_articles, count(*) FILTER (WHERE etf) AS n_etf,
  count(*) FILTER (WHERE esg) AS n_esg, count(*) FILTER (WHERE etf AND esg) AS n_both
FROM r GROUP BY section, news_day
"""


def weekday_keyword_gate(spark: SparkSession, root: str, first_run="2024-01-02",
                         last_run="2024-04-01") -> DataFrame:
    """Per run date, whether the daily fund keyword jobs publish (data day a weekday with rows)."""
    first, last = as_date(first_run), as_date(last_run)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))
    span = _articles(spark, root).filter(
        F.col("news_day").between(F.date_sub(F.lit(first), 1), F.date_sub(F.lit(last), 1)))
    counts = (distinct_rows(span, keep=["news_day"])
              .groupBy(F.col("news_day").alias("data_day")).agg(F.count(F.lit(1)).alias("n")))
    out = days.withColumn("data_day", F.date_sub("run_date", 1)).join(counts, "data_day", "left")
    weekday = F.dayofweek("data_day").between(2, 6)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("run_date", "data_day", weekday.alias("weekday"), n.alias("n_articles"),
                      (weekday & (n > 0)).alias("publish"))


WEEKDAY_KEYWORD_GATE_SQL = """
WITH runs AS (SELECT CAST(d AS DATE) AS run_date
              FROM range(DATE '2024-01-02', DATE '2024-04-02', INTERVAL 1 DAY) t(d)),
c AS (SELECT news_day, count(*) AS n FROM (SELECT DISTINCT * FROM news_articles) GROUP BY news_day)
SELECT run_date, CAST(run_date - 1 AS DATE) AS data_day, isodow(run_date - 1) <= 5 AS weekday,
  coalesce(n, 0) AS n_articles, isodow(run_date - 1) <= 5 AND coalesce(n, 0) > 0 AS publish
FROM runs LEFT JOIN c ON c.news_day = run_date - 1
"""
