"""Ingest: stored listing, article and render pages become article rows.

The crawl itself is not part of this package: pages are fetched elsewhere and
stored as rows of ``news_pages``.  These jobs read what a crawl would have
read from them:

* listing pages give the page numbers to read and the article links;
* article pages give headline, publication time, original link and body,
  and a page missing any of them is quarantined with its reason;
* render pages give like and angry counts and the publisher.

``ingest_articles`` chains them into rows shaped like ``news_articles``:
ids by position within (section, batch day), titles with bracketed notes and
source tails removed, bodies through the cleaning chain, and content words of
both.  Every job runs over all batch days present or over one (section, day);
the plan is the same, only the filter differs, and the filter reaches the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import text as textfn
from newsloom.functions.cleaning import clean_for_section
from newsloom.operators import pages as pg
from newsloom.operators.rows import distinct_rows_with_id
from newsloom.operators.tagging import content_words, tag_texts
from newsloom.session import scratch_path, stage
from newsloom.sources.sinks import insert_new
from newsloom.sources.tables import ARTICLES, PAGES, STOP_WORDS, WORD_TAGS, as_date, read_table


def read_pages(spark: SparkSession, root: str, section: str | None = None,
               batch_day=None) -> DataFrame:
    """Stored pages, optionally of one section and of one batch day or a range (first, last)."""
    pages = read_table(spark, root, PAGES)
    if section is not None:
        pages = pages.filter(F.col("section") == section)
    if batch_day is not None:
        first, last = batch_day if isinstance(batch_day, tuple) else (batch_day, batch_day)
        pages = pages.filter(F.col("batch_day").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return pages


# --------------------------------------------------------------------------
# Listing pages
# --------------------------------------------------------------------------

def listing_page_range(spark: SparkSession, root: str) -> DataFrame:
    """Listing page numbers 1..last to read, per section and batch day."""
    return pg.listing_pages(pg.of_kind(read_pages(spark, root), "listing"))


def collect_article_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct article links per section and batch day, with how many
    listing pages show each."""
    return pg.listed_links(pg.of_kind(read_pages(spark, root), "listing"))


def listing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per section and batch day: links listed, article urls stored, links
    listed but not stored, and stored urls that no listing shows.

    One union of listed links, stored urls and the days present, grouped
    twice (per url, then per day), so both sides shuffle on the same keys.
    """
    pages = read_pages(spark, root).select("page_id", "kind", "section", "batch_day", "url",
                                           "html")
    links = (pg.listed_links(pages.filter(F.col("kind") == "listing"))
             .select("section", "batch_day", F.col("link").alias("url"),
                     F.lit(1).alias("listed"), F.lit(0).alias("stored")))
    stored = (pages.filter(F.col("kind") == "article")
              .select("section", "batch_day", "url", F.lit(0).alias("listed"),
                      F.lit(1).alias("stored")))
    days = (pages.filter(F.col("kind").isin("listing", "article"))
            .select("section", "batch_day", F.lit(None).cast("string").alias("url"),
                    F.lit(0).alias("listed"), F.lit(0).alias("stored")))
    per_url = (links.unionByName(stored).unionByName(days)
               .groupBy("section", "batch_day", "url")
               .agg(F.max("listed").alias("listed"), F.max("stored").alias("stored")))
    real = F.col("url").isNotNull()
    return per_url.groupBy("section", "batch_day").agg(
        F.count(F.when(real & (F.col("listed") == 1), 1)).alias("n_listed"),
        F.count(F.when(real & (F.col("stored") == 1), 1)).alias("n_stored"),
        F.count(F.when(real & (F.col("listed") == 1) & (F.col("stored") == 0), 1))
        .alias("n_missing"),
        F.count(F.when(real & (F.col("listed") == 0) & (F.col("stored") == 1), 1))
        .alias("n_unlisted"))


# --------------------------------------------------------------------------
# Article and render pages
# --------------------------------------------------------------------------

def checked_articles(spark: SparkSession, root: str, section: str | None = None,
                     batch_day=None) -> DataFrame:
    return pg.extract_articles(read_pages(spark, root, section, batch_day))


EXTRACTED_COLUMNS = ("page_id", "section", "batch_day", "url", "title", "published_at",
                     "origin_url", "body")


def extract_article_fields(spark: SparkSession, root: str) -> DataFrame:
    """Headline, publication time, original link and body of every accepted
    article page."""
    return pg.accepted_articles(checked_articles(spark, root)).select(*EXTRACTED_COLUMNS)


def article_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Article pages that give no article, with the first missing field."""
    return pg.rejected_articles(checked_articles(spark, root)).select(
        "page_id", "section", "batch_day", "url", "reason")


def page_fetch_failures(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Stored article pages that cannot give an article, with the reason.

    Those not yet in the table at ``quarantine`` (by default a new one in the work folder)
    are appended to it by page id, so a rerun adds nothing.
    """
    failures = stage(article_rejects(spark, root), "failed-pages")
    insert_new(spark, failures, quarantine or scratch_path(spark, "quarantine"), ["page_id"])
    return failures


def extract_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Like and angry counts and publisher per (section, url) of render pages."""
    return pg.reactions(read_pages(spark, root))


def assign_article_ids(spark: SparkSession, root: str) -> DataFrame:
    """Article ids by position, newest first, within section and batch day."""
    accepted = pg.accepted_articles(checked_articles(spark, root))
    return pg.assign_ids(accepted).select("page_id", "section", "batch_day", "article_id",
                                          "position")


def strip_title_tags(spark: SparkSession, root: str) -> DataFrame:
    """Headlines of article pages with bracketed notes and the source tail removed."""
    return pg.headline_titles(checked_articles(spark, root))


def raw_article_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted article with its rendered copy's reactions and publisher."""
    pages = read_pages(spark, root)
    accepted = pg.accepted_articles(pg.extract_articles(pages))
    joined = accepted.join(pg.reactions(pages), ["section", "url"], "left")
    return joined.select("page_id", "section", "batch_day", "title", "published_at",
                         "origin_url", "likes", "angry", "publisher")


def clean_article_text(spark: SparkSession, root: str) -> DataFrame:
    """Accepted article pages with body and headline through the cleaning chain.

    The title is cleaned after its bracketed notes and source tail are gone,
    as the stored title is; an empty result becomes 'blank'.
    """
    accepted = pg.accepted_articles(checked_articles(spark, root))
    title = textfn.strip_title_tags(F.col("title"))
    return accepted.select(
        "page_id", "section", "batch_day",
        clean_for_section(F.col("body"), F.col("section")).alias("clean_body"),
        clean_for_section(title, F.col("section")).alias("clean_title"))


# --------------------------------------------------------------------------
# Tokens
# --------------------------------------------------------------------------

def stop_array(spark: SparkSession, root: str, list_name: str) -> DataFrame:
    """One row holding the stop list as an array, to broadcast next to rows."""
    return (read_table(spark, root, STOP_WORDS).filter(F.col("list") == list_name)
            .agg(F.collect_set("word").alias(f"_stop_{list_name}")))


def with_stop_lists(df: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Attach the body and title stop lists as two array columns (one
    broadcast row each; the lists are fixed dimension tables)."""
    for name in ("body", "title"):
        df = df.crossJoin(F.broadcast(stop_array(spark, root, name)))
    return df


def tokenize_content_words(spark: SparkSession, root: str) -> DataFrame:
    """Content words of every distinct article row's title and body.

    The title goes through the cleaning chain first; the stored body is
    already clean.  Words are tagged by the dictionary and kept when
    their tag is a content tag, they are longer than one character and they
    are not on the title (or body) stop list.
    """
    keys = ["section", "article_id", "news_day"]
    rows = distinct_rows_with_id(
        read_table(spark, root, ARTICLES).select(*keys, "title", "body"), keep=[*keys, "title", "body"])
    rows = rows.withColumn("title", clean_for_section("title", "section"))
    return content_terms(spark, root, rows, ["doc_id", *keys]).drop("doc_id")


def content_terms(spark: SparkSession, root: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` with the content words of title and body, joined by spaces."""
    tagged = tag_texts(rows, keys, ["title", "body"], read_table(spark, root, WORD_TAGS))
    return with_stop_lists(tagged, spark, root).select(
        *keys, *[F.array_join(content_words(F.col(c), F.col(f"_stop_{c}")), " ").alias(f"{c}_terms")
                 for c in ("title", "body")])


# --------------------------------------------------------------------------
# The whole ingest
# --------------------------------------------------------------------------

ARTICLE_COLUMNS = ("article_id", "section", "published_at", "title", "body", "url",
                   "title_terms", "body_terms", "pos_mean", "neg_mean", "pos_sum", "neg_sum",
                   "label", "score", "likes", "angry", "publisher", "news_day", "stored_at")


def ingest_articles(spark: SparkSession, root: str, section: str | None = None,
                    batch_day=None) -> DataFrame:
    """Article rows, shaped like the article table, from stored pages.

    Scores are left empty for the scoring job; ``stored_at`` is the article
    page's fetch time.  Fields are extracted once and stored, as numbering reads them twice;
    texts are cleaned once and stored, then tagged.
    """
    pages = read_pages(spark, root, section, batch_day)
    accepted = stage(pg.accepted_articles(pg.extract_articles(pages)).drop("html"), "accepted-pages")
    rows = pg.assign_ids(accepted).join(pg.reactions(pages), ["section", "url"], "left")
    title = textfn.strip_title_tags(F.col("title"))
    cleaned = stage(rows.select(
        "page_id", "section", "article_id", "published_at", "origin_url", "fetched_at", "likes", "angry",
        "publisher", title.alias("title"), clean_for_section(title, "section").alias("clean_title"),
        clean_for_section("body", "section").alias("body")), "cleaned-articles")
    terms = content_terms(spark, root, cleaned.select("page_id", F.col("clean_title").alias("title"), "body"),
                          ["page_id"])
    null_d, null_i = F.lit(None).cast("double"), F.lit(None).cast("int")
    return cleaned.join(terms, "page_id").select(
        "article_id", "section", "published_at", "title", "body",
        F.col("origin_url").alias("url"), "title_terms", "body_terms",
        null_d.alias("pos_mean"), null_d.alias("neg_mean"), null_d.alias("pos_sum"),
        null_d.alias("neg_sum"), null_i.alias("label"), null_d.alias("score"),
        "likes", "angry", "publisher", F.to_date("published_at").alias("news_day"),
        F.col("fetched_at").alias("stored_at"))


def ingest_news_day(spark: SparkSession, root: str, target: str | None = None,
                    section: str | None = None, batch_day=None) -> DataFrame:
    """The article table at ``target`` after appending the articles of stored pages.

    Without ``target`` a new table is made in the work folder; without ``section`` and
    ``batch_day`` all stored pages are taken.
    """
    target = target or scratch_path(spark, "ingested-articles")
    append_ingested(spark, root, target, section, batch_day)
    return spark.read.parquet(target).select(*ARTICLE_COLUMNS)


def append_ingested(spark: SparkSession, root: str, target: str, section: str | None = None,
                    batch_day=None) -> dict[str, int]:
    """Ingest and append to the article table at ``target``; keys already
    stored are skipped, so rerunning a day adds nothing.

    A key may be stored under any news day, so the keys of the whole table are
    compared; only the two key columns are read.
    """
    rows = ingest_articles(spark, root, section, batch_day)
    return insert_new(spark, rows, target, ["section", "article_id"],
                      order=[F.col("stored_at"), F.col("url")], partition_by=["news_day"])


# --------------------------------------------------------------------------
# DuckDB statements for the jobs whose result is fixed
# --------------------------------------------------------------------------

ARTICLE_FIELDS_SQL = r"""
a AS (SELECT DISTINCT page_id, url, kind, section, batch_day, fetched_at, html
      FROM news_pages WHERE kind = 'article'),
f AS (
  SELECT page_id, section, batch_day, url, fetched_at, html,
    CASE WHEN regexp_matches(html, '(?s)<h2 id="headline">.*?</h2>')
      THEN regexp_replace(regexp_extract(html, '(?s)<h2 id="headline">(.*?)</h2>', 1),
                          '<[^>]*>', '', 'g') END AS title,
    CASE WHEN regexp_matches(html, '(?s)<span class="stamp">.*?</span>')
      THEN regexp_extract(html, '(?s)<span class="stamp">(.*?)</span>', 1) END AS date_text,
    CASE WHEN regexp_matches(html, '<a class="origin" href="[^"]*"')
      THEN regexp_extract(html, '<a class="origin" href="([^"]*)"', 1) END AS origin_url,
    CASE WHEN regexp_matches(html, '<div id="article-body">')
      THEN regexp_replace(regexp_extract(html,
             '(?s)<div id="article-body">(.*?)(</div>|<script|$)', 1), '<[^>]*>', '', 'g')
      END AS body
  FROM a),
t AS (
  SELECT *, regexp_extract(date_text,
      '^\s*(\d{4})\.(\d{1,2})\.(\d{1,2})\.\s*(오전|오후)\s*(\d{1,2}):(\d{2})\s*$',
      ['y', 'mo', 'd', 'half', 'h', 'mi']) AS s
  FROM f),
p AS (
  SELECT *, CASE WHEN s.y <> '' AND s.h::INT BETWEEN 1 AND 12 AND s.mi::INT <= 59 THEN
      try(make_timestamp(s.y::BIGINT, s.mo::BIGINT, s.d::BIGINT,
        (CASE WHEN s.half = '오후' THEN (CASE WHEN s.h::INT = 12 THEN 12 ELSE s.h::INT + 12 END)
              ELSE (CASE WHEN s.h::INT = 12 THEN 0 ELSE s.h::INT END) END)::BIGINT,
        s.mi::BIGINT, 0.0)) END AS published_at
  FROM t),
c AS (
  SELECT *, CASE
      WHEN html = '' THEN 'empty'
      WHEN NOT regexp_matches(html, '<span class="stamp">')
           AND NOT regexp_matches(html, '<div id="article-body">') THEN 'error_page'
      WHEN coalesce(title, '') = '' THEN 'no_headline'
      WHEN coalesce(date_text, '') = '' OR published_at IS NULL THEN 'no_time'
      WHEN coalesce(origin_url, '') = '' THEN 'no_origin'
      WHEN coalesce(body, '') = '' THEN 'no_body' END AS reason
  FROM p)
"""

EXTRACT_ARTICLE_FIELDS_SQL = "WITH " + ARTICLE_FIELDS_SQL + """
SELECT page_id, section, batch_day, url, title, published_at, origin_url, body
FROM c WHERE reason IS NULL
"""

PAGE_FETCH_FAILURES_SQL = "WITH " + ARTICLE_FIELDS_SQL + """
SELECT page_id, section, batch_day, url, reason FROM c WHERE reason IS NOT NULL
"""

ASSIGN_ARTICLE_IDS_SQL = "WITH " + ARTICLE_FIELDS_SQL + """,
n AS (SELECT page_id, section, batch_day, row_number() OVER (PARTITION BY section, batch_day
        ORDER BY published_at DESC, url ASC) AS position
      FROM c WHERE reason IS NULL)
SELECT page_id, section, batch_day,
  strftime(batch_day, '%y%m%d') || lpad(position::VARCHAR,
    greatest(4, length(position::VARCHAR))::INT, '0') AS article_id,
  position::INTEGER AS position
FROM n
"""

STRIP_TITLE_TAGS_SQL = "WITH " + ARTICLE_FIELDS_SQL + r"""
SELECT page_id, title AS raw_title,
  regexp_replace(regexp_replace(title, '(?s)\[.*\]', ''), '(?s)\s-\s.*$', '') AS title
FROM c WHERE title IS NOT NULL
"""

_REACTIONS_SQL = r"""
r AS (SELECT DISTINCT page_id, url, kind, section, batch_day, fetched_at, html
      FROM news_pages WHERE kind = 'render'),
rf AS (
  SELECT section, url, fetched_at, page_id,
    replace(regexp_extract(html, '<span class="cnt-like">(.*?)</span>', 1), ',', '') AS l,
    replace(regexp_extract(html, '<span class="cnt-angry">(.*?)</span>', 1), ',', '') AS g,
    nullif(regexp_extract(html, '<em class="press-name">(.*?)</em>', 1), '') AS publisher,
    row_number() OVER (PARTITION BY section, url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM r),
re AS (
  SELECT section, url,
    CASE WHEN regexp_full_match(l, '\s*[+-]?[0-9]{1,9}\s*') THEN trim(l)::INTEGER END AS likes,
    CASE WHEN regexp_full_match(g, '\s*[+-]?[0-9]{1,9}\s*') THEN trim(g)::INTEGER END AS angry,
    publisher
  FROM rf WHERE rn = 1)
"""

EXTRACT_REACTIONS_SQL = "WITH " + _REACTIONS_SQL + """
SELECT section, url, likes, angry, publisher FROM re
"""

RAW_ARTICLE_ROWS_SQL = "WITH " + ARTICLE_FIELDS_SQL + "," + _REACTIONS_SQL + """
SELECT c.page_id, c.section, c.batch_day, c.title, c.published_at, c.origin_url,
  re.likes, re.angry, re.publisher
FROM c LEFT JOIN re ON c.section = re.section AND c.url = re.url
WHERE c.reason IS NULL
"""

_LINKS_SQL = """
lp AS (SELECT DISTINCT page_id, url, kind, section, batch_day, fetched_at, html
       FROM news_pages WHERE kind = 'listing'),
links AS (
  SELECT section, batch_day, page_id,
    unnest(regexp_extract_all(html, '<a class="art-link" href="([^"]*)"', 1)) AS link
  FROM lp)
"""

COLLECT_ARTICLE_LINKS_SQL = "WITH " + _LINKS_SQL + """
SELECT section, batch_day, link, count(DISTINCT page_id) AS n_listed
FROM links GROUP BY section, batch_day, link
"""

LISTING_COVERAGE_SQL = "WITH " + _LINKS_SQL + """,
listed AS (SELECT DISTINCT section, batch_day, link AS url FROM links),
stored AS (SELECT DISTINCT section, batch_day, url FROM news_pages WHERE kind = 'article'),
j AS (
  SELECT coalesce(l.section, s.section) AS section, coalesce(l.batch_day, s.batch_day) AS batch_day,
    l.url IS NOT NULL AS is_listed, s.url IS NOT NULL AS is_stored
  FROM listed l FULL OUTER JOIN stored s
    ON l.section = s.section AND l.batch_day = s.batch_day AND l.url = s.url),
days AS (SELECT DISTINCT section, batch_day FROM news_pages WHERE kind IN ('listing', 'article'))
SELECT d.section, d.batch_day,
  count(*) FILTER (WHERE is_listed) AS n_listed,
  count(*) FILTER (WHERE is_stored) AS n_stored,
  count(*) FILTER (WHERE is_listed AND NOT is_stored) AS n_missing,
  count(*) FILTER (WHERE is_stored AND NOT is_listed) AS n_unlisted
FROM days d LEFT JOIN j ON d.section = j.section AND d.batch_day = j.batch_day
GROUP BY d.section, d.batch_day
"""

LISTING_PAGE_RANGE_SQL = r"""
WITH l AS (SELECT DISTINCT page_id, url, kind, section, batch_day, fetched_at, html
           FROM news_pages WHERE kind = 'listing'),
lf AS (
  SELECT section, batch_day, page_id,
    TRY_CAST(regexp_extract(url, '[?&]page=([0-9]+)', 1) AS INTEGER) AS page_no,
    regexp_matches(html, 'class="next"') AS has_next,
    coalesce(
      list_max(list_filter(list_transform(
        regexp_extract_all(regexp_extract(html, '(?s)<div class="pager">(.*?)</div>', 1),
                           '<a[^>]*>(.*?)</a>', 1),
        lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL)),
      TRY_CAST(trim(regexp_extract(html, '<strong class="cur">(.*?)</strong>', 1)) AS INTEGER)
    ) AS last_page
  FROM l),
ch AS (
  SELECT *, row_number() OVER (PARTITION BY section, batch_day ORDER BY has_next,
      CASE WHEN has_next THEN -page_no ELSE page_no END, page_id) AS rn
  FROM lf WHERE page_no IS NOT NULL)
SELECT section, batch_day, unnest(range(1, last_page + 1))::INTEGER AS page_no
FROM ch WHERE rn = 1 AND last_page >= 1
"""
