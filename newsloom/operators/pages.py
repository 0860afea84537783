"""Operators over stored web pages: listings, article fields, reactions, ids.

Pages arrive as rows of ``(page_id, url, kind, section, batch_day, fetched_at,
html)``.  Listing pages name the article links of one section and batch day;
article pages carry the headline, time stamp, original link and body; render
pages carry reaction counts and the publisher.  Every operator here is a
projection with native regular expressions, an aggregate, or one window over
(section, batch_day), so pages are never collected and a large day is spread
over as many tasks as its pages need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.html import (all_element_attrs, container_text, element_attr, element_text,
                                     has_element, link_texts)
from newsloom.functions.text import parse_count, parse_local_time, strip_title_tags
from newsloom.operators.rows import distinct_rows, pick_per_key

PAGE_COLUMNS = ("page_id", "url", "kind", "section", "batch_day", "fetched_at", "html")

# Page number of a listing page, from its query string.
PAGE_NUMBER = r"[?&]page=([0-9]+)"

# Reasons a stored article page gives no article, in the order they are tested.
REJECT_REASONS = ("empty", "error_page", "no_headline", "no_time", "no_origin", "no_body")


def of_kind(pages: DataFrame, kind: str) -> DataFrame:
    """Pages of one kind, exact repeats counted once."""
    return distinct_rows(pages.filter(F.col("kind") == kind).select(*PAGE_COLUMNS))


# --------------------------------------------------------------------------
# Listing pages
# --------------------------------------------------------------------------

def listing_facts(listings: DataFrame) -> DataFrame:
    """Per listing page: its number, whether it has a 'next' link, and the
    last page number it shows (the largest pager link, else the current-page
    marker; null when it shows neither)."""
    html = F.col("html")
    pager = F.regexp_extract(html, r'(?is)<div\s[^>]*class\s*=\s*["\']?pager["\'\s>][^>]*>'
                                   r"(.*?)</div\s*>", 1)
    numbers = F.filter(F.transform(link_texts(pager), lambda t: F.trim(t).try_cast("int")),
                       lambda n: n.isNotNull())
    current = F.trim(element_text(html, "strong", "class", "cur")).try_cast("int")
    return listings.select(
        "page_id", "section", "batch_day",
        F.regexp_extract("url", PAGE_NUMBER, 1).try_cast("int").alias("page_no"),
        has_element(html, r"\w+", "class", "next").alias("has_next"),
        F.coalesce(F.array_max(numbers), current).alias("last_page"))


def listing_pages(listings: DataFrame) -> DataFrame:
    """(section, batch_day, page_no) for every listing page 1..last to read.

    The deciding page per section and day is the lowest-numbered page without
    a 'next' link, or the highest-numbered page when all have one; ties go to
    the smallest page id.  One aggregate picks it, so a day with many pages
    is combined map-side.
    """
    facts = listing_facts(listings).filter(F.col("page_no").isNotNull())
    order = [F.col("has_next"),
             F.when(F.col("has_next"), -F.col("page_no")).otherwise(F.col("page_no")),
             F.col("page_id")]
    chosen = pick_per_key(facts, ["section", "batch_day"], order, latest=False,
                          cols=["last_page"])
    return (chosen.filter(F.col("last_page") >= 1)
            .select("section", "batch_day",
                    F.explode(F.sequence(F.lit(1), F.col("last_page"))).alias("page_no")))


def listed_links(listings: DataFrame) -> DataFrame:
    """(section, batch_day, link, n_listed): every distinct article link of a
    section and day, with the number of listing pages that show it."""
    links = listings.select(
        "section", "batch_day", "page_id",
        F.explode(F.array_distinct(all_element_attrs("html", "a", "class", "art-link", "href")))
        .alias("link"))
    return (links.groupBy("section", "batch_day", "link")
            .agg(F.count_distinct("page_id").alias("n_listed")))


# --------------------------------------------------------------------------
# Article pages
# --------------------------------------------------------------------------

def article_fields(articles: DataFrame) -> DataFrame:
    """Raw fields of article pages (null when the element is missing)."""
    html = F.col("html")
    return articles.select(
        "page_id", "section", "batch_day", "url", "fetched_at", "html",
        element_text(html, "h2", "id", "headline").alias("title"),
        element_text(html, "span", "class", "stamp").alias("date_text"),
        element_attr(html, "a", "class", "origin", "href").alias("origin_url"),
        container_text(html, "div", "id", "article-body").alias("body"))


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def with_reject_reason(fields: DataFrame) -> DataFrame:
    """Add ``published_at`` and ``reason`` (null for an accepted page)."""
    html = F.col("html")
    published = parse_local_time(F.col("date_text"))
    error_page = (~has_element(html, "span", "class", "stamp")
                  & ~has_element(html, "div", "id", "article-body"))
    reason = (F.when(html == F.lit(""), F.lit("empty"))
              .when(error_page, F.lit("error_page"))
              .when(_missing(F.col("title")), F.lit("no_headline"))
              .when(_missing(F.col("date_text")) | published.isNull(), F.lit("no_time"))
              .when(_missing(F.col("origin_url")), F.lit("no_origin"))
              .when(_missing(F.col("body")), F.lit("no_body")))
    return fields.withColumns({"published_at": published, "reason": reason})


def extract_articles(pages: DataFrame) -> DataFrame:
    """Every article page with its fields, parsed time and reject reason."""
    return with_reject_reason(article_fields(of_kind(pages, "article")))


def accepted_articles(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull())


def rejected_articles(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull())


def assign_ids(accepted: DataFrame) -> DataFrame:
    """Add ``position`` and ``article_id``: within (section, batch_day), newest
    first, ties by url; the id is the batch day as yyMMdd plus the position
    padded to four digits.

    Each minute is ranked by itself, after the articles of all later minutes
    of its day, so no task sorts a whole day.
    """
    minute = ["section", "batch_day", "minute"]
    rows = accepted.withColumn("minute", F.date_trunc("minute", "published_at"))
    later = Window.partitionBy("section", "batch_day").orderBy(F.col("minute").desc())
    before = (rows.groupBy(*minute).agg(F.count("*").alias("n"))
              .select(*[F.col(c).alias(f"b_{c}") for c in minute],
                      (F.sum("n").over(later) - F.col("n")).alias("before")))
    within = Window.partitionBy(*minute).orderBy(F.col("published_at").desc(), F.col("url").asc())
    same = [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in minute]
    ranked = rows.withColumn("rank", F.row_number().over(within)).join(before, same)
    return ranked.withColumn("position", (F.col("before") + F.col("rank")).cast("int")).withColumn(
        "article_id", F.concat(F.date_format("batch_day", "yyMMdd"),
                               F.format_string("%04d", F.col("position")))).drop(
        "minute", "rank", *before.columns)


def headline_titles(checked: DataFrame) -> DataFrame:
    """(page_id, raw_title, title) for pages with a headline, brackets and
    source tail removed."""
    return (checked.filter(F.col("title").isNotNull())
            .select("page_id", F.col("title").alias("raw_title"),
                    strip_title_tags(F.col("title")).alias("title")))


# --------------------------------------------------------------------------
# Render pages
# --------------------------------------------------------------------------

def reactions(pages: DataFrame) -> DataFrame:
    """(section, url, likes, angry, publisher) from the latest render page of
    each url (ties by largest page id)."""
    render = of_kind(pages, "render")
    html = F.col("html")
    press = element_text(html, "em", "class", "press-name")
    fields = render.select(
        "section", "url", "fetched_at", "page_id",
        parse_count(element_text(html, "span", "class", "cnt-like")).alias("likes"),
        parse_count(element_text(html, "span", "class", "cnt-angry")).alias("angry"),
        F.when(press != F.lit(""), press).alias("publisher"))
    latest = pick_per_key(fields, ["section", "url"], [F.col("fetched_at"), F.col("page_id")],
                          latest=True, cols=["likes", "angry", "publisher"])
    return latest.select("section", "url", "likes", "angry", "publisher")
