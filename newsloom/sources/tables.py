"""Reading the stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a partitioned directory).  Large tables are read lazily so
that filters on ``news_day`` / ``batch_day`` and column pruning reach the scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.session import scratch_path

ARTICLES = "news_articles"
PAGES = "news_pages"
SCORE_UPDATES = "score_updates"
COMPANIES = "companies"
WORD_VECTORS = "word_vectors"
SEED_LEXICON = "seed_lexicon"
FUND_PRODUCTS = "fund_products"
ESG_TERMS = "esg_terms"
STOP_WORDS = "stop_words"
WORD_TAGS = "word_tags"
REPRINTS = "news_reprints"
QUOTES = "stock_quotes"

ALL_TABLES = (ARTICLES, PAGES, SCORE_UPDATES, COMPANIES, WORD_VECTORS, SEED_LEXICON,
              FUND_PRODUCTS, ESG_TERMS, STOP_WORDS, WORD_TAGS, REPRINTS, QUOTES)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from a table folder."""
    return spark.read.parquet(table_path(root, name))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_range(first, last) -> list[dt.date]:
    """Every date from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def in_days(col: str | Column, start, end) -> Column:
    """Inclusive day-range predicate on a date column (prunes partitions)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(as_date(start)), F.lit(as_date(end)))


def scan_window(articles: DataFrame, start, end, day_col: str = "news_day") -> DataFrame:
    """Articles whose day lies in the inclusive range [start, end]."""
    return articles.filter(in_days(day_col, start, end))


def stop_list(spark: SparkSession, root: str, list_name: str) -> DataFrame:
    """The distinct words of one stop list (``body``, ``title`` or ``noun``)."""
    return (read_table(spark, root, STOP_WORDS)
            .filter(F.col("list") == list_name)
            .select("word").distinct())


def copied_articles(spark: SparkSession, root: str) -> str:
    """Path of a new copy of the article table, split by news day, for a job to update."""
    path = scratch_path(spark, "articles")
    read_table(spark, root, ARTICLES).hint("rebalance", "news_day").write.partitionBy("news_day").parquet(path)
    return path
