"""News against share prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.asof import as_of
from newsloom.operators.entities import match_entities
from newsloom.plans.articles import DEDUPE_ARTICLE_TABLE_SQL, dedupe_articles
from newsloom.plans.companies import normalize_companies
from newsloom.sources.tables import ARTICLES, COMPANIES, QUOTES, read_table


def traded_prices(quotes: DataFrame) -> DataFrame:
    """One price per code and minute: the latest correction of those above zero."""
    return (quotes.filter("price > 0").groupBy("code", "quoted_at")
            .agg(F.max_by("price", "quote_id").alias("price")))


def price_reactions(articles: DataFrame, companies: DataFrame, quotes: DataFrame, hours: int = 24
                    ) -> DataFrame:
    """Per article and company in its headline, the price at publication and ``hours`` later.

    ``price_before`` is the last price at or before publication, ``price_after`` the
    first one at or after the delay, however much later.
    """
    listed = normalize_companies(companies).filter(F.length("name") > 0)
    current = dedupe_articles(articles).select("section", "article_id", "published_at", "title_terms",
                                               "label", "score")
    named = (match_entities(current, listed.select("name").distinct()).drop("title_terms")
             .join(listed, "name").withColumn("later", F.col("published_at") + F.expr(f"INTERVAL {hours} HOURS")))
    prices = traded_prices(quotes)
    start, end = (named.select("code", F.col(c).alias("quoted_at")) for c in ("published_at", "later"))
    before = as_of(start, prices, "code", "quoted_at", "price").toDF("code", "published_at", "price_before")
    after = as_of(end, prices, "code", "quoted_at", "price", later=True).toDF("code", "later", "price_after")
    return (named.join(before, ["code", "published_at"], "left").join(after, ["code", "later"], "left")
            .select("section", "article_id", "ord", "name", "published_at", "label", "score",
                    "price_before", "price_after",
                    (F.col("price_after") / F.col("price_before") - 1).alias("price_return")))


def article_price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """The price reaction to every article that names a company."""
    return price_reactions(*(read_table(spark, root, t) for t in (ARTICLES, COMPANIES, QUOTES)))


def reaction_by_label(reactions: DataFrame) -> DataFrame:
    """Per sentiment class: articles and mean return."""
    return reactions.groupBy("label").agg(
        F.count_distinct("section", "article_id").alias("n_articles"),
        F.avg("price_return").alias("mean_return"))


ARTICLE_PRICE_REACTION_SQL = f"""
WITH d AS ({DEDUPE_ARTICLE_TABLE_SQL.replace("SELECT section", "SELECT title_terms, section", 1)}),
n AS (SELECT d.*, c.ord, c.name, CASE WHEN length(c.code) >= 6 THEN c.code ELSE lpad(c.code, 6, '0') END AS code
      FROM d JOIN companies c ON length(c.name) > 0 AND contains(d.title_terms, c.name)),
q AS (SELECT code, quoted_at, arg_max(price, quote_id) AS price FROM stock_quotes WHERE price > 0
      GROUP BY ALL),
b AS (SELECT n.*, q.price AS price_before FROM n ASOF LEFT JOIN q
      ON n.code = q.code AND n.published_at >= q.quoted_at),
a AS (SELECT b.*, q.price AS price_after FROM b ASOF LEFT JOIN q
      ON b.code = q.code AND b.published_at + INTERVAL 24 HOUR <= q.quoted_at)
SELECT section, article_id, ord, name, published_at, label, score, price_before, price_after,
       price_after / price_before - 1 AS price_return
FROM a
"""
