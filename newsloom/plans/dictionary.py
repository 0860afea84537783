"""Keeping the part-of-speech dictionary up to date with what the news writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import split_words
from newsloom.operators.rows import FP, fits_broadcast, with_fingerprint
from newsloom.session import stage
from newsloom.sources.tables import ARTICLES, WORD_TAGS, read_table

PART_ROWS = 10_000  # articles whose tokens one task counts
BROADCAST_ROWS = 2_000_000  # tokens of new words that are looked up in memory


def new_words(articles: DataFrame, tags: DataFrame, min_endings: int = 2) -> DataFrame:
    """Words that the dictionary lacks but the news uses with several endings.

    A word stands alone or before one particle; each particle is an ending, and so is
    none.  A string that only ever occurs with one ending may be any piece of a word,
    so ``min_endings`` different ones are asked for.  Endings are split off once per
    distinct token, not per occurrence.
    """
    # Parts of a bounded size hold all rows of an article, so tokens are counted where they lie.
    rows = articles.filter(F.col("body") != "blank")
    parts = -(-max(rows.count(), 1) // PART_ROWS)
    key, tokens = ["section", "article_id"], F.concat(split_words("title"), split_words("body"))
    used = (with_fingerprint(rows).select(*key, "news_day", "title", "body", *FP).repartition(parts, *key)
            .dropDuplicates([*key, *FP]).select(*key, "news_day", F.explode(tokens).alias("token")))
    known = tags.select("word").distinct()
    tokens = (rows.select(F.explode(F.array_distinct(tokens)).alias("token")).distinct()
              .join(known, F.col("token") == F.col("word"), "left_anti"))
    particles = tags.filter(F.col("tag").startswith("J")).select(F.col("word").alias("ending")).distinct()
    longest = particles.agg(F.coalesce(F.max(F.length("ending")), F.lit(0)).alias("longest"))
    # Every possible ending of a token, compared with the particles by equality.
    ends = (tokens.crossJoin(F.broadcast(longest))
            .withColumn("size", F.explode(F.sequence(F.lit(0), F.least(F.col("longest"), F.length("token")))))
            .select("token", F.expr("left(token, length(token) - size)").alias("word"),
                    F.expr("right(token, size)").alias("ending")))
    split = ends.join(particles.union(particles.sparkSession.createDataFrame([("",)], "ending string")).distinct(),
                      "ending", "left_semi")
    split = split.filter(F.length("word") >= 2).join(known, "word", "left_anti")
    endings = (split.groupBy("word").agg(F.count_distinct("ending").alias("n_endings"))
               .filter(F.col("n_endings") >= min_endings))
    found = stage(split.join(endings, "word").select("token", "word", "n_endings"), "new-words")
    if fits_broadcast(found, BROADCAST_ROWS):
        found = F.broadcast(found)
    per_article = used.join(found, "token").groupBy(*key, "word", "n_endings").agg(
        F.count("*").alias("n"), F.min("news_day").alias("day"))
    return per_article.groupBy("word", "n_endings").agg(
        F.sum("n").alias("n_occurrences"), F.count("*").alias("n_articles"), F.min("day").alias("first_day"))


def find_new_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of headlines and bodies that the dictionary lacks."""
    return new_words(read_table(spark, root, ARTICLES), read_table(spark, root, WORD_TAGS))


FIND_NEW_WORDS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM news_articles WHERE body <> 'blank'),
u AS (SELECT section, article_id, news_day, t.token FROM r,
        unnest(string_split_regex(title || ' ' || body, '\s+')) AS t(token)
      WHERE t.token <> '' AND t.token NOT IN (SELECT word FROM word_tags)),
e AS (SELECT '' AS ending UNION SELECT word FROM word_tags WHERE tag LIKE 'J%'),
s AS (SELECT DISTINCT token, ending, left(token, length(token) - length(ending)) AS word
      FROM (SELECT DISTINCT token FROM u) JOIN e ON suffix(token, ending)),
w AS (SELECT word, count(DISTINCT ending) AS n_endings FROM s
      WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM word_tags)
      GROUP BY word HAVING count(DISTINCT ending) >= 2)
SELECT w.word, w.n_endings, count(*) AS n_occurrences,
       count(DISTINCT (u.section, u.article_id)) AS n_articles, min(u.news_day) AS first_day
FROM w JOIN s USING (word) JOIN u USING (token) GROUP BY ALL
"""
