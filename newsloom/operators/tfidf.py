"""Grouped TF-IDF keyword scores, raw-count rankings and min-max scaled ranks.

Per group (a section-day, a day, a week, a company's class of articles):

1. Keep the ``k`` terms with the highest total count (ties by term).
2. w(d, t) = (1 + ln tf) * (ln((1 + N) / (1 + df)) + 1), N = documents in the
   group including those without tokens.
3. Divide each document's weights by their L2 norm over the kept terms.
4. A term's score is the sum over documents.

Every step is a grouped aggregate or a join on (group, term) or
(group, document); no group is ever collected into one task, and the kept
vocabulary (at most k rows per group) is small enough for adaptive execution
to broadcast it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.operators.scaling import COMPARE_PLACES
from newsloom.session import stage


def remove_stop_words(docs: DataFrame, tokens_col: str, stop: DataFrame,
                      out: str | None = None) -> DataFrame:
    """Drop tokens found in ``stop`` (one ``word`` column) from an array column.

    The stop list is folded into one array and broadcast with its single row,
    so token order is kept and no document is regrouped.
    """
    words = stop.agg(F.collect_set("word").alias("_stop"))
    out = out or tokens_col
    return (docs.crossJoin(F.broadcast(words))
            .withColumn(out, F.filter(F.col(tokens_col),
                                      lambda t: ~F.array_contains(F.col("_stop"), t)))
            .drop("_stop"))


def term_counts(docs: DataFrame, group: Sequence[str], doc_col: str, tokens_col: str) -> DataFrame:
    """(group, doc, term, tf) for every token occurrence, counted per document."""
    group = list(group)
    occ = docs.select(*group, doc_col, F.explode(tokens_col).alias("term"))
    return occ.groupBy(*group, doc_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def top_vocabulary(tf: DataFrame, group: Sequence[str], k,
                   limits: DataFrame | None = None) -> DataFrame:
    """The ``k`` terms per group with the highest total count, ties by term.

    ``k`` is an int, or the name of a column of ``limits`` (one row per group)
    holding each group's own limit; groups missing from ``limits`` keep
    nothing.  Returns (group, term, total, df).
    """
    group = list(group)
    stats = tf.groupBy(*group, "term").agg(F.sum("tf").alias("total"),
                                           F.count(F.lit(1)).alias("df"))
    if limits is not None:
        stats = stats.join(limits, group)
    w = Window.partitionBy(*group).orderBy(F.col("total").desc(), F.col("term"))
    limit = F.col(k) if isinstance(k, str) else F.lit(k)
    kept = stats.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= limit).drop("_r")
    return kept.drop(k) if isinstance(k, str) else kept


def tfidf_scores(docs: DataFrame, group: Sequence[str], doc_col: str, tokens_col: str, k,
                 limits: DataFrame | None = None, without: DataFrame | None = None) -> DataFrame:
    """Summed, L2-normalised sublinear TF-IDF of each group's kept terms.

    ``docs`` holds one row per document with its token array (possibly empty).
    ``k`` is an int, or a column name found in ``limits`` (one row per group).
    Terms in ``without`` (a column ``term``) don't count.  Returns (group..., term, score).

    Documents and scores are stored: both are read several times, by this function and by
    whoever ranks and scales the scores, and would be computed anew each time.
    """
    group = list(group)
    docs = stage(docs.select(*group, doc_col, tokens_col), "term-documents")
    n_docs = docs.groupBy(*group).agg(F.count(F.lit(1)).alias("N"))
    # Documents are spread by (group, document) once; the per-document term
    # counts and norms then stay inside their partitions, so no token-level
    # rows are shuffled for them.
    tf = term_counts(docs.repartition(*group, doc_col), group, doc_col, tokens_col)
    if without is not None:
        tf = tf.join(without, "term", "left_anti")
    vocab = top_vocabulary(tf, group, k, limits).join(n_docs, group).select(
        *group, "term",
        (F.log((F.lit(1.0) + F.col("N")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))
    weights = tf.join(vocab, group + ["term"]).select(
        *group, doc_col, "term", ((F.lit(1.0) + F.log(F.col("tf"))) * F.col("idf")).alias("w"))
    per_doc = Window.partitionBy(*group, doc_col)
    normed = weights.withColumn("w", F.col("w") / F.sqrt(F.sum(F.col("w") * F.col("w")).over(per_doc)))
    return stage(normed.groupBy(*group, "term").agg(F.sum("w").alias("score")), "term-scores")


def rank_terms(scores: DataFrame, group: Sequence[str], score_col: str = "score",
               rank_col: str = "rank") -> DataFrame:
    """1-based rank by score descending, ties by term ascending (scores compared
    at 9 places so summation order cannot flip a tie)."""
    w = Window.partitionBy(*group).orderBy(F.round(F.col(score_col), COMPARE_PLACES).desc(),
                                           F.col("term"))
    return scores.withColumn(rank_col, F.row_number().over(w).cast("int"))


def raw_count_top(docs: DataFrame, group: Sequence[str], doc_col: str, tokens_col: str,
                  k: int) -> DataFrame:
    """Per group the ``k`` terms with the highest occurrence count, ties by term,
    with count, documents containing the term and rank."""
    group = list(group)
    tf = term_counts(docs, group, doc_col, tokens_col)
    stats = tf.groupBy(*group, "term").agg(F.sum("tf").alias("count"),
                                           F.count(F.lit(1)).alias("n_docs"))
    w = Window.partitionBy(*group).orderBy(F.col("count").desc(), F.col("term"))
    return (stats.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))
