"""Matching articles to tracked company names.

A company is mentioned when the tokenized title contains its name as a
literal, case-sensitive substring (a name inside a longer word counts).  This
is a theta join, so there are two physical strategies:

- ``broadcast``: the name list (hundreds of rows, checked) is broadcast and
  every title is tested against every name.  Cost: titles x names.
- ``ngram``: an exact equi-join on a short key.  Every name is keyed by its
  first two characters (or its single character); every title emits the set
  of its distinct two-character (and one-character) pieces.  The join is a
  normal shuffle join, and ``contains`` then confirms each candidate.  It
  needs no broadcast and scales to any number of names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.rows import fits_broadcast

BROADCAST_NAME_LIMIT = 20_000


def company_names(companies: DataFrame) -> DataFrame:
    """Distinct non-empty names with their first file position (``ord``)."""
    return (companies.filter(F.length("name") > 0)
            .groupBy("name").agg(F.min("ord").alias("ord")))


def match_entities(articles: DataFrame, names: DataFrame, text_col: str = "title_terms",
                   name_col: str = "name", strategy: str = "auto") -> DataFrame:
    """Pairs (article row, name) where ``text_col`` contains the name.

    ``articles`` should hold only the columns the caller needs; each is kept
    on every matching pair.  ``names`` must hold distinct names.
    """
    if strategy == "auto":
        strategy = "broadcast" if fits_broadcast(names, BROADCAST_NAME_LIMIT) else "ngram"
    if strategy == "broadcast":
        return articles.join(F.broadcast(names), F.col(text_col).contains(F.col(name_col)))
    if strategy != "ngram":
        raise ValueError(f"unknown strategy {strategy!r}")
    text = F.col(text_col)
    n = F.length(text)
    pieces = F.array_distinct(F.concat(
        F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(text, i, 1)),
        F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.substring(text, i, 2)),
    ))
    keyed_articles = articles.withColumn("_piece", F.explode(pieces))
    keyed_names = names.withColumn("_piece", F.substring(F.col(name_col), 1, 2))
    return (keyed_articles.join(keyed_names, "_piece")
            .filter(text.contains(F.col(name_col)))
            .drop("_piece"))
