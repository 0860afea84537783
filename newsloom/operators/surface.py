"""Recovering a keyword's surface form from the newest headline that contains it.

Keywords are lower-cased tokens; readers want the word as written.  For each
keyword, take the newest article of its group whose tokenized title contains
it; in that article's raw title take the first whitespace-separated word
containing the keyword, turn punctuation into spaces, and take the first
piece that still contains it.  When a step finds nothing the keyword stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import split_words
from newsloom.session import materialize

# Punctuation that separates a keyword from what surrounds it in a headline.
SURFACE_PUNCTUATION = "=+,#$%&'()*-./\"“”‘’▶▲●◆■◀?:^@※~!』\\|[]<>`…》☞△·‥ㆍ"


def _char_class(chars: str) -> str:
    return "[" + "".join("\\" + c if c.isascii() else c for c in chars) + "]"


SURFACE_SPLIT = _char_class(SURFACE_PUNCTUATION)


def surface_of(title: Column, term: Column) -> Column:
    """The surface form of ``term`` in ``title``, or null when none is found."""
    word = F.try_element_at(F.filter(split_words(title), lambda w: w.contains(term)), F.lit(1))
    pieces = split_words(F.regexp_replace(word, SURFACE_SPLIT, " "))
    return F.try_element_at(F.filter(pieces, lambda p: p.contains(term)), F.lit(1))


def recover_surface(keywords: DataFrame, articles: DataFrame, by: Sequence[str],
                    term_col: str = "term", terms_col: str = "title_terms",
                    title_col: str = "title", out: str = "surface") -> DataFrame:
    """Add ``out`` to each keyword row of ``keywords`` (one row per (by, term)).

    ``articles`` holds (by..., section, article_id, published_at, title_terms,
    title).  The keyword list is at most a few dozen rows per group and is
    broadcast; articles stream past it, so no group is gathered in one task.
    The newest match per keyword is an aggregate (ties by (section,
    article_id) descending).
    """
    by = list(by)
    keywords = materialize(keywords)
    kw = keywords.select(*by, F.col(term_col).alias("_term")).distinct()
    # The keyword list is computed, so the join is left to adaptive execution:
    # it broadcasts the list only after measuring its materialized size.
    cand = articles.join(kw, by).filter(F.col(terms_col).contains(F.col("_term")))
    newest = cand.groupBy(*by, "_term").agg(F.max_by(
        F.col(title_col), F.struct("published_at", "section", "article_id")).alias("_title"))
    found = newest.select(*by, F.col("_term").alias(term_col),
                          surface_of(F.col("_title"), F.col("_term")).alias("_surface"))
    return (keywords.join(found, by + [term_col], "left")
            .withColumn(out, F.coalesce(F.col("_surface"), F.col(term_col))).drop("_surface"))
