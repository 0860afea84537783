"""Column expressions for text: splitting, literal rewrites, titles, codes, counts, times.

All of these are JVM-side expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_words(col: str | Column) -> Column:
    """Whitespace-separated tokens, in order, repeats kept, no empty tokens."""
    return F.filter(F.split(_c(col), r"\s+"), lambda t: t != F.lit(""))


def word_ngrams(tokens: str | Column, n: int) -> Column:
    """Adjacent token n-grams joined by one space (a list of k tokens gives k - n + 1).

    The n-grams are built by zipping the list with itself shifted by 1..n-1,
    so each token is visited n times in all rather than once per n-gram
    slice.  Pass a column: the tokens are referred to n times.
    """
    t = _c(tokens)
    if n == 1:
        return t
    count = F.size(t) - F.lit(n - 1)
    length = F.greatest(count, F.lit(1))
    grams = F.slice(t, 1, length)
    for shift in range(1, n):
        grams = F.zip_with(grams, F.slice(t, shift + 1, length),
                           lambda a, b: F.concat_ws(" ", a, b))
    return F.when(count > 0, grams).otherwise(F.array().cast("array<string>"))


def rewrite_substrings(col: str | Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """Ordered literal replacements; each pair applies to the previous result."""
    out = _c(col)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def rewrite_values(col: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; others stay."""
    if not mapping:
        return _c(col)
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, _c(col)), _c(col))


def contains_any(col: str | Column, terms: Sequence[str]) -> Column:
    """True when the text contains any of the literal ``terms`` (case-sensitive)."""
    c = _c(col)
    out = F.lit(False)
    for t in terms:
        out = out | c.contains(F.lit(t))
    return out


def strip_title_tags(col: str | Column) -> Column:
    """Delete from the first '[' to the last ']' of its line, then from the
    first whitespace-hyphen-whitespace to the end.  Nothing else."""
    no_brackets = F.regexp_replace(_c(col), r"(?s)^([^\[]*)\[[^\n]*\]", "$1")
    return F.regexp_replace(no_brackets, r"(?s)\s-\s.*$", "")


def pad_code(col: str | Column, width: int = 6) -> Column:
    """Left-pad with zeros to ``width``; longer values stay whole."""
    c = _c(col)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def parse_count(col: str | Column) -> Column:
    """'1,234' -> 1234; empty or unparsable text, or a number too large for an int -> null."""
    c = F.replace(_c(col), F.lit(","), F.lit(""))
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c)).try_cast("int")


# Publication stamps on article pages: 'yyyy.MM.dd. 오전|오후 h:mm', 12-hour clock.
STAMP_PATTERN = r"^\s*(\d{4})\.(\d{1,2})\.(\d{1,2})\.\s*(오전|오후)\s*(\d{1,2}):(\d{2})\s*$"


def parse_local_time(col: str | Column) -> Column:
    """'2024.03.05. 오후 3:07' -> 2024-03-05 15:07 (오전 = AM, 오후 = PM; 오전 12:07 is 00:07).

    Text that does not match, or names an impossible time, gives null.
    """
    text = _c(col)
    y, mo, d = (F.regexp_extract(text, STAMP_PATTERN, i).try_cast("int") for i in (1, 2, 3))
    half = F.regexp_extract(text, STAMP_PATTERN, 4)
    h = F.regexp_extract(text, STAMP_PATTERN, 5).try_cast("int")
    mi = F.regexp_extract(text, STAMP_PATTERN, 6).try_cast("int")
    valid = text.rlike(STAMP_PATTERN) & (h >= 1) & (h <= 12) & (mi <= 59)
    hour24 = (F.when(half == "오후", F.when(h == 12, F.lit(12)).otherwise(h + 12))
              .otherwise(F.when(h == 12, F.lit(0)).otherwise(h)))
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, hour24, mi, F.lit(0)))


def display_title(publisher: str | Column, title: str | Column) -> Column:
    """'[publisher] title', with an empty name when the publisher is null."""
    return F.concat(F.lit("["), F.coalesce(_c(publisher), F.lit("")), F.lit("] "), _c(title))
