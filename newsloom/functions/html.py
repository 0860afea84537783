"""Column expressions that read fields out of stored HTML pages.

Stored pages are small, regular documents, so fields are taken with Java
regular expressions evaluated inside whole-stage code generation rather than
a Python HTML parser.  The patterns tolerate attribute order, extra
attributes, either quote style and upper-case tag names; an element's text is
the markup between its opening and closing tag with inner tags removed, and
entities are left undecoded.
"""

from __future__ import annotations

from collections.abc import Callable

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def open_tag(tag: str, attr: str, value: str) -> str:
    """Pattern of an opening ``<tag ...>`` whose ``attr`` holds the token ``value``.

    For ``class`` the value is one of the space-separated class names.
    """
    v = re.escape(value)
    return (rf"<{tag}\s(?:[^>]*?\s)?{attr}\s*=\s*[\"']?(?:[^\"'>\s]+\s+)*{v}"
            rf"(?=[\"'\s/>])[^>]*>")


def has_element(html: str | Column, tag: str, attr: str, value: str) -> Column:
    """True when the page holds such an element."""
    return _c(html).rlike("(?i)" + open_tag(tag, attr, value))


def strip_tags(text: Column) -> Column:
    """Remove every ``<...>`` tag, keeping the text and line breaks between them."""
    return F.regexp_replace(text, r"<[^>]*>", "")


def element_text(html: str | Column, tag: str, attr: str, value: str) -> Column:
    """Text of the first matching element, or null when there is none."""
    pattern = rf"(?is){open_tag(tag, attr, value)}(.*?)</{tag}\s*>"
    h = _c(html)
    return F.when(h.rlike(pattern), strip_tags(F.regexp_extract(h, pattern, 1)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def container_text(html: str | Column, tag: str, attr: str, value: str) -> Column:
    """Text of the first matching element up to its own closing tag, past nested
    elements of the same kind and without inner scripts; an element that is left
    open ends at the first script (or the page's end).  Null when there is none."""
    h = _c(html)
    opening = "(?is)" + open_tag(tag, attr, value)
    start, end = F.lit(f"<{tag}"), F.lit(f"</{tag}")

    def inner(rest: Column) -> Column:
        # Each piece begins with an opening or closing tag, but for the first.
        pieces = F.split(F.regexp_replace(rest, r"(?is)<script\b.*?</script\s*>", ""),
                         rf"(?i)(?=<{tag}\b|</{tag}\s*>)")
        return _with(pieces, lambda p: closed(rest, p))

    def closed(rest: Column, pieces: Column) -> Column:
        def step(state: Column, piece: Column) -> Column:
            low = F.lower(F.substring(piece, 1, len(tag) + 2))
            depth = state["depth"] + F.when(low.startswith(end), -1).when(low.startswith(start), 1).otherwise(0)
            inside = (state["depth"] > 0) & (depth > 0)
            return F.struct(F.when(state["depth"] > 0, depth).otherwise(0).alias("depth"),
                            (state["kept"] + inside.cast("int")).alias("kept"))

        state = F.aggregate(pieces, F.struct(F.lit(1).alias("depth"), F.lit(0).alias("kept")), step)
        return _with(state, lambda found: F.when(
            found["depth"] == 0, F.array_join(F.slice(pieces, 1, found["kept"]), "")).otherwise(
            F.regexp_extract(rest, r"(?is)\A(.*?)(?:<script\b|\z)", 1)))

    rest = F.regexp_extract(h, opening + "(.*)", 1)
    return F.when(h.rlike(opening), strip_tags(_with(rest, inner)))


# An attribute value in any of the three HTML spellings: "x", 'x' or x.
_ATTR_VALUE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""


def attr_value(tag_text: Column, attr: str) -> Column:
    """Value of ``attr`` inside an opening-tag string, or null when absent."""
    pattern = rf"(?is)\s{attr}{_ATTR_VALUE}"
    return F.when(tag_text.rlike(pattern),
                  F.concat(*[F.regexp_extract(tag_text, pattern, i) for i in (1, 2, 3)]))


def element_attr(html: str | Column, tag: str, attr: str, value: str, wanted: str) -> Column:
    """Attribute ``wanted`` of the first matching element, or null."""
    tag_text = F.regexp_extract(_c(html), "(?is)(" + open_tag(tag, attr, value) + ")", 1)
    return F.when(tag_text != "", attr_value(tag_text, wanted))


def all_element_attrs(html: str | Column, tag: str, attr: str, value: str,
                      wanted: str) -> Column:
    """Attribute ``wanted`` of every matching element, in page order (array)."""
    tags = F.regexp_extract_all(_c(html), F.lit("(?is)(" + open_tag(tag, attr, value) + ")"),
                                1)
    return F.filter(F.transform(tags, lambda t: attr_value(t, wanted)),
                    lambda v: v.isNotNull())


def link_texts(fragment: Column) -> Column:
    """Texts of every ``<a>`` element in an HTML fragment (array, page order)."""
    texts = F.regexp_extract_all(fragment, F.lit(r"(?is)<a\b[^>]*>(.*?)</a\s*>"), 1)
    return F.transform(texts, lambda t: strip_tags(t))
