"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("news_articles", "news_pages", "score_updates", "companies", "word_vectors",
          "seed_lexicon", "fund_products", "esg_terms", "stop_words", "word_tags", "news_reprints", "stock_quotes")


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(df, root: str, sql: str, places: int = 6, ordered_cols: bool = True):
    """Same columns (names, order) and the same multiset of rows."""
    cols, expected = duck_rows(root, sql)
    got = df.collect()
    assert list(df.columns) == cols if ordered_cols else sorted(df.columns) == sorted(cols), \
        (df.columns, cols)
    a = sorted((_norm(tuple(r), places) for r in got), key=_key)
    b = sorted((_norm(tuple(r), places) for r in expected), key=_key)
    if Counter(a) == Counter(b):
        return
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)


__all__ = ["assert_same", "duck_rows", "dt"]
