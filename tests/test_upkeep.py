"""Score merges, drift, charset repair and CSV snapshots."""

import pytest
from pyspark.sql import functions as F

from newsloom.plans import upkeep as u
from newsloom.session import scratch_path
from newsloom.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (u.apply_score_updates, u.APPLY_SCORE_UPDATES_SQL),
    (u.score_drift_report, u.SCORE_DRIFT_REPORT_SQL),
    (u.snapshot_articles_csv, u.SNAPSHOT_ARTICLES_CSV_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def _python_repair(text):
    need = all(ord(ch) < 0x100 for ch in text) and any(ord(ch) >= 0x80 for ch in text)
    if not need:
        return text, True, False
    try:
        return text.encode("latin-1").decode("euc-kr"), True, True
    except UnicodeError:
        return None, False, False


def test_repair_matches_python(spark, sf001):
    rows = read_table(spark, sf001, "news_articles").select(
        "section", "article_id", "stored_at", "title", "title_terms").distinct().collect()
    expected = set()
    for r in rows:
        t, ok1, c1 = _python_repair(r.title)
        tt, ok2, c2 = _python_repair(r.title_terms)
        if ok1 and ok2:
            expected.add((r.section, r.article_id, r.stored_at, t, tt, c1 or c2))
    rejects = scratch_path(spark, "rejects-test")
    got = {tuple(r) for r in u.repair_mojibake(spark, sf001, rejects).collect()}
    assert got == expected
    assert any(r[-1] for r in got), "the table holds repairable titles"
    dropped = spark.read.parquet(rejects).count()
    assert dropped == len(rows) - len(expected) > 0


def test_repair_edge_values(spark):
    # Made-up values: mojibake of a real word, plain ASCII, correct Korean,
    # a truncated byte sequence and a null.
    word = "한국"
    moj = word.encode("euc-kr").decode("latin-1")
    df = spark.createDataFrame([(moj,), ("ascii",), (word,), (moj[:-1],), (None,)], "t string")
    from newsloom.functions.charset import repair_charset
    out = [tuple(r[0]) if r[0] else None for r in df.select(repair_charset(F.col("t"))).collect()]
    assert out[0] == (word, True, True)
    assert out[1] == ("ascii", True, False)
    assert out[2] == (word, True, False)
    assert out[3][1] is False


def test_text_rules_on_edge_cases(spark):
    """Made-up counts and headlines at the limits of each rule."""
    from pyspark.sql import functions as F
    from newsloom.functions.text import parse_count, strip_title_tags
    row = spark.range(1).select(
        parse_count(F.lit("2,147,483,647")), parse_count(F.lit("2,147,483,648")),
        strip_title_tags(F.lit("a [x] b] c\nd ] e")), strip_title_tags(F.lit("a ] b [ c - d")),
        strip_title_tags(F.lit("[단독] 제목 - 신문"))).first()
    assert tuple(row) == (2147483647, None, "a  c\nd ] e", "a ] b [ c", " 제목")
