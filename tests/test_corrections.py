"""Corrected reports, reference files and groups of near-copies."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from newsloom.plans import companies, corrections, reference_files
from newsloom.session import scratch_path
from newsloom.sources.tables import read_table


def _rows(df):
    return {(r.day, r.name): (round(r.sentiment, 5), r.label) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_corrections_lead_to_the_current_reports(spark, request, which):
    root = request.getfixturevalue(which)
    articles, names = read_table(spark, root, "news_articles"), read_table(spark, root, "companies")
    span = ("2024-01-04", "2024-04-01")
    target = os.path.join(scratch_path(spark, "reports-test"), "t")
    first = corrections.first_reports(articles, names, *span)
    first.write.partitionBy("day").parquet(target)
    # Published on a date: what a run over the rows stored by then gives.
    day = dt.date(2024, 2, 10)
    known = articles.filter(F.col("stored_at") < F.lit(day + dt.timedelta(days=1)))
    assert _rows(first.filter(F.col("day") == F.lit(day - dt.timedelta(days=1)))) == _rows(
        companies.entity_sentiment(known, names, day))
    before = _rows(corrections.read_reports(spark, target))
    changes = {(r.day, r.name): r for r in corrections.refresh_reports(spark, target, articles, names, *span).collect()}
    now = _rows(companies.entity_sentiment_runs(articles, names, *span))
    assert _rows(corrections.read_reports(spark, target)) == now
    assert {k for k in before.keys() | now.keys() if before.get(k) != now.get(k)} <= changes.keys()
    assert all((r.change == "added") == (k not in before) and (r.change == "removed") == (k not in now)
               for k, r in changes.items())
    assert corrections.refresh_reports(spark, target, articles, names, *span).count() == 0


def test_lists_come_back_as_written(spark):
    """Made-up lists with everything that a CSV file can garble."""
    texts = ['a "b", c', " outer ", "line\nbreak", "car\rriage", "both\r\n", "", "\\N", "쀍", "é", "日本", None, "a"]
    root = scratch_path(spark, "lists-test")
    plain = [(i, t) for i, t in enumerate(texts)]
    tables = {
        "companies": ([(i, "0012", t) for i, t in plain], "ord int, code string, name string"),
        "seed_lexicon": ([(i, t, -1.0) for i, t in plain], "ord int, word string, label double"),
        "fund_products": ([(i, "007", t, "F1", t) for i, t in plain],
                          "ord int, product_code string, product_name string, fund_code string, description string"),
        "esg_terms": ([(t,) for t in texts if t is not None], "word string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    got = {}
    for r in reference_files.load_reference_files(spark, root).orderBy("position").collect():
        got.setdefault(r["list"], []).append(r)
    korean = [t for t in texts if t != "é"]
    assert [r.text for r in got["companies"]] == texts
    assert {r.code for r in got["companies"]} == {"000012"}
    assert [(r.text, r.label) for r in got["seed_lexicon"]] == [(t, -1.0) for t in korean]
    assert [(r.text, r.description, r.code) for r in got["fund_products"]] == [(t, t, "007") for t in texts]
    assert [r.text for r in got["esg_terms"]] == sorted((t for t in korean if t is not None), key=str.encode)
    assert all([r.position for r in rows] == list(range(1, len(rows) + 1)) for rows in got.values())
