"""Dimension files: file order, legacy charset, partial appends."""

import os

from pyspark.sql import functions as F

from newsloom.session import scratch_path
from newsloom.sources.files import read_dimension, read_legacy_csv


def test_dimension_keeps_file_order(spark):
    folder = scratch_path(spark, "dim-test")
    os.makedirs(folder)
    path = os.path.join(folder, "companies.csv")
    # Made-up company list; codes lost their leading zeros on purpose.
    names = [f"회사{i:03d}" for i in range(300)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("code,name\n")
        for i, n in enumerate(reversed(names)):
            f.write(f"{i * 7},\"{n}\"\n")
    df = read_dimension(spark, path, "code string, name string")
    rows = df.orderBy("ord").collect()
    assert [r.name for r in rows] == list(reversed(names))
    assert [r.ord for r in rows] == list(range(1, 301))


def test_legacy_charset_round_trip(spark):
    folder = scratch_path(spark, "legacy-test")
    os.makedirs(folder)
    path = os.path.join(folder, "lexicon.csv")
    # Made-up seed words, including extended Hangul that plain EUC-KR lacks.
    words = [("상승", "1"), ("하락", "-1"), ("똠방각하", "1"), ("쀍", "-1")]
    with open(path, "w", encoding="cp949") as f:
        f.write("word,label,note\n")
        for w, l in words:
            f.write(f"{w},{l},x\n")
    df = read_legacy_csv(spark, path, columns=[0, "label"])
    got = [(r.word, r.label, r.ord) for r in df.orderBy("ord").collect()]
    assert got == [(w, l, i + 1) for i, (w, l) in enumerate(words)]
