"""The list files that every job depends on, as CSV in the charsets they arrive in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.plans.companies import normalize_companies
from newsloom.session import scratch_path
from newsloom.sources.files import (KOREAN_LEGACY_CHARSET, fits_legacy_charset, read_dimension,
                                    read_legacy_csv)
from newsloom.sources.snapshots import CSV_OPTIONS, mark_apart, mark_restored
from newsloom.sources.tables import COMPANIES, ESG_TERMS, FUND_PRODUCTS, SEED_LEXICON, read_table

# Each list's column of texts, and whether its file is in the legacy charset.
LISTS = {COMPANIES: ("name", False), SEED_LEXICON: ("word", True),
         FUND_PRODUCTS: ("product_name", False), ESG_TERMS: ("word", True)}
# A carriage return inside a text is no line end.
OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k != "encoding"} | {"lineSep": "\n"}


def write_list(rows: DataFrame, path: str, order: str, text: str, legacy: bool) -> None:
    """Write a list as one CSV file, in order, without its ``ord``.

    Rows whose text has a character that the legacy charset lacks are left out of a
    file in that charset.
    """
    if legacy:
        rows = rows.filter(fits_legacy_charset(text))
        rows.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    (mark_apart(rows.orderBy(order).drop("ord"), "").coalesce(1).write.options(**OPTIONS)
     .option("encoding", KOREAN_LEGACY_CHARSET if legacy else "UTF-8").csv(path))


def read_list(spark: SparkSession, path: str, legacy: bool) -> DataFrame:
    """Read a list back with its file order as ``ord``; texts and nulls are as written."""
    read = read_legacy_csv if legacy else read_dimension
    return mark_restored(read(spark, path, options=OPTIONS | {"emptyValue": ""}))


def load_lists(spark: SparkSession, files: str, tables: str) -> DataFrame:
    """Load the four list files of a folder into tables, replacing earlier ones, and
    return their records in one shape, with each record's position in its file."""
    found = None
    for name, (text, legacy) in LISTS.items():
        rows = read_list(spark, os.path.join(files, name), legacy)
        if name == COMPANIES:
            rows = normalize_companies(rows)
        rows.write.mode("overwrite").parquet(os.path.join(tables, name))
        rows = spark.read.parquet(os.path.join(tables, name))
        code = {COMPANIES: "code", FUND_PRODUCTS: "product_code"}.get(name)

        def given(column: str | None, kind: str = "string", rows=rows):
            return F.col(column).cast(kind) if column in rows.columns else F.lit(None).cast(kind)

        part = rows.select(
            F.lit(name).alias("list"), F.col("ord").alias("position"), F.col(text).alias("text"),
            given(code).alias("code"), given("label", "double").alias("label"),
            given("fund_code").alias("fund_code"), given("description").alias("description"))
        found = part if found is None else found.unionByName(part)
    return found


def load_reference_files(spark: SparkSession, root: str) -> DataFrame:
    """The stored lists written as files and loaded again."""
    work = scratch_path(spark, "reference-files")
    for name, (text, legacy) in LISTS.items():
        rows = read_table(spark, root, name)
        write_list(rows, os.path.join(work, "files", name), "ord" if "ord" in rows.columns else text,
                   text, legacy)
    return load_lists(spark, os.path.join(work, "files"), os.path.join(work, "tables"))
