"""Reading small dimension files: UTF-8 and legacy Korean (CP949) CSV.

Dimension tables (company lists, seed lexicons, product catalogues, allow
lists) often arrive as CSV files whose row order carries meaning (the first
listed company wins a tie, products keep catalogue order).  Spark has no
file order, so ``ord`` is derived while reading: rows of one file are read
in byte order, ``monotonically_increasing_id`` grows with it across the
file's splits, and a rank over that id gives 1, 2, 3, ...  The rank is a
single ordered window, which is right for a dimension file (thousands of
rows) and is the reason these readers are not meant for fact tables.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# Java's name for the Korean Windows code page; its "cp949" alias garbles
# extended Hangul.
KOREAN_LEGACY_CHARSET = "x-windows-949"


def with_file_order(df: DataFrame, ord_col: str = "ord") -> DataFrame:
    """Add ``ord`` = 1-based position of each row in file order."""
    rid = F.monotonically_increasing_id()
    staged = df.withColumn("_rid", rid)
    return (staged.withColumn(ord_col, F.row_number().over(Window.orderBy("_rid")).cast("int"))
            .drop("_rid"))


def read_dimension(spark: SparkSession, path: str, schema: str | None = None,
                   ord_col: str = "ord", options: dict[str, str] | None = None) -> DataFrame:
    """A UTF-8 CSV with a header, typed by ``schema``, with its file order kept.
    ``options`` are further options of Spark's CSV reader."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    reader = reader.options(**(options or {}))
    reader = reader.schema(schema) if schema else reader.option("inferSchema", False)
    return with_file_order(reader.csv(path), ord_col)


def read_legacy_csv(spark: SparkSession, path: str, columns: Sequence[str | int] | None = None,
                    charset: str = KOREAN_LEGACY_CHARSET, ord_col: str = "ord",
                    options: dict[str, str] | None = None) -> DataFrame:
    """A CSV written in a legacy charset (CP949 by default), with file order.

    ``columns`` keeps columns by header name or by 0-based position.  Spark
    refuses charsets outside the standard set unless
    ``spark.sql.legacy.javaCharsets`` is on, so the reader turns it on for
    the session.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .options(**(options or {})).option("encoding", charset).csv(path))
    if columns is not None:
        names = [df.columns[c] if isinstance(c, int) else c for c in columns]
        df = df.select(*names)
    return with_file_order(df, ord_col)


@F.pandas_udf(BooleanType())
def fits_legacy_charset(texts: pd.Series) -> pd.Series:
    """Whether CP949 has every character of a text."""
    def fits(text: str | None) -> bool:
        try:
            return text is None or text.encode("cp949") is not None
        except UnicodeEncodeError:
            return False

    return texts.map(fits).astype(bool)
