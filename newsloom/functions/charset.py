"""Repairing text whose EUC-KR bytes were read as Latin-1.

Spark's own ``decode`` accepts only a few charsets and replaces bad bytes
silently, so the decode itself is a small vectorized pandas UDF.  Which values
need it is decided JVM-side, and only those values are sent to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def needs_repair(col: Column) -> Column:
    """All characters below U+0100 and at least one at U+0080 or above."""
    return col.rlike(r"^[\x{00}-\x{ff}]*$") & col.rlike(r"[\x{80}-\x{ff}]")


def _decode_one(text):
    if text is None:
        return None
    try:
        return text.encode("latin-1").decode("euc-kr")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return None


@F.pandas_udf(T.StringType())
def latin1_to_euc_kr(texts: pd.Series) -> pd.Series:
    """Each character taken as one byte and decoded as EUC-KR; null when that fails."""
    return texts.map(_decode_one)


def repair_charset(col: Column) -> Column:
    """Struct (text, ok, changed): the repaired text, whether repair succeeded,
    and whether the value changed.  Values that need no repair pass through."""
    need = needs_repair(col)
    fixed = latin1_to_euc_kr(F.when(need, col))
    return F.struct(
        F.when(need, fixed).otherwise(col).alias("text"),
        (~need | fixed.isNotNull()).alias("ok"),
        (need & fixed.isNotNull()).alias("changed"))


def with_repaired(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the given texts repaired; a row with one that can't be is left out."""
    fixed = rows.withColumns({f"_{c}": repair_charset(F.col(c)) for c in columns})
    for c in columns:
        fixed = fixed.filter(F.coalesce(f"_{c}.ok", F.lit(True))).withColumn(c, F.col(f"_{c}.text")).drop(f"_{c}")
    return fixed
