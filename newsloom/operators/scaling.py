"""Min-max scaling, classification and rounding helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Class thresholds of an article or company mean score: at least POSITIVE is
# class 1, at most NEGATIVE is class -1, anything between is 0.
POSITIVE = 0.15
NEGATIVE = -0.05

# Floating sums differ in the last bits with summation order; comparisons and
# ranks use values rounded to this many places.
COMPARE_PLACES = 9


def classify(score: Column, pos: float = POSITIVE, neg: float = NEGATIVE) -> Column:
    """1 / -1 / 0 by the thresholds; null scores are class 0."""
    s = F.round(score, COMPARE_PLACES)
    return (F.when(s >= F.lit(pos), F.lit(1))
            .when(s <= F.lit(neg), F.lit(-1))
            .otherwise(F.lit(0))).cast("int")


def round2(x: Column) -> Column:
    """Round half to even on two places, the way NumPy rounds: rint(x*100)/100."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def nudge(x: Column) -> Column:
    """Subtract 0.05 above 0.95, otherwise add 0.05 (keeps keyword scores off 0 and 1)."""
    return F.when(x > F.lit(0.95), x - F.lit(0.05)).otherwise(x + F.lit(0.05))


def minmax_scale(df: DataFrame, col: str, by: Sequence[str], out: str,
                 offset: float = 0.0, factor: float = 1.0) -> DataFrame:
    """``((x - min) / (max - min) + offset) * factor`` within each group of ``by``.

    A constant group scales to ``offset * factor``.  The bounds are an
    aggregate per group joined back, so no task sorts a whole group.
    """
    by = list(by)
    if by:
        bounds = df.groupBy(*by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
        joined = df.join(bounds, by)
    else:
        bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
        joined = df.crossJoin(F.broadcast(bounds))
    x, lo, hi = F.col(col), F.col("_lo"), F.col("_hi")
    scaled = F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))
    return joined.withColumn(out, (scaled + F.lit(offset)) * F.lit(factor)).drop("_lo", "_hi")
