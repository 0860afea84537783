"""As-of lookups: the last value at or before a moment, or the first at or after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(moments: DataFrame, series: DataFrame, key: str, at: str, value: str, later: bool = False
          ) -> DataFrame:
    """Each distinct (key, at) of ``moments`` with the ``value`` that ``series`` had then.

    That is the last one at or before ``at`` or, if ``later``, the first at or after
    it; null if there is none.  ``series`` has one row per (key, at), without null
    values.  Both are read as one ordered stream per key and day, so a key with many
    values is spread over its days and no moment meets more than one of them; days
    without a value take it from the nearest day that has one.
    """
    kind = moments.schema[at].dataType.simpleString()
    events = (series.select(key, at, F.col(value).alias("_v"), F.lit(False).alias("_asked"))
              .unionByName(moments.select(key, F.col(at).cast(kind), F.lit(None).cast(
                  series.schema[value].dataType).alias("_v"), F.lit(True).alias("_asked")).distinct())
              .withColumn("_day", F.to_date(at)))

    def before(*by: str) -> list:
        first, *rest = [F.col(c) for c in by]
        return [first.desc() if later else first.asc(), *rest]

    seen = Window.partitionBy(key, "_day").orderBy(*before(at, "_asked")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn("_v", F.last("_v", ignorenulls=True).over(seen)).filter("_asked")
    nearest = (F.min_by if later else F.max_by)("_v", F.when(F.col("_v").isNotNull(), F.col(at)))
    days = events.groupBy(key, "_day").agg(nearest.alias("_end"))
    earlier = Window.partitionBy(key).orderBy(*before("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.last("_end", ignorenulls=True).over(earlier).alias("_end"))
    return within.join(days, [key, "_day"]).select(key, at, F.coalesce("_v", "_end").alias(value))
