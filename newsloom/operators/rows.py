"""Row-level operators: exact de-duplication, one row per key, checked broadcasts.

The article table is appended to, so it holds exact repeats and several
versions of one key.  These operators reduce it without moving whole rows
through a shuffle: exact repeats are found by a 128-bit fingerprint of the
full row, and "one row per key" is an aggregate (``max_by``/``min_by``) that
Spark combines map-side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FP = ("_fp1", "_fp2")


def with_fingerprint(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Add two independent 64-bit hashes of the whole row (nulls marked).

    Equal rows get equal fingerprints; unequal rows collide with probability
    about 2^-128, so de-duplicating on the fingerprint is exact in practice
    while the shuffle only carries the columns a job needs.
    """
    cols = list(cols or df.columns)
    nulls = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0"))
                              for c in cols])
    args = [F.col(c) for c in cols] + [nulls]
    return df.withColumns({FP[0]: F.xxhash64(*args), FP[1]: F.xxhash64(F.lit("second"), *args)})


def distinct_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Exact repeats counted once, keeping only ``keep`` columns.

    The fingerprint covers every column of ``df``, so two rows that differ in a
    dropped column stay two rows.
    """
    keep = list(keep or df.columns)
    fp = with_fingerprint(df)
    return fp.select(*keep, *FP).dropDuplicates(list(FP)).drop(*FP)


def distinct_rows_with_id(df: DataFrame, keep: Sequence[str], id_col: str = "doc_id") -> DataFrame:
    """Like :func:`distinct_rows`, plus a stable id for each distinct row."""
    fp = with_fingerprint(df)
    out = fp.select(*keep, *FP).dropDuplicates(list(FP))
    return out.withColumn(id_col, F.concat_ws(":", F.col(FP[0]), F.col(FP[1]))).drop(*FP)


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 latest: bool = True, cols: Sequence[str] | None = None,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    ``order`` is compared as a struct, field by field; strings compare in byte
    order.  Written as an aggregate so partial aggregation runs before the
    shuffle.  ``extra`` adds more aggregates over the whole key group.
    """
    keys = list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols]) if cols else F.struct(F.lit(1).alias("_one"))
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    pick = F.max_by(payload, ordering) if latest else F.min_by(payload, ordering)
    aggs = [pick.alias("_row")] + [v.alias(k) for k, v in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in cols], *(extra or {}).keys())


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting early)."""
    return df.limit(max_rows + 1).count() <= max_rows
