"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.session import stage
from newsloom.sources.tables import read_table

SLICE_BYTES = 12 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def fold(id_col: str, folds: int) -> Column:
    """A row's fold: crc32 of the id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def small(stored: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Mark a stored table of a few numbers a row for broadcasting, if it has at most
    ``most`` rows (some 100 MB); a larger one is joined by shuffling."""
    return F.broadcast(stored) if stored.count() <= most else stored


def sample_rate(total: int, wanted: int) -> Column:
    """Condition on a hash threshold that keeps about ``wanted`` of ``total`` rows."""
    return F.lit(min(1.0, wanted / max(total, 1)) * 2.0**32)


def hashed_below(id_col: str, threshold: Column) -> Column:
    """True for rows whose id hashes below ``threshold`` (0 to 2^32)."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(2**32)) < threshold


def gapless_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str,
                 block_rows: int = 50_000) -> DataFrame:
    """Number the rows of each key from 0 without gaps.

    A key may hold a large share of all rows, so it is never sorted in one
    task: rows fall into hashed blocks of about ``block_rows`` rows, each block
    is numbered by itself, and starts where the blocks before it end.  ``df``
    must give the same rows whenever it is read.
    """
    keys = list(keys)
    blocks = max(1, df.count() // block_rows)
    rows = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys, "_block").agg(F.count("*").alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    own = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(*order))
    return (rows.withColumn("_own", own).join(starts, [*keys, "_block"])
            .withColumn(out, F.col("_start") + F.col("_own") - 1).drop("_block", "_own", "_start"))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into equal runs of rows with about ``most`` bytes of text at most.

    Bounds the memory of vectorised work; a longer single text is a slice of
    its own.  Yields the rows and their texts, null texts as empty ones.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    ends = pc.cumulative_sum(pc.binary_length(texts).cast(pa.int64())).to_numpy(zero_copy_only=False)
    if len(texts):
        most = -(-ends[-1] // max(1, -(-ends[-1] // most)))
    first, base = 0, 0
    while first < len(texts):
        last = max(first + 1, int(ends.searchsorted(base + most, side="right")))
        yield batch.slice(first, last - first), texts.slice(first, last - first)
        first, base = last, int(ends[last - 1])
