"""Nearest vectors by inner product with multiprobe p-stable hashing.

A vector's hash is the slots of a few Gaussian projections.  Where a neighbour at
a given distance would fall is known slot by slot, so a query visits buckets in
the order of their estimated success, until that adds up to the wanted recall.
A first, short visit tells how far a query's nearest vectors are; queries among
close neighbours then need few buckets, queries without any need many.
Candidates of all tables are ranked by their exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.common import stage

WIDTH = 1.5          # of a slot, in standard deviations of a projection
TABLES = 2
BUCKET_ROWS = 2_000  # vectors that a bucket should hold
BLOCK_ROWS = 20_000  # vectors or queries that meet in one group at most, about
_below = np.vectorize(lambda x: 0.5 * math.erfc(-x / math.sqrt(2)), otypes=[float])


def usable(vectors: DataFrame, id_col: str, vector: str) -> DataFrame:
    """(id, x): the vectors that aren't null or zero and hold only finite numbers."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("x"))
    return rows.filter("id is not null and x is not null").filter(
        F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("x", lambda v: v != 0))


class Hashes:
    """The projections of all tables for vectors of norm up to ``largest``.

    Inner products become distances by scaling to norm 1 and adding a coordinate
    that fills shorter vectors up; queries have none to fill.
    """

    def __init__(self, rows: int, length: int, largest: float, seed: int = 7):
        self.functions = max(1, round(math.log(max(rows / BUCKET_ROWS, 1))))
        random = np.random.default_rng(seed)
        self.planes = random.normal(size=(length + 1, TABLES * self.functions))
        self.shifts = random.uniform(0, WIDTH, TABLES * self.functions)
        self.largest = largest
        #: How many leading slots tell groups of buckets apart.
        self.leading = max(0, self.functions - 2)

    def places(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Position along each projection, in slots: (rows, tables, functions)."""
        norm = np.linalg.norm(x, axis=1, keepdims=True)
        unit = x / (norm if query else self.largest)
        fill = 0 * norm if query else np.sqrt(np.maximum(0, 1 - (norm / self.largest) ** 2))
        along = (np.hstack([unit, fill]) @ self.planes + self.shifts) / WIDTH
        return along.reshape(len(x), TABLES, self.functions)

    @staticmethod
    def code(slots: np.ndarray) -> np.ndarray:
        """Slot numbers (last axis) as one number."""
        code = np.zeros(slots.shape[:-1], np.int64)
        for i in range(slots.shape[-1]):
            code = code * 64 + np.clip(slots[..., i], -31, 32) + 31
        return code

    def probes(self, place: np.ndarray, distance: float, recall: float) -> np.ndarray:
        """The buckets of one table (rows of slots) that a neighbour at ``distance``
        falls in with probability ``recall``, most likely first."""
        spread = max(distance, 1e-6) / WIDTH
        chance, slots = np.ones(1), np.zeros((1, 0), np.int64)
        for at in place:
            near = np.arange(math.floor(at - 4 * spread), math.floor(at + 4 * spread) + 1)
            own = _below((near + 1 - at) / spread) - _below((near - at) / spread)
            chance = np.outer(chance, own).ravel()
            slots = np.hstack([np.repeat(slots, len(near), 0), np.tile(near, len(slots))[:, None]])
            order = np.argsort(-chance)
            # A part of the allowance is spent on each function.
            enough = 1 - (1 - recall) * slots.shape[1] / len(place)
            last = np.searchsorted(np.cumsum(chance[order]), enough) + 1
            chance, slots = chance[order[:last]], slots[order[:last]]
        return slots


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` largest finite scores, ties included."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None] - 1e-9
        return np.nonzero((scores >= least) & (scores > -np.inf))
    return np.nonzero(scores > -np.inf)


def _meet(k: int):
    """Rank the vectors of a group for the queries that visit their buckets."""
    def rank(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        parts = [out]
        if len(queries) and len(vectors):
            x, ids = _matrix(vectors["x"].combine_chunks()), vectors["id"].to_numpy()
            buckets, bucket = np.unique(vectors["bucket"].to_numpy(), return_inverse=True)
            for first in range(0, len(queries), 256):
                part = queries.slice(first, 256)
                q, own = _matrix(part["x"].combine_chunks()), part["id"].to_numpy()
                visited = np.array([np.isin(buckets, b.values.to_numpy()) for b in part["buckets"]])
                scores = np.where(visited[:, bucket] & (own[:, None] != ids), q @ x.T, -np.inf)
                row, col = _best(scores, k)
                exact = (q[row] * x[col]).sum(axis=1)
                order = np.lexsort((ids[col], -exact, row))
                row, col, exact = row[order], col[order], exact[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                keep = place < k
                parts.append([own[row[keep]], ids[col[keep]], exact[keep]])
        columns = [np.concatenate(c) for c in zip(*parts)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return rank


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.9,
            id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product, itself excluded.

    Both tables have an id and an array of numbers; null and zero vectors and
    those with null or non-finite parts take no part, and shorter vectors count as
    filled up with zeros.  ``recall`` is what each
    hash table aims at alone, so together they find more.  Returns query_id,
    rank (from 1; equal scores by id), vec_id and score, in double precision.
    """
    rows = stage(usable(vectors, id_col, vector), "vectors")
    asked = stage(usable(queries, id_col, vector), "queries")
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    n, length, largest = rows.agg(F.count("*"), F.max(F.size("x")), F.max(norm)).first()
    hashes = Hashes(n, length or 1, largest or 1.0)
    kind = rows.schema["x"].dataType.simpleString()
    filled = F.concat("x", F.array_repeat(F.lit(0), F.lit(length or 1) - F.size("x"))).cast(kind)
    rows, asked = (t.withColumn("x", F.when(F.size("x") < (length or 1), filled).otherwise(F.col("x")))
                   for t in (rows, asked.filter(F.size("x") <= (length or 1))))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.floor(hashes.places(_matrix(batch.column("x")), query=False)).astype(np.int64)
            for table in range(TABLES):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(batch), table, np.int32)),
                     pa.array(hashes.code(slots[:, table, :hashes.leading])),
                     pa.array(hashes.code(slots[:, table]))],
                    ["id", "x", "table", "cell", "bucket"])

    indexed = stage(rows.mapInArrow(
        index, f"id long, x {kind}, table int, cell long, bucket long"), "index")
    # A cell's vectors and its visiting queries are split where they are many; all
    # parts of one meet all parts of the other.  Cells without visits go nowhere.
    parts = indexed.groupBy("table", "cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))

    def visit(asked: DataFrame, aim: float) -> DataFrame:
        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = hashes.places(_matrix(batch.column("x")), query=True)
                found = []
                for i, distance in enumerate(batch.column("distance").to_numpy()):
                    for table in range(TABLES):
                        slots = hashes.probes(places[i, table], distance, aim)
                        cells, codes = hashes.code(slots[:, :hashes.leading]), hashes.code(slots)
                        found += [(i, table, c, codes[cells == c]) for c in np.unique(cells)]
                at, table, cell, codes = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).take(pa.array(at)) for c in ("id", "x")],
                     pa.array(table, pa.int32()), pa.array(cell, pa.int64()),
                     pa.array(codes, pa.list_(pa.int64()))], ["id", "x", "table", "cell", "buckets"])

        visits = asked.select("id", "x", "distance").mapInArrow(
            probe, f"id long, x {kind}, table int, cell long, buckets array<long>")
        visits = stage(visits, "visits")
        cells = stage(parts.join(visits.groupBy("table", "cell").agg(
            F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("halves")), ["table", "cell"]), "cells")
        blocks = (indexed.join(cells, ["table", "cell"])
                  .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
                  .withColumn("half", F.explode(F.sequence(F.lit(0), F.col("halves") - 1)))
                  .drop("parts", "halves"))
        visits = (visits.join(cells, ["table", "cell"])
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .withColumn("half", F.pmod(F.xxhash64("id"), F.col("halves")).cast("int"))
                  .drop("parts", "halves"))
        keys = ["table", "cell", "part", "half"]
        found = (visits.groupBy(*keys).cogroup(blocks.groupBy(*keys))
                 .applyInArrow(_meet(k), "query_id long, vec_id long, score double"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.distinct().withColumn("rank", F.row_number().over(order))
                .filter(F.col("rank") <= k))

    first = visit(asked.withColumn("distance", F.lit(0.5)), 0.5)
    far = (first.filter(F.col("rank") == k)
           .select(F.col("query_id").alias("id"), F.col("score").alias("least")))
    # |q - x|^2 = 2 - 2 qx for unit q and filled-up x.
    # A query that found fewer than k has no such distance (greatest() would skip the null).
    distance = F.when(F.col("least").isNotNull(), F.sqrt(F.greatest(
        F.lit(0.0), 2 - 2 * F.col("least") / (norm * hashes.largest))))
    second = visit(asked.join(far, "id", "left").withColumn(
        "distance", F.coalesce(distance, F.lit(2.0))), recall)
    return second.select("query_id", "rank", "vec_id", "score")
