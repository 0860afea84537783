"""Exact similarity join of word shingle sets in the metric space of Jaccard distances.

Most documents of a corpus are about 1 away from each other and from any pivot,
so pivots alone can't tell them apart.  Each set is therefore first cut into more
slices than two linked sets can have differences: linked sets have an equal slice.
Documents that share slices, directly or through others, form a region.

A region that is too large for a task is split by pivots: every document belongs
to the Voronoi cell of its nearest pivot, and also enters the cells of pivots that
are at most twice the allowed distance farther away.  By the triangle inequality
each linked pair then meets in a cell.  Cells are split again until they fit; where
documents lie too close together for that, blocks of them meet in pairs.  Within a
cell all sets are compared at once, as an exact matrix product, and only the links
that connect them leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.common import small, stage
from newsloom.llm.words import mix, shingles
from newsloom.operators.components import components

#: What one task compares at once: documents and shingles.
CELL_ROWS, CELL_SHINGLES = 3000, 2_000_000
PIVOTS = 8
#: A cell must be this much smaller than its region, else the split is given up.
SHRINK = 0.7
GROWTH = 1.5


def differences(size: int, percent: int) -> int:
    """The most elements by which two linked sets of up to ``size`` can differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def slice_keys(runs: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted shingle set; two different linked sets share at least one.

    Slices are made for a range of sizes, and near its upper end for the next one
    too, where a larger partner may lie.  A set so uneven that it fills no more
    slices than there can be differences gives its first shingles as well: of two
    such sets, linked ones share one of those.
    """
    keys, n = [], len(runs)
    level = max(0, math.ceil(math.log(max(n, 1), GROWTH)) - 1)
    for level in (level, level + 1, level + 2):
        low, top = math.floor(GROWTH**level), math.floor(GROWTH**(level + 1))
        if not percent * low <= 100 * n <= 100 * top or not differences(top, percent):
            continue
        most = differences(top, percent)
        slices = most + 3 + most // 50
        at = (runs >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
        first = np.flatnonzero(np.diff(at, prepend=np.uint64(slices)))
        seed = np.uint64(level + 1 << 40)
        keys.append(mix(np.add.reduceat(mix(runs), first) ^ mix(at[first] + seed)))
        if len(first) <= most:
            keys.append(mix(runs[:n - -(-percent * n // 100) + 1] ^ mix(seed[None])))
    return np.concatenate(keys) if keys else runs[:0]


def signed(docs: DataFrame, id_col: str, size: int, percent: int) -> DataFrame:
    """Per document: id, n_shingles, its set's 128-bit digest (k0, k1) and slice keys."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), size) for t in batch.column("text")]
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), np.int64)
            keys = [slice_keys(s, percent).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 *[pa.array(np.ascontiguousarray(c)) for c in digests.reshape(-1, 2).T],
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "k0", "k1", "keys"])

    return docs.select(F.col(id_col).cast("long").alias("id"), "text").mapInArrow(
        rows, "id long, n_shingles long, k0 long, k1 long, keys array<long>")


def as_cells(regions: DataFrame) -> DataFrame:
    """Components (id, label) as a stored table (id, cell), the labels themselves included."""
    return stage(regions.union(regions.select("label", "label").distinct()).toDF("id", "cell"), "cells")


def with_sets(regions: DataFrame, docs: DataFrame, id_col: str, size: int) -> DataFrame:
    """(cell, id, n, runs): the shingle sets of the documents in the stored table
    ``regions`` (id, cell)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), size) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("cell"), batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["cell", "id", "n", "runs"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), "text")
    return texts.join(small(regions), "id").select("cell", "id", "text").mapInArrow(
        rows, "cell long, id long, n long, runs binary")


def common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share (exact; the diagonal is not)."""
    values, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times > 1
    place = np.cumsum(shared) - 1
    used = shared[element]
    row, element = row[used], place[element[used]]
    order = np.argsort(element, kind="stable")
    row, element = row[order], element[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(element, [first, first + width])
        marks = np.zeros((len(sets), min(width, int(shared.sum()) - first)), np.float32)
        marks[row[a:b], element[a:b] - first] = 1
        total += marks @ marks.T
    return total


def connected(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one that links lead to."""
    n = np.array([len(s) for s in sets], np.float64)
    both = common(sets).astype(np.float64)
    linked = 100 * both >= percent * (n[:, None] + n - both)
    label, open_ = np.full(len(sets), -1), np.ones(len(sets), bool)
    for start in range(len(sets)):
        if open_[start]:
            reached = np.zeros(len(sets), bool)
            reached[start], edge = True, np.array([start])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
                reached[edge] = True
            label[reached], open_[reached] = start, False
    return label


def join_cells(cells: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the linked sets of each cell, at most one per row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            label = connected(sets, percent)
            other = np.flatnonzero(label != np.arange(len(label)))
            own = np.array(ids, np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(own[other]), pa.array(own[label[other]])], ["a", "b"])

        cell, ids, sets = None, [], []
        for batch in batches:
            for now, doc, runs in zip(*(batch.column(c).to_pylist() for c in ("cell", "id", "runs"))):
                if now != cell and len(ids) > 1:
                    yield links()
                if now != cell:
                    cell, ids, sets = now, [], []
                ids.append(doc)
                sets.append(np.frombuffer(runs, np.uint64))
        if len(ids) > 1:
            yield links()

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .select("cell", "id", "runs").mapInArrow(rows, "a long, b long"))


def voronoi(big: DataFrame, percent: int, turn: int) -> DataFrame:
    """Each row once per pivot whose cell it enters, with that pivot's number."""
    chance = Window.partitionBy("cell").orderBy(F.xxhash64("id", F.lit(turn)), "id")
    pivots = (big.withColumn("pivot", F.row_number().over(chance)).filter(F.col("pivot") <= PIVOTS)
              .groupBy("cell").agg(F.sort_array(F.collect_list(F.struct("pivot", "runs"))).alias("p"))
              .select("cell", F.col("p.runs").alias("pivots")))
    window = 2 * (1 - percent / 100) + 1e-9

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entered = []
            for runs, others in zip(batch.column("runs"), batch.column("pivots")):
                x = np.frombuffer(runs.as_py(), np.uint64)
                far = []
                for other in others:
                    y = np.frombuffer(other.as_py(), np.uint64)
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    far.append(1 - both / (len(x) + len(y) - both))
                home = int(np.argmin(far))
                # Of two linked documents only the one with the earlier home visits the other.
                entered.append([home, *[i for i in range(home + 1, len(far)) if far[i] <= far[home] + window]])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("cell", "id", "n", "runs")],
                 pa.array(entered, pa.list_(pa.int32()))], ["cell", "id", "n", "runs", "entered"])

    found = big.join(pivots, "cell").select("cell", "id", "n", "runs", "pivots").mapInArrow(
        rows, "cell long, id long, n long, runs binary, entered array<int>")
    return found.select("cell", "id", "n", "runs", F.explode("entered").alias("pivot"))


def small_cells(regions: DataFrame, percent: int) -> DataFrame:
    """Split regions (cell, id, n, runs) until every cell fits a task."""
    columns, turn = ["cell", "id", "n", "runs"], 0

    def sizes(rows: DataFrame, *keys: str) -> DataFrame:
        parts = F.greatest(F.count("*") / CELL_ROWS, F.sum("n") / CELL_SHINGLES)
        return rows.groupBy(*keys).agg(parts.alias("load"))

    ready = []
    while True:
        load = stage(sizes(regions, "cell"), "cell-sizes")
        large = load.filter("load > 1")
        if large.isEmpty():
            return regions if not ready else regions.unionByName(ready[0])
        done = regions.join(large, "cell", "left_anti")
        split = stage(voronoi(regions.join(large.select("cell"), "cell"), percent, turn), "voronoi")
        # Regions without structure: their documents meet in pairs of blocks.
        parts = sizes(split, "cell", "pivot").groupBy("cell").agg(F.max("load").alias("most"))
        flat = (parts.join(large, "cell").filter(F.col("most") > SHRINK * F.col("load"))
                .select("cell", F.ceil(3 * F.col("load")).cast("int").alias("blocks")))
        turn += 1
        smaller = (split.join(flat, "cell", "left_anti")
                   .withColumn("cell", F.xxhash64("cell", "pivot", F.lit(turn))))
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        pairs = (regions.join(flat, "cell").withColumn("block", block).withColumn("other", other)
                 .withColumn("cell", F.xxhash64("cell", F.least("block", "other"),
                                                F.greatest("block", "other"), F.lit(-turn))))
        done = done.select(columns).unionByName(pairs.select(columns))
        ready = [done.unionByName(ready[0]) if ready else done]
        regions = stage(smaller.select(columns), "regions")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by sets of ``size``-word shingles alike by ``percent``.

    Exact at every size of the table: no link is lost.  Returns per document the
    id, n_shingles and component_id, the smallest id that links lead to (its own
    included).  A shorter text is one shingle; documents without words, null and
    empty ones among them, are linked with nothing.  Ids must be unique whole
    numbers; ``docs`` is read twice, so pass a stored table.
    """
    rows = stage(signed(docs, id_col, size, percent), "slices")
    # Copies with equal sets are one node.
    nodes = (rows.filter("n_shingles > 0").groupBy("k0", "k1")
             .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    nodes = stage(nodes, "nodes")
    copies = stage(rows.select("id", "k0", "k1").join(nodes.filter("copies > 1").withColumnRenamed("id", "node"),
                                                      ["k0", "k1"]).filter("id != node").select("id"), "copies")
    keyed = (rows.filter("n_shingles > 0").select("id", "keys").join(small(copies), "id", "left_anti")
             .select("id", F.explode("keys").alias("key")))
    first = keyed.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("_last")).filter("b < _last")
    shared = keyed.join(first, "key").filter("id != b").select(F.col("id").alias("a"), "b").distinct()
    regions = components(shared)
    sets = stage(with_sets(as_cells(regions), docs, id_col, size), "sets")
    labels = components(join_cells(small_cells(sets, percent), percent))

    groups = (nodes.join(labels, "id", "left")
              .filter((F.col("copies") > 1) | F.col("label").isNotNull())
              .select("k0", "k1", F.coalesce("label", "id").alias("label")))
    found = rows.select("id", "n_shingles", "k0", "k1").join(groups, ["k0", "k1"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("label", "id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
