"""Near-duplicate documents by b-bit MinHash signatures and a multi-index join.

Every document's set of word shingles gets a signature of ``POSITIONS`` minimum
hashes, one byte of each.  Documents alike by ``percent`` differ in few of them,
so signatures are joined for at most ``MOST_ERRORS`` differing positions: they
are cut into so many chunks that one chunk has at most one difference, and each
chunk is indexed once with every position left out.  That finds all pairs under
the signature distance; links are then confirmed on the full shingle sets.

Copies with equal sets are one node.  Each member of a bucket is first compared
with one other, so a large group of copies costs one comparison per member.  Members
of a bucket that then still lie in different groups are compared by signature; near
ones form regions, whose sets are compared exactly and at once, as
:mod:`newsloom.llm.metric_join` does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.common import small, stage
from newsloom.llm.metric_join import as_cells, join_cells, small_cells, with_sets
from newsloom.llm.words import mix, shingles
from newsloom.operators.components import components

POSITIONS = 64
#: At a similarity of 0.8, 1 pair in 7,000 differs in more positions.
MOST_ERRORS = 25
CHUNKS = np.array_split(np.arange(POSITIONS), MOST_ERRORS // 2 + 1)
PACKED = [f"s{i}" for i in range(POSITIONS // 8)]
#: Members of a larger bucket meet in pairs of blocks of about this size.
BLOCK_ROWS = 10_000


def _hash_functions(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and terms of ``n`` linear hash functions on 32-bit numbers."""
    seeds = (mix(np.arange(seed, seed + 2 * n, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
    return seeds[:n] | np.uint32(1), seeds[n:]


_HASHES = _hash_functions(POSITIONS, 1)


def _least(runs: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The minimum of each hash function over a set of hashes, its bits spread."""
    low, least = (runs >> np.uint64(32)).astype(np.uint32), None
    step = (1 << 19) // len(functions[0])
    for first in range(0, len(low), step):
        part = (low[first:first + step, None] * functions[0] + functions[1]).min(axis=0)
        least = part if least is None else np.minimum(least, part)
    return least * np.uint32(0x9E3779B1)


def signature(runs: np.ndarray) -> np.ndarray:
    """One byte of the minimum of each of ``POSITIONS`` hash functions."""
    return (_least(runs, _HASHES) >> np.uint32(24)).astype(np.uint8)


def signed(docs: DataFrame, id_col: str, size: int) -> DataFrame:
    """Per document: id, n_shingles, its set's 128-bit digest and the signature,
    packed into eight longs (null for a document without words)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signatures = [], [], []
            for text in batch.column("text"):
                runs = shingles(text.as_py(), size)
                counts.append(len(runs))
                digests.append(xxhash.xxh3_128_digest(runs.tobytes()))
                signatures.append(signature(runs) if len(runs) else np.zeros(POSITIONS, np.uint8))
            keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            packed = np.concatenate(signatures).view(np.int64).reshape(-1, len(PACKED))
            columns = [batch.column("id"), pa.array(counts, pa.int64())]
            columns += [pa.array(np.ascontiguousarray(c)) for c in (*keys.T, *packed.T)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "k0", "k1", *PACKED])

    longs = ", ".join(f"{c} long" for c in ("n_shingles", "k0", "k1", *PACKED))
    return (docs.select(F.col(id_col).cast("long").alias("id"), "text")
            .mapInArrow(rows, f"id long, {longs}"))


def _byte(position: int) -> Column:
    return F.shiftrightunsigned(F.col(PACKED[position // 8]), 8 * (position % 8)).bitwiseAND(255)


def _buckets() -> Column:
    """A signature's index keys: each chunk with each of its positions left out.

    Two signatures with at most one difference in a chunk share one of its keys.
    """
    keys = []
    for chunk in CHUNKS:
        for out in chunk:
            value = F.lit(int(out)).cast("long")
            for position in chunk:
                if position != out:
                    value = F.shiftleft(value, 8).bitwiseOR(_byte(int(position)))
            keys.append(value)
    return F.array(*keys)


def errors(left: str, right: str) -> Column:
    """In how many positions two packed signatures differ."""
    total = F.lit(0)
    for name in PACKED:
        x = F.col(left + name).bitwiseXOR(F.col(right + name))
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        total = total + F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return total


def first_near(labels: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """For each signature the position of the first one that steps lead to, each between
    two of different labels that differ in at most ``MOST_ERRORS`` positions."""
    first, left = np.arange(len(labels)), np.arange(len(labels))
    while len(left):
        start, left = left[0], left[1:]
        edge = [start]
        while edge and len(left):
            row = edge.pop()
            near = labels[left] != labels[row]
            near[near] = (signs[left[near]] != signs[row]).sum(axis=1) <= MOST_ERRORS
            first[left[near]] = start
            edge.extend(left[near])
            left = left[~near]
    return first


def near_members(members: DataFrame) -> DataFrame:
    """Links (a, b) that connect near signatures with different labels in each bucket, at
    most one per row.  ``members`` has id, label, bucket, its size and the signature."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> pa.RecordBatch:
            cell, ids, labels, *packed = (c.to_numpy() for c in table.columns)
            signs = np.column_stack(packed).view(np.uint8)
            ends = np.flatnonzero(np.diff(cell, append=cell[-1] + 1))
            first = np.concatenate([a + first_near(labels[a:b], signs[a:b])
                                    for a, b in zip([0, *ends[:-1] + 1], ends + 1)])
            other = np.flatnonzero(first != np.arange(len(first)))
            return pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[first[other]])], ["a", "b"])

        kept = []
        for batch in batches:
            # The last cell of a batch may go on in the next one.
            cell = batch.column("cell").to_numpy()
            begins = np.flatnonzero(cell != cell[-1])
            whole = int(begins[-1]) + 1 if len(begins) else 0
            if kept and kept[-1].column("cell")[0].as_py() != cell[0]:
                yield links(pa.Table.from_batches(kept))
                kept = []
            if whole:
                yield links(pa.Table.from_batches([*kept, batch.slice(0, whole)]))
                kept = []
            kept.append(batch.slice(whole))
        if kept:
            yield links(pa.Table.from_batches(kept))

    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cells = (members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("cell", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))))
    return (cells.select("cell", "id", "label", *PACKED).repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(rows, "a long, b long"))


def confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of a stored table whose full shingle sets are alike by ``percent``
    or more."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, second = None, None
        for batch in batches:
            alike = []
            for b, one, other in zip(*(batch.column(c) for c in ("b", "one", "other"))):
                if b != last:
                    last, second = b, shingles(other.as_py(), size)
                first = shingles(one.as_py(), size)
                common = len(np.intersect1d(first, second, assume_unique=True))
                alike.append(100 * common >= percent * (len(first) + len(second) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    texts = docs.select("id", "text")
    # Only texts that are in a pair are moved.
    one = texts.select(F.col("id").alias("a"), F.col("text").alias("one")).join(small(pairs), "a")
    other = texts.select(F.col("id").alias("b"), F.col("text").alias("other")).join(
        small(stage(pairs.select("b").distinct(), "pair-ends")), "b")
    return (one.join(other, "b")
            .select("a", "b", "one", "other").mapInArrow(rows, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are alike by ``percent``.

    Returns per document: the id, n_shingles, component_id (the smallest id that
    links lead to, its own included) and kept (whether that is its own id).
    Documents without words are linked with nothing.  Ids must be unique, whole
    numbers; ``docs`` is read several times, so pass a stored table.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), "text")
    rows = stage(signed(docs, id_col, size), "signatures")
    nodes = (rows.filter("n_shingles > 0").groupBy("k0", "k1")
             .agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                  *[F.first(c).alias(c) for c in PACKED]))
    nodes = stage(nodes, "nodes")
    signs = nodes.select("id", *PACKED)

    # Buckets with more than one member.  Edited copies are often nearer to what they
    # were made from than to each other, and that text shares the most buckets; so
    # each member is first compared with the best connected one of its bucket.
    members = nodes.select("id", F.explode(_buckets()).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = stage(members.join(shared, "bucket"), "buckets")
    ties = members.groupBy("id").agg(F.sum("size").alias("ties"))
    hubs = (members.select("id", "bucket").join(ties, "id").groupBy("bucket")
            .agg(F.max_by("id", F.struct("ties", -F.col("id"))).alias("hub")))

    def near(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(signs.select(F.col("id").alias(side),
                                            *[F.col(c).alias(side + c) for c in PACKED]), side)
        return (pairs.withColumn("errors", errors("a", "b"))
                .filter(F.col("errors") <= MOST_ERRORS).select("a", "b", "errors"))

    stars = near(members.join(hubs, "bucket").filter("id != hub")
                 .select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
    stars = stars.groupBy("a").agg(F.min_by("b", F.struct("errors", "b")).alias("b"))
    stars = stage(stars, "stars")
    links = stage(confirm(stars, texts, size, percent), "confirmed")
    labels = components(links)

    # What is left: members of one bucket that still have different labels.  Most only share
    # a passage or the bucket, by chance, and have signatures too far apart.
    named = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    mixed = (named.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y"))
             .filter("x < y").select("bucket"))
    pairs = near_members(named.join(mixed, "bucket").join(signs, "id"))
    sets = stage(with_sets(as_cells(components(pairs)), docs, id_col, size), "sets")
    links = links.union(join_cells(small_cells(sets, percent), percent))
    labels = components(links)

    # Back to all documents: copies with equal sets follow their node.
    groups = (nodes.join(labels, "id", "left")
              .select("k0", "k1", "copies", F.col("id").alias("node"),
                      F.coalesce("label", "id").alias("label"))
              .filter((F.col("copies") > 1) | (F.col("label") != F.col("node"))))
    found = rows.select("id", "n_shingles", "k0", "k1").join(
        groups.select("k0", "k1", "label"), ["k0", "k1"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("label", "id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        (component == F.col("id")).alias("kept"))
