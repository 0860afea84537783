"""Packing documents into fixed-length token sequences by their length histogram.

Best-fit decreasing is planned over counts per length, not over documents: the
plan's size depends on the sequence length alone.  Documents then take the
planned slots by joining on their rank within their length.  That rank is counted
where the documents lie, so their token ids are never moved between machines.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from newsloom.llm.common import SLICE_BYTES, stage, text_slices
from newsloom.llm.tokens import LITTLE, byte_level_encoder

#: The start table (one row per task and length) is broadcast up to this many rows, 60 MB.
MOST_STARTS = 2_500_000
RANKS = ("_task", "_own")


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first, each where
    the least room is left.

    Returns (length, first rank, pieces, first sequence, offset): the pieces of
    a length ranked from ``first rank`` on take that offset in consecutive
    sequences.  Sequences that have equal room are handled together.
    """
    plan, room, sequences = [], {}, 0
    free: list[int] = []  # the keys of room, ascending
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):
                new = -(-left // (capacity // length))
                space, groups = capacity, [(sequences, new)]
                sequences += new
            else:
                space = free.pop(at)
                groups = room.pop(space)
            first, size = groups.pop()
            used = min(size, left)
            plan.append((length, rank, used, first, capacity - space))
            rank, left = rank + used, left - used
            if used < size:
                groups.append((first + used, size - used))
            for rest, more in ((space, groups), (space - length, [(first, used)])):
                if rest and more:
                    if rest not in room:
                        insort(free, rest)
                    room.setdefault(rest, []).extend(more)
    return plan


def with_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add _task, and _own: a piece's rank (from 0) among its task's pieces of that length."""
    task, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        order = np.argsort(lengths, kind="stable")
        values, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        own = np.empty(len(lengths), np.int64)
        own[order] = np.arange(len(order)) + np.repeat([seen[v] for v in values] - first, counts)
        seen.update(dict(zip(values, counts)))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(own), task, np.int32)), pa.array(own)],
            [*batch.schema.names, *RANKS])


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                     keep_ids: bool = True) -> DataFrame:
    """Each document's token ids plus ``end_id``, cut where longer than ``capacity``.

    One row per piece: doc_id, piece, start (the document's ids before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers) and,
    if asked for, token_ids.  Only the first piece of a cut document may be
    shorter than ``capacity``.  A null text counts as empty.  The ranks that
    :func:`pack` needs are added in the same pass (_task and _own).
    """
    # Ids that are kept take as much memory as the text, several times over.
    most = SLICE_BYTES // 4 if keep_ids else SLICE_BYTES

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer)
        for batch in batches:
            for part, texts in text_slices(batch, most=most):
                doc, piece, start, length, crc, ids = [], [], [], [], [], []
                for i, found in enumerate(encode(texts)):
                    found = np.append(found, LITTLE.type(end_id))
                    cuts = [0, *range((len(found) - 1) % capacity + 1, len(found) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        doc.append(i)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(found[a:b].tobytes()))
                        if keep_ids:
                            ids.append(found[a:b].astype(np.int32))
                columns = [part.column("doc_id").take(pa.array(doc, pa.int64())),
                           pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                if keep_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["token_ids"] * keep_ids
    schema = (f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
              + ", token_ids array<int>" * keep_ids + ", _task int, _own long")
    return docs.select("doc_id", "text").mapInArrow(lambda batches: with_ranks(rows(batches)), schema)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a place: adds sequence_id and offset.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``), and may have
    more columns.  Each sequence is filled from offset 0 without gaps.  Repeated
    documents are separate pieces.  An empty table gives an empty one.
    """
    columns = [c for c in pieces.columns if c not in RANKS]
    if len(columns) == len(pieces.columns):
        schema = StructType([*pieces.schema.fields, StructField("_task", IntegerType()),
                             StructField("_own", LongType())])
        pieces = pieces.mapInArrow(with_ranks, schema)
    pieces = stage(pieces, "pieces")
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(pieces.groupBy("length", "_task").agg(F.count("*").alias("_n"))
                   .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))), "starts")
    counts = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    starts = starts.drop("_n")
    if starts.count() <= MOST_STARTS:
        starts = F.broadcast(starts)
    ranked = pieces.join(starts, ["length", "_task"]).withColumn("_rank", F.col("_start") + F.col("_own"))
    # At most one entry per length and group of equal room, whatever the number of documents.
    plan = pieces.sparkSession.createDataFrame(
        plan_slots(counts, capacity),
        "length long, _first long, _used long, _sequence long, _offset long")
    inside = ((F.col("_rank") >= F.col("_first"))
              & (F.col("_rank") < F.col("_first") + F.col("_used")))
    slots = F.broadcast(plan.withColumnRenamed("length", "_length"))
    return (ranked.join(slots, (F.col("length") == F.col("_length")) & inside)
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first"))
            .withColumn("offset", F.col("_offset"))
            .select(*columns, "sequence_id", "offset"))
