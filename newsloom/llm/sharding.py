"""Sharding by largest differencing: equal bytes per shard, equal texts together."""

from __future__ import annotations

import heapq
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.common import gapless_rank, stage


def difference(sizes: dict, shards: int) -> dict:
    """Deal items into ``shards`` sets of nearly equal total size.

    Multiway Karmarkar-Karp differencing: every item starts as a partial
    partition of its own.  The two partitions with the largest spread are
    merged, the fullest sets of one with the emptiest of the other, until one
    remains.  Returns each item's shard.
    """
    order = count()
    heap = [(-size, next(order), [(size, [item])] + [(0, [])] * (shards - 1))
            for item, size in sorted(sizes.items(), key=lambda x: (-x[1], str(x[0])))]
    heapq.heapify(heap)
    while len(heap) > 1:
        fullest_first, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = sorted(((a + b, x + y) for (a, x), (b, y) in zip(fullest_first, reversed(other))),
                        key=lambda s: -s[0])
        least = merged[-1][0]
        heapq.heappush(heap, (least - merged[0][0], next(order),
                              [(total - least, items) for total, items in merged]))
    return {item: shard for _, _, sets in heap for shard, (_, items) in enumerate(sets)
            for item in items}


def shard_by_bytes(docs: DataFrame, shards: int = 24, fine: int = 128) -> DataFrame:
    """Put documents into ``shards`` of nearly equal bytes; equal texts stay together.

    A document's size is its text's UTF-8 bytes (null: none) plus 8.  Groups of
    equal texts that reach a share of 1 / (``shards`` * ``fine``) of all bytes
    are dealt out singly, the others in as many hashed bundles; so at most twice
    that many items are differenced, however many documents there are.  A group
    larger than a shard's equal part has a shard to itself.

    Returns doc_id, size, text_crc32, text_key (the group), shard and slot, which
    counts a shard's documents from 0.  Null texts are one group; repeated rows
    have a slot each.
    """
    data = F.col("text").cast("binary")
    rows = stage(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8)).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.coalesce(F.md5(data), F.lit("")).alias("text_key")),
        "shard-rows")
    items = shards * fine
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    large = F.col("bytes") * items >= total
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(items)).cast("string")
    item = F.when(large, F.col("text_key")).otherwise(F.concat(F.lit("#"), bundle))
    sizes = {r["item"]: r["bytes"] for r in
             groups.groupBy(item.alias("item")).agg(F.sum("bytes").alias("bytes")).collect()}
    dealt = difference(sizes, shards)
    plan = rows.sparkSession.createDataFrame(list(dealt.items()), "item string, shard int")
    single = plan.filter(~F.col("item").startswith("#")).withColumnRenamed("shard", "_single")
    bundled = plan.filter(F.col("item").startswith("#")).withColumnRenamed("shard", "_bundled")
    placed = (rows.join(F.broadcast(single), F.col("text_key") == single["item"], "left").drop("item")
              .join(F.broadcast(bundled), F.concat(F.lit("#"), bundle) == bundled["item"], "left")
              .select(*rows.columns, F.coalesce("_single", "_bundled").alias("shard")))
    return gapless_rank(placed, ["shard"], ["doc_id", "text_key"], "slot")
