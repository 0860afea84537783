"""The best documents for each of many queries, by a dual-tree search.

Documents are points with one coordinate per query term: the term's share of the
score.  Both sides form hierarchies.  A node of documents holds the largest
value of every coordinate below it, a node of items the terms that any of them
has; their product bounds every score between the two.  Where the bound doesn't
reach the weakest ``k``-th score of the node's items, the whole batch is left
out.  What remains is scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from newsloom.llm.common import hashed_below, sample_rate, stage, text_slices
from newsloom.llm.terms import cut_terms

#: Items searched in one pass over the documents.
BLOCK_ITEMS = 256
#: Items and documents per node, upper and lower level.
ITEM_NODE = 16
DOC_NODES = (256, 32)
#: Documents that give the first bounds for the k-th scores.
SAMPLE_ROWS = 5000


def item_terms(text: str | None) -> list[str]:
    """The distinct terms of a query text."""
    return cut_terms(pa.array([text or ""], pa.large_string()), digits=True)[0].unique().to_pylist()


def term_vectors(docs: DataFrame, id_col: str, vocabulary: list[str]) -> DataFrame:
    """Per document with terms: id, n (all its terms), and the vocabulary's terms
    in it by position, with their occurrences."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.large_string())
        for batch in batches:
            for part, texts in text_slices(batch):
                terms, doc = cut_terms(texts, digits=True)
                coded = terms.dictionary_encode()
                place = pc.index_in(coded.dictionary, value_set=known).fill_null(-1).to_numpy()
                term = place[coded.indices.to_numpy()] if len(terms) else np.empty(0, np.int64)
                used = term >= 0
                pairs, times = np.unique(doc[used] * len(known) + term[used], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(len(part) + 1) * len(known)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cuts, pa.array(v.astype(np.int32)))
                         for v in (pairs % max(1, len(known)), times)]
                n = np.bincount(doc, minlength=len(part))
                found = pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n), *lists], ["id", "n", "terms", "times"])
                yield found.filter(pa.array(n > 0))

    return docs.select(F.col(id_col).cast("long").alias("id"), "text").mapInArrow(
        rows, "id long, n long, terms array<int>, times array<int>")


class ItemTree:
    """Items as rows of 0 and 1 per term, in nodes of items with rare terms in common."""

    def __init__(self, items: list[list[int]], weights: np.ndarray):
        rarest = [max(terms, key=lambda t: (weights[t], t)) for terms in items]
        self.order = np.argsort(rarest, kind="stable")
        self.has = np.zeros((len(items), len(weights)))
        for row, item in enumerate(self.order):
            self.has[row, items[item]] = 1
        self.first = np.arange(0, len(items), ITEM_NODE)
        self.largest = np.maximum.reduceat(self.has, self.first)


def best_documents(tree: ItemTree, weights: np.ndarray, least: np.ndarray, k: int):
    """Search document batches; ``least`` is a lower bound of each item's k-th score.

    All values are whole numbers below 2^53, so products of doubles are exact.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = least[tree.order].astype(float)  # rises with every batch of the task
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy()
            term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            doc = np.repeat(np.arange(len(batch)), sizes)
            delay = batch.column("delay").to_numpy()
            value = weights[term] * (10**9 * times // (1000 * times + 8 * delay[doc]))
            # Documents with the same strongest term become neighbours.
            strongest = np.full(len(batch), -1)
            order = np.lexsort((value, doc))
            strongest[doc[order]] = term[order]
            place = np.empty(len(batch), np.int64)
            by_term = np.argsort(strongest, kind="stable")
            place[by_term] = np.arange(len(batch))
            order = np.argsort(place[doc], kind="stable")
            row, term, value = place[doc][order], term[order], value[order]
            ids, found = batch.column("id").to_numpy()[by_term], []
            for start in range(0, len(batch), DOC_NODES[0]):
                size = min(DOC_NODES[0], len(batch) - start)
                a, b = np.searchsorted(row, [start, start + size])
                points = np.zeros((size, len(weights)))
                points[row[a:b] - start, term[a:b]] = value[a:b]
                # Whole node against item nodes, then its parts against the items left.
                weakest = np.minimum.reduceat(floor, tree.first)
                nodes = np.flatnonzero(tree.largest @ points.max(axis=0) >= np.maximum(weakest, 1))
                items = (nodes[:, None] * ITEM_NODE + np.arange(ITEM_NODE)).ravel()
                items = items[items < len(floor)]
                if not len(items):
                    continue
                parts = np.arange(0, size, DOC_NODES[1])
                bounds = np.maximum.reduceat(points, parts) @ tree.has[items].T
                for part, reached in zip(parts, bounds >= np.maximum(floor[items], 1)):
                    left = items[reached]
                    scores = points[part:part + DOC_NODES[1]] @ tree.has[left].T
                    i, j = np.nonzero(scores >= np.maximum(floor[left], 1))
                    if len(i):
                        found.append((left[j], ids[start + part + i], scores[i, j]))
            if not found:
                continue
            item, doc, score = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((doc, -score, item))
            item, doc, score = item[order], doc[order], score[order]
            place = np.arange(len(item)) - np.searchsorted(item, item)
            full = place == k - 1
            floor[item[full]] = np.maximum(floor[item[full]], score[full])
            keep = place < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(tree.order[item[keep]].astype(np.int32)), pa.array(doc[keep]),
                 pa.array(score[keep].astype(np.int64))], ["item", "doc_id", "score"])

    return search


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each item: highest score first, then smallest id."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search_block(docs: DataFrame, id_col: str, items: list[Row], k: int) -> DataFrame:
    """:func:`search` for one block of items with terms, given as rows."""
    spark = docs.sparkSession
    wanted = [item_terms(r["text"]) for r in items]
    vocabulary = sorted({t for terms in wanted for t in terms})
    place = {t: i for i, t in enumerate(vocabulary)}
    wanted = [[place[t] for t in terms] for terms in wanted]

    vectors = stage(term_vectors(docs, id_col, vocabulary), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary))
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding],
                       np.int64)
    delay = F.expr(f"10 + (cast(90 as decimal(3,0)) * cast(n as decimal(17,0)) "
                   f"* cast({n_docs} as decimal(17,0))) div {n_terms or 1}")
    points = vectors.select("id", "terms", "times", delay.alias("delay")).filter(F.size("terms") > 0)

    tree, schema = ItemTree(wanted, weights), "item int, doc_id long, score long"
    least = np.zeros(len(items), np.int64)
    few = points.filter(hashed_below("id", sample_rate(n_docs, SAMPLE_ROWS)))
    first = few.mapInArrow(best_documents(tree, weights, least, k), schema)
    for r in ranked(first, k).filter(F.col("rank") == k).collect():
        least[r["item"]] = r["score"]
    found = points.mapInArrow(best_documents(tree, weights, least, k), schema)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "item int, item_id long")
    return ranked(found, k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id") -> DataFrame:
    """Each item's ``k`` documents with the highest score above 0.

    ``items`` has item_id and text; its terms count once each.  A document's score
    grows with a term's rarity and occurrences and falls with the document's
    length (k1 about 0.8, b 0.9, all in whole numbers).  Returns item_id, rank
    (from 1), doc_id and score; equal scores by ascending doc_id.

    Items are searched in blocks, each against all documents, so neither side has
    to fit one machine.  Rows of items that are repeated count once, those without
    terms find nothing; null texts have no terms.  Ids should be unique.
    """
    spark = docs.sparkSession
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = max(1, math.ceil(asked.count() / BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(blocks):
        rows = [r for r in asked.filter(block == i).collect() if item_terms(r["text"])]
        if rows:
            found = found.union(search_block(docs, id_col, rows, k))
    return found
