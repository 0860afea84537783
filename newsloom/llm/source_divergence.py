"""How differently the sources of a language write: exact divergence of term rates.

A term's smoothed rate in a source depends only on how often the source uses it,
its count level.  So terms are written as indicator columns, one per (source,
level); the product of that matrix with its own transpose tells, for every two
sources, how many terms have each pair of levels.  Only these joint tables are
priced, not terms one by one.  Terms of similar frequency share a block, which
keeps the levels, and with them the products, few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.common import stage, text_slices
from newsloom.llm.terms import cut_terms

SCALE = 1_000_000_000
TILE = 2048


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents, summed per slice of
    texts only, so a term comes several times.  Nulls count as empty strings."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                terms, doc = cut_terms(texts, digits=False)
                if not len(terms):
                    continue
                coded = terms.dictionary_encode()
                size, code = len(coded.dictionary), coded.indices.to_numpy().astype(np.int64)
                lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                group = (lang.indices.to_numpy().astype(np.int64) * len(source.dictionary)
                         + source.indices.to_numpy())
                pairs, times = np.unique(doc * size + code, return_counts=True)
                found, at = np.unique(group[pairs // size] * size + pairs % size, return_inverse=True)
                n = np.zeros(len(found), np.int64)
                np.add.at(n, at, times)
                of_lang, of_source = np.divmod(found // size, len(source.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(of_lang)), source.dictionary.take(pa.array(of_source)),
                     coded.dictionary.take(pa.array(found % size)).cast(pa.string()),
                     pa.array(n), pa.array(np.bincount(at, minlength=len(found)))],
                    ["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(
        rows, "lang string, source string, term string, n long, docs long")


def scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total) for count <= total, without overflow."""
    whole, rest = count // total, count % total
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // total, rest % total
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def add_joint_tables(counts: np.ndarray, totals: np.ndarray, sums: np.ndarray) -> None:
    """Add the divergence of every two groups over a block of terms to ``sums``.

    ``counts`` has a row per term and a column per group; ``totals`` is each
    group's denominator of a rate.
    """
    most = counts.max() + 1
    keys, column = np.unique(np.arange(counts.shape[1]) * most + counts, return_inverse=True)
    column = column.reshape(counts.shape)
    group, level = keys // most, keys % most
    price = scaled_share(level + 2, totals[group])
    marks = np.zeros((len(counts), len(keys)), np.float32)  # whole numbers up to the block's size: exact
    marks[np.arange(len(counts))[:, None], column] = 1
    for a in range(0, len(keys), TILE):
        for b in range(0, len(keys), TILE):
            joint = marks[:, a:a + TILE].T @ marks[:, b:b + TILE]
            i, j = np.nonzero(joint)
            times = joint[i, j].astype(np.int64)
            i, j = i + a, j + b
            np.add.at(sums, (group[i], group[j]), times * divergence(price[i], price[j]))


def _rate(count: str, total: str) -> Column:
    """A term's smoothed rate, as :func:`scaled_share` gives it."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10,0)) * cast({count} + 2 as decimal(18,0))) div {total}")


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Per (lang, source): how far its term rates lie from every other source of the
    language, and its ``top`` most typical terms against the whole language.

    Terms count if they are in ``least_docs`` documents of their language.  Returns
    lang, source, part (pair or term), item, value and rank.  The pairs are the
    square of a language's sources by nature, and so is a task's memory (8 bytes
    each); documents and terms are only limited by the cluster.  Null texts,
    languages and sources count as empty strings; a language without terms gives
    pairs of value 0, an empty table nothing.
    """
    plain = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = (term_counts(plain).groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = (counts.groupBy("lang", "term")
            .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
                 F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
            .filter(F.col("docs") >= least_docs).drop("docs"))
    # Sorted by frequency within a language, so that neighbours have similar levels.
    kept = stage(kept.repartitionByRange("lang", "total", "term")
                 .sortWithinPartitions("lang", "total", "term"), "kept-terms")
    used = kept.select("lang", "term", "total", F.explode("by_source").alias("source", "n"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("all"))
    groups = (plain.select("lang", "source").distinct()
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("own")), ["lang", "source"], "left")
              .join(languages, "lang", "left")
              .select("lang", "source", (F.coalesce("own", F.lit(0)) + 2 * F.col("terms")).alias("size"),
                      (F.col("all") + 2 * F.col("terms")).alias("lang_size")))
    groups = stage(groups, "groups")

    names: dict[str, dict[str, int]] = {}
    for r in groups.filter("size is not null").orderBy("lang", "source").toLocalIterator():
        names.setdefault(r["lang"], {})[r["source"]] = r["size"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            lang, total = batch.column("lang").to_pylist(), batch.column("total").to_numpy()
            levels, first = batch.column("by_source"), 0
            while first < len(batch):
                sizes = names[lang[first]]
                last = first + int(np.clip((1 << 16) // total[first], 64, 4096))
                last = next((i for i in range(first, min(last, len(batch))) if lang[i] != lang[first]),
                            min(last, len(batch)))
                place = {source: i for i, source in enumerate(sizes)}
                block = np.zeros((last - first, len(sizes)), np.int64)
                for row, entries in enumerate(levels[first:last].to_pylist()):
                    for source, n in entries:
                        block[row, place[source]] = n
                if lang[first] not in sums:
                    sums[lang[first]] = np.zeros((len(sizes), len(sizes)), np.int64)
                add_joint_tables(block, np.array([*sizes.values()]), sums[lang[first]])
                first = last
        for lang, found in sums.items():
            sources = pa.array([*names[lang]], pa.string())
            one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(one), pa.string()), sources.take(pa.array(one)),
                 sources.take(pa.array(other)), pa.array(found[one, other])],
                ["lang", "source", "item", "value"])

    sums = (kept.mapInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").filter("source != item")
             .join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value")))
    priced = (used.join(groups, ["lang", "source"])
              .select("lang", "source", F.col("term").alias("item"),
                      _rate("n", "size").alias("p"), _rate("total", "lang_size").alias("q"))
              .filter("p > q"))
    terms = priced.select("lang", "source", F.lit("term").alias("part"), "item",
                          F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return (pairs.withColumn("rank", rank)
            .unionByName(terms.withColumn("rank", rank).filter(F.col("rank") <= top)))
