"""Licence scan by digests of canonical texts.

Spellings, punctuation, letter case and copyright lines vary between copies of a
licence; once they are evened out, a copy has the digest of the known text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.licence_texts import KNOWN

COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright|\(c\)|all rights reserved)(?![^\n]*\b(?:notice|holder|owner)).*$"
# Spellings that mean the same, each with the one that stands for it.
SPELLINGS = (("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
             ("non infringement", "noninfringement"), ("organisation", "organization"),
             ("acknowledgement", "acknowledgment"), ("favour", "favor"), ("merchantibility", "merchantability"), ("https", "http"))


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, without copyright lines."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for variant, spelling in SPELLINGS:
        text = F.replace(text, F.lit(variant), F.lit(spelling))
    return text


def scan(docs: DataFrame, known: Sequence[tuple[str, str]] = KNOWN) -> DataFrame:
    """Which licences a document is, or states in a line of its own.

    Returns doc_id, licence (the entire text is this licence's; else null) and
    notices (the licences that single lines name, sorted).  Null and empty texts
    have none.  Rows that repeat a doc_id are reported as one document.
    ``known`` pairs identifiers with texts and is small enough to broadcast.
    """
    spark = docs.sparkSession
    digest = F.sha2(canonical(F.col("passage")), 256)
    names = spark.createDataFrame(list(known), "known string, passage string")
    names = names.select(digest.alias("digest"), "known").distinct()
    passages = docs.select("doc_id", F.col("text").alias("passage"), F.lit(True).alias("entire")).union(
        docs.filter(F.contains("text", F.lit("\n")))
        .select("doc_id", F.explode(F.split("text", "\n")), F.lit(False)))
    found = (passages.filter("passage != ''").withColumn("digest", digest)
             .join(F.broadcast(names), "digest")
             .groupBy("doc_id").agg(F.min(F.when(F.col("entire"), F.col("known"))).alias("licence"),
                                    F.sort_array(F.collect_set("known")).alias("notices")))
    # Every document once, with what was found for it.
    return (docs.select("doc_id").distinct().alias("d")
            .join(found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")), "left")
            .select("d.doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
