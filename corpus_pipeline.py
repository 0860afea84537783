"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; :func:`run`
writes each result to the shared work folder and passes it on.  All stages but
the last return the columns of their input, whatever these are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import host_quality, near_duplicates, packing, toxicity
from newsloom.llm.common import documents, fold, stage
from newsloom.llm.tokens import tokenizer_file
from newsloom.sources.tables import read_table


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The whole row as one column, so that added columns can't clash with it."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *[F.col(c).alias(f"{c}") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the stored labels, lets pass."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    labelled = documents(spark, sf_dir).select("doc_id", "text").join(labels, "doc_id")
    model = toxicity.train(labelled.filter(fold("doc_id", 5) != 0))
    scored = _with_row(docs, "text").withColumn("score", toxicity.toxicity(model))
    return scored.filter("score < 0.5").select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that mostly does."""
    counted = host_quality.with_text_counts(_with_row(docs, "text", "source")).drop("text")
    return host_quality.judge(stage(counted, "text-counts")).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Rows are numbered first, so repeated and null ids are no obstacle.
    """
    rows = stage(_with_row(docs, "text").withColumn("number", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicates(rows, id_col="number", size=5, percent=80)
    dropped = groups.filter("not kept").select("number")
    return rows.join(dropped, "number", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents with their places in sequences of 1,024."""
    pieces = packing.tokenized_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces)


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor),
          ("near_duplicates", drop_near_duplicates), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
