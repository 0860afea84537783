"""The corpus operators applied to the stored tables, whole tables and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import (host_quality, language, licences, metric_join, near_duplicates, neighbours,
                          packing, ranked_search, sentencepiece_models, sharding, source_divergence,
                          token_files, toxicity)
from newsloom.llm.common import documents, fold, stage
from newsloom.llm.tokens import tokenizer_file
from newsloom.session import scratch_path
from newsloom.sources.tables import read_table


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, root)
    held_out = fold("doc_id", 3) == 1
    model = language.train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language.identify(model).alias("found")).select("doc_id", "held_out", "found.*")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in sequences of 1,024 tokens."""
    pieces = packing.tokenized_pieces(documents(spark, root), tokenizer_file("byte_bpe_50k.json"),
                                      capacity=1024, end_id=2, keep_ids=False)
    return packing.pack(pieces, capacity=1024)


def sentencepiece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they give its text back."""
    return sentencepiece_models.encode_documents(documents(spark, root),
                                                 tokenizer_file("piece_bpe_32k.model"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents are or name."""
    return licences.scan(documents(spark, root))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = documents(spark, root)
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.filter(~held_out).join(labels, "doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids written to binary files, and their digests as read back."""
    folder = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, root), tokenizer_file("byte_bpe_50k.json"),
                                  folder, end_id=0)
    return token_files.token_file_digests(spark, folder)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    return sharding.shard_by_bytes(documents(spark, root), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, root), size=4, percent=80)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document, and the verdict on it and its host."""
    docs = documents(spark, root).select("doc_id", "text", "source")
    rows = stage(host_quality.with_text_counts(docs).drop("text"), "text-counts")
    return host_quality.judge(rows).select(
        "doc_id", *host_quality.COUNTS, "base_failed", "kept", "host_failure_rate")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return metric_join.similar_groups(documents(spark, root), size=3, percent=90)


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return ranked_search.search(documents(spark, root), read_table(spark, root, "benchmark"), k=10)


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and in which terms."""
    return source_divergence.source_divergence(documents(spark, root), least_docs=10, top=10)
