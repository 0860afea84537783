"""Binary files of token ids with single-document access.

Each document's ids (little-endian unsigned 16- or 32-bit numbers) are one
zstandard frame, compressed with a dictionary that all files share, so that
short documents compress well and are read alone.

File layout: magic ``TOKZ``, version and bytes per id (one byte each), the
dictionary's crc32, the frames, then an index of (doc_id, end of frame, ids)
per document as int64, and last the number of documents as int64.  The
dictionary lies beside the files; a ``files`` table lists those that belong to
the data set, with the first and last doc_id of each.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.llm.common import hashed_below, sample_rate, text_slices
from newsloom.llm.tokens import LITTLE, byte_level_encoder

HEAD = "<4sBBI"
HEAD_SIZE = struct.calcsize(HEAD)
NO_ID = np.iinfo(np.int64).min  # how the index writes a null doc_id
FILES_SCHEMA = "file string, first_id long, last_id long, n_docs long, n_tokens long"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or ":/" in folder else (
        fs.LocalFileSystem(), folder)


def train_dictionary(docs: DataFrame, tokenizer: str, sample_docs: int = 2_000,
                     size: int = 64 << 10) -> bytes:
    """A zstandard dictionary for id arrays, from about ``sample_docs`` documents.

    Too little text to train on gives an empty dictionary.
    """
    def serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer)
        for batch in batches:
            for _, texts in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.astype(encode.id_type).tobytes() for ids in encode(texts)],
                              pa.binary())], ["ids"])

    kept = docs.filter(hashed_below("doc_id", sample_rate(docs.count(), sample_docs)))
    samples = [bytes(r["ids"]) for r in
               kept.select("text").mapInArrow(serialized, "ids binary").toLocalIterator()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0,
                      sample_docs: int = 2_000) -> None:
    """Write ``docs`` (doc_id, text) in ascending doc_id order below ``folder``.

    ``end_id`` follows each document; a null text counts as empty, a null
    doc_id comes first.  A repeated task writes a file of its own; the table of
    files lists only those of the tasks that counted.  ``folder`` must be new
    and open to all executors through pyarrow's file systems.
    """
    dictionary = train_dictionary(docs, tokenizer, sample_docs)
    store, base = _open_folder(folder)
    store.create_dir(base)
    with store.open_output_stream(f"{base}/dictionary.zdict") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer)
        shared = zstandard.ZstdCompressionDict(dictionary)
        if dictionary:
            shared.precompute_compress(level=3)
        pack = zstandard.ZstdCompressor(level=3, dict_data=shared)
        own_store, own_base = _open_folder(folder)
        name, out, index, at = f"{uuid.uuid4().hex}.tokz", None, [], HEAD_SIZE
        for batch in batches:
            for part, texts in text_slices(batch):
                out = out or own_store.open_output_stream(f"{own_base}/{name}")
                if not index:
                    out.write(struct.pack(HEAD, b"TOKZ", 1, encode.id_type.itemsize,
                                          zlib.crc32(dictionary)))
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts)):
                    frame = pack.compress(np.append(ids, LITTLE.type(end_id)).astype(encode.id_type).tobytes())
                    out.write(frame)
                    at += len(frame)
                    index.append((NO_ID if doc_id is None else doc_id, at, len(ids) + 1))
        if out:
            table = np.array(index, "<i8")
            out.write(table.tobytes() + struct.pack("<q", len(index)))
            out.close()
            yield pa.RecordBatch.from_pydict({
                "file": [name], "first_id": table[:1, 0], "last_id": table[-1:, 0],
                "n_docs": [len(index)], "n_tokens": [int(table[:, 2].sum())]})

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(write, FILES_SCHEMA)
     .write.parquet(f"{folder}/files"))


class TokenFile:
    """One open file: its index, and each document's ids by position."""

    def __init__(self, folder: str, name: str):
        store, base = _open_folder(folder)
        with store.open_input_stream(f"{base}/dictionary.zdict") as source:
            dictionary = source.read()
        self._file = store.open_input_file(f"{base}/{name}")
        magic, version, width, digest = struct.unpack(HEAD, self._file.read_at(HEAD_SIZE, 0))
        if magic != b"TOKZ" or version != 1 or digest != zlib.crc32(dictionary):
            raise ValueError(f"{name} is no token file of this folder's dictionary")
        self._kind = f"<u{width}"
        self._unpack = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary))
        size = self._file.size()
        n = struct.unpack("<q", self._file.read_at(8, size - 8))[0]
        self.index = np.frombuffer(self._file.read_at(24 * n, size - 8 - 24 * n), "<i8").reshape(n, 3)

    def ids(self, position: int) -> np.ndarray:
        start = int(self.index[position - 1, 1]) if position else HEAD_SIZE
        frame = self._file.read_at(int(self.index[position, 1]) - start, start)
        return np.frombuffer(self._unpack.decompress(frame), self._kind)

    def close(self) -> None:
        self._file.close()


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """One document's ids; reads one index and one frame.  None if it isn't there."""
    files = spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/files")
    for row in files.filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).collect():
        source = TokenFile(folder, row["file"])
        at = int(np.searchsorted(source.index[:, 0], doc_id))
        found = at < len(source.index) and source.index[at, 0] == doc_id
        ids = source.ids(at) if found else None
        source.close()
        if found:
            return ids
    return None


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents: doc_id, start (ids before it in the data set) and token_ids."""
    return _read(spark, folder, "token_ids array<long>", lambda ids: ids.astype(np.int64),
                 pa.list_(pa.int64()))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document as read back: doc_id, start, n_tokens and ids_crc32, the crc32
    of its ids as little-endian unsigned 32-bit numbers."""
    read = _read(spark, folder, "digest array<long>",
                 lambda ids: [len(ids), zlib.crc32(ids.astype(LITTLE).tobytes())],
                 pa.list_(pa.int64()))
    return read.select("doc_id", "start", F.col("digest")[0].alias("n_tokens"),
                       F.col("digest")[1].alias("ids_crc32"))


def _read(spark: SparkSession, folder: str, column: str, derive, kind: pa.DataType) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source = TokenFile(folder, row["file"])
                starts = row["start"] + np.cumsum(source.index[:, 2]) - source.index[:, 2]
                for first in range(0, len(starts), 1_000):
                    span = range(first, min(first + 1_000, len(starts)))
                    ids = [None if x == NO_ID else int(x) for x in source.index[span, 0]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(starts[span]),
                         pa.array([derive(source.ids(i)) for i in span], kind)],
                        ["doc_id", "start", column.split()[0]])
                source.close()

    # One row per file, so the running total is over a short list.
    before = Window.orderBy("first_id", "last_id").rowsBetween(Window.unboundedPreceding, -1)
    files = (spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/files")
             .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))))
    n = max(1, files.count())
    return (files.select("file", "start").repartition(n)
            .mapInArrow(read, f"doc_id long, start long, {column}"))
