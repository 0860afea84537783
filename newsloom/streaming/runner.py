"""Running Structured Streaming jobs over appended tables.

A table folder that batches are appended to is read as a file stream, oldest
files first.  Stateful steps (de-duplication, running counts, latest row per
key) live in Spark's state store under the query's checkpoint, which also
records which files each micro-batch read, so a stopped query restarts where
it left off.

Results go through ``foreachBatch`` into a *batch log*: each micro-batch
writes its rows into its own ``_batch=N`` partition with dynamic partition
overwrite.  A micro-batch that is replayed after a failure overwrites its own
partition instead of adding rows, so the log is exactly-once.  A keyed result
is read back as the latest logged row per key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.rows import pick_per_key
from newsloom.session import scratch_path

BATCH = "_batch"


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table folder as a stream, with the batch schema.

    A table stored as one file is streamed as its folder, filtered to that
    file's name (a file stream source watches folders).
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    files = batch.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return reader.option("pathGlobFilter", name).parquet(path.rstrip("/").rsplit("/", 1)[0])
    return reader.parquet(path)


def log_batch(df: DataFrame, log: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition of ``log``."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(log))


def read_log(spark: SparkSession, log: str) -> DataFrame | None:
    try:
        return spark.read.parquet(log)
    except AnalysisException:
        return None


def latest_per_key(spark: SparkSession, log: str, keys: Sequence[str],
                   schema: str | None = None) -> DataFrame:
    """The last logged row of every key (an empty frame when nothing was logged)."""
    df = read_log(spark, log)
    if df is None:
        if schema is None:
            raise ValueError(f"nothing logged at {log}")
        return spark.createDataFrame([], schema)
    cols = [c for c in df.columns if c != BATCH]
    out = pick_per_key(df, keys, [F.col(BATCH)], latest=True, cols=cols)
    return out.select(*cols)


def all_logged(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """Every logged row, without the batch column."""
    df = read_log(spark, log)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop(BATCH)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop (restartable)."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class StreamRun:
    """Folders of one stream: its checkpoint and the logs it writes.

    A fresh run takes a new folder under the session's work folder; a
    restart passes the same ``base`` again.
    """

    def __init__(self, spark: SparkSession, name: str, base: str | None = None):
        self.base = base or scratch_path(spark, f"stream-{name}")
        self.checkpoint = os.path.join(self.base, "checkpoint")

    def log(self, name: str) -> str:
        return os.path.join(self.base, name)
