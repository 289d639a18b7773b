"""Structured Streaming plumbing shared by the streaming jobs.

Streams read a table folder with the file source (new files are new rows)
and process each micro-batch with ``foreachBatch``.  Progress lives in the
query's checkpoint; each batch writes its output to a folder named by its
batch id with ``overwrite``, so a batch that is re-run after a failure
replaces its own earlier attempt instead of adding rows twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rinklake.sources.tables import list_children, path_exists, read_few_bodies, table_path


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A streaming read of table ``name`` under ``root``.

    A table stored as one file is streamed by watching its folder with a
    file-name filter; a table stored as a folder is streamed directly.
    """
    read_few_bodies(spark)
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    local = path.removeprefix("file:")
    if path.startswith(("/", "file:")) and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_until_caught_up(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of a batch-partitioned log (``batch=<id>`` folders), optionally only batches before ``before``.

    A batch whose write was cut short is not part of the log; it is written
    again when the stream restarts.
    """
    done = [f"{path}/{b}" for b in list_children(spark, path) if path_exists(spark, f"{path}/{b}/_SUCCESS")]
    if not done:
        return None
    log = spark.read.option("basePath", path).parquet(*done)
    if before is not None:
        log = log.where(log["batch"] < before)
    return log


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
