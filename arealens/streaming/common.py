"""Shared plumbing of the streaming jobs: sources, idempotent sinks and runs to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arealens.session import shared_dir

Progress = Callable[[str, int], None]


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, spread: int | None = None) -> DataFrame:
    """A stream of Parquet files landing under ``path`` (a folder or a glob).

    Files are taken in arrival order; the checkpoint of the query that reads
    the stream records which files were taken, so none is read twice. With
    ``spread``, each micro-batch is redistributed over that many partitions,
    for sources that land few, large files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path)
    return stream.repartition(spread) if spread else stream


def idempotent_batches(checkpoint: str, handler: Callable[[DataFrame, str], None],
                       progress: Progress | None = None):
    """A foreachBatch function that hands each micro-batch to ``handler`` with a transaction tag.

    The tag is the query's checkpoint location plus the batch id. A
    micro-batch replayed after a failure carries the same tag, and the store
    skips a tag it has already committed, so every batch lands exactly once.
    The batch is materialized once in the shared checkpoint folder, so the
    handler can use it several times without recomputing the micro-batch.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if progress:
            progress("start", batch_id)
        shared_dir(batch.sparkSession)
        handler(batch.checkpoint(eager=True), f"{checkpoint}#{batch_id}")
        if progress:
            progress("committed", batch_id)

    return run


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
