"""Streaming outcome monitor: landed responses per fetch hour, endpoint and outcome.

Rows landed twice are removed by streaming de-duplication on the response
id. There is no watermark on purpose: a response counts in its own hour
however late it lands, so the de-duplication state keeps every id seen
(use the RocksDB state store provider for large streams). Counts are kept
by a streaming aggregation in update mode; each micro-batch upserts the
changed (hour, endpoint, outcome) rows into a small table in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.operators import collect as C
from arealens.schema import RESPONSE_SCHEMA
from arealens.session import fresh_dir
from arealens.sources.store import TableStore
from arealens.streaming.common import Progress, file_stream, idempotent_batches, run_available

COUNTS_TABLE = "outcome_counts"
KEYS = ["window_start", "endpoint", "outcome"]
COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType(), True),
    T.StructField("endpoint", T.StringType(), True),
    T.StructField("outcome", T.StringType(), True),
    T.StructField("responses", T.LongType(), True),
])


def hour_of(ts: str) -> F.Column:
    """A time-zone-free timestamp truncated to the hour."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hourly_outcomes(responses: DataFrame) -> DataFrame:
    """Distinct responses per fetch hour, endpoint and outcome (batch or stream input)."""
    slim = C.classify(responses).select("response_id", "fetched_at", "endpoint", "outcome")
    return (
        slim.dropDuplicates(["response_id"])
        .groupBy(hour_of("fetched_at").alias("window_start"), "endpoint", "outcome")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def upsert_counts(store: TableStore, changed: DataFrame, txn: str) -> None:
    if store.has_transaction(COUNTS_TABLE, txn):
        return
    kept = store.read(COUNTS_TABLE).join(changed.select(*KEYS), KEYS, "left_anti")
    store.replace(COUNTS_TABLE, kept.unionByName(changed.select(*COUNTS_SCHEMA.fieldNames())), txn=txn)


def stream_outcomes(spark: SparkSession, source: str, location: str | None = None,
                    checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                    progress: Progress | None = None, spread: int | None = None) -> TableStore:
    """Run the monitor over everything landed so far; returns the store holding the counts."""
    base = location or fresh_dir(spark, "outcome-monitor")
    store = TableStore(spark, base)
    store.create(COUNTS_TABLE, COUNTS_SCHEMA)
    counts = hourly_outcomes(file_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger, spread))
    checkpoint = checkpoint or f"{base}/_checkpoint"
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(idempotent_batches(checkpoint, lambda b, t: upsert_counts(store, b, t), progress))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return store
