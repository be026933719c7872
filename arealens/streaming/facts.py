"""Streaming fact load: staged files picked up as they arrive, each line appended once.

The file source's checkpoint records which files each micro-batch took, so
a restart neither skips nor re-reads a file. A micro-batch is numbered
after the largest fact id so far and appended in one commit tagged with the
batch id; a batch replayed after a failure finds its tag and is skipped.
The appended files also carry ``batch_id`` and ``line_no`` beside the fact
columns, so every fact row can be traced to its staged line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.operators import load as L
from arealens.operators.positions import with_positions
from arealens.schema import FACT_SCHEMA, PANEL_LINE_SCHEMA
from arealens.session import fresh_dir
from arealens.sources.store import TableStore
from arealens.streaming.common import Progress, file_stream, idempotent_batches, run_available

LINEAGE = ["batch_id", "line_no"]
TRACED_FACT_SCHEMA = T.StructType(
    FACT_SCHEMA.fields
    + [T.StructField("batch_id", T.LongType(), True), T.StructField("line_no", T.IntegerType(), True)]
)


def append_lines(store: TableStore, lines: DataFrame, txn: str) -> None:
    """Append one micro-batch of staged lines as facts, exactly once per tag."""
    if store.has_transaction("socio_facts", txn):
        return
    start = store.greatest("socio_facts", "fact_id") or 0
    rows = L.fact_rows_from_lines(lines)
    numbered = with_positions(rows, LINEAGE, name="fact_id", start=start)
    store.append("socio_facts", numbered, txn=txn, extra=LINEAGE)


def stream_facts(spark: SparkSession, source: str, store: TableStore, checkpoint: str | None = None,
                 max_files_per_trigger: int | None = None, progress: Progress | None = None) -> DataFrame:
    """Load every staged file landed so far; returns the fact rows this stream appended.

    Each trigger takes all files that arrived since the last one, unless
    ``max_files_per_trigger`` bounds it; a micro-batch has a fixed cost (one
    id scan, one numbering, one commit), so larger batches load faster.
    """
    lines = file_stream(spark, source, PANEL_LINE_SCHEMA, max_files_per_trigger)
    checkpoint = checkpoint or fresh_dir(spark, "fact-stream-checkpoint")
    query = (
        lines.writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(idempotent_batches(checkpoint, lambda b, t: append_lines(store, b, t), progress))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return store.read("socio_facts", TRACED_FACT_SCHEMA).where(F.col("batch_id").isNotNull())
