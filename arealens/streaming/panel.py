"""Streaming collection: the clean panel kept current by upserts per area and year.

Responses are read as a stream of landed files. Each is classified, its
metrics named through the catalog and cleaned, map-side. A streaming
aggregation keeps, per (area, year), the best subject and profile response
as ``max(struct(is_ok, fetched_at, response_id, ...))`` in the state store:
a late row replaces the kept one only if it wins the same rule as the batch
job, and a row landed twice changes nothing, so the state needs no
watermark and drops nothing. In update mode each micro-batch emits only
the (area, year) keys whose choice changed; the sink upserts those rows
into the panel table and adds the grid rows that new areas or years call
for, in one atomic commit tagged with the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.operators import collect as C
from arealens.schema import PANEL_SCHEMA, RESPONSE_SCHEMA
from arealens.session import bounded_values, fresh_dir
from arealens.sources.store import TableStore
from arealens.streaming.common import Progress, file_stream, idempotent_batches, run_available

PANEL_TABLE = "panel"
KEYS = ["area_code", "year"]
BUCKET = "bucket"
DEFAULT_BUCKETS = 16
#: A panel with more rows than this in the average bucket is split into twice as many.
ROWS_PER_BUCKET = 1_000_000


def bucket_of(area: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(area), F.lit(buckets)).cast("int")


def panel_choices(responses: DataFrame, catalog: C.Catalog) -> DataFrame:
    """Per (area, year), the chosen subject and profile responses with cleaned metrics."""
    return C.choose_per_area_year(C.map_variables(C.classify(responses), catalog))


def _panel_rows(choices: DataFrame) -> DataFrame:
    """Panel rows for the keys present in ``choices`` (no grid filling)."""
    return C.panel_columns(choices)


def _fill_grid(panel: DataFrame, years: list[int]) -> DataFrame:
    """Rows for (area, year) pairs of the grid that the panel lacks, all 'missing'."""
    grid = panel.select("area_code").distinct().withColumn(
        "year", F.explode(F.array(*[F.lit(y) for y in years]).cast("array<int>")))
    absent = grid.join(panel.select(*KEYS), KEYS, "left_anti")
    filler = [F.lit(None).cast(f.dataType).alias(f.name) for f in PANEL_SCHEMA.fields
              if f.name not in KEYS + ["subject_outcome", "profile_outcome"]]
    return absent.select(*KEYS, *filler, F.lit("missing").alias("subject_outcome"),
                         F.lit("missing").alias("profile_outcome"))


def upsert_panel(store: TableStore, changed: DataFrame, txn: str,
                 buckets: int = DEFAULT_BUCKETS, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Replace the panel rows of the changed keys and fill the grid, in one commit.

    Only the buckets holding changed areas are read and rewritten, unless
    the batch brings a new survey year or the panel has outgrown its buckets.
    The table keeps their number: ``buckets`` counts for the first commit only,
    later ones double the number whenever the panel needs it.
    """
    if store.has_transaction(PANEL_TABLE, txn):
        return
    known_years = store.meta(PANEL_TABLE).get("years", [])
    stored = buckets = store.meta(PANEL_TABLE).get("buckets", buckets)
    rows_stored = store.read(PANEL_TABLE).count()  # read from the files' footers
    while rows_stored > buckets * rows_per_bucket:
        buckets *= 2
    batch_years = bounded_values(changed, "year", C.MAX_YEARS)
    if batch_years is None:
        raise ValueError(f"more than {C.MAX_YEARS} distinct survey years")
    years = sorted(set(known_years) | set(batch_years))
    if set(years) != set(known_years) or buckets != stored:
        touched = list(range(buckets))
    else:
        touched = bounded_values(changed.select(bucket_of(F.col("area_code"), buckets).alias(BUCKET)),
                                 BUCKET, buckets)
    updates = _panel_rows(changed)
    old = store.read_buckets(PANEL_TABLE, BUCKET, touched)
    kept = old.join(changed.select(*KEYS), KEYS, "left_anti")
    merged = kept.unionByName(updates)
    rows = merged.unionByName(_fill_grid(merged, years))
    store.replace_buckets(PANEL_TABLE, rows.withColumn(BUCKET, bucket_of(F.col("area_code"), buckets)),
                          BUCKET, touched, txn=txn, meta={"years": years, "buckets": buckets})


def start_panel_stream(spark: SparkSession, source: str, catalog: C.Catalog, store: TableStore,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       progress: Progress | None = None, spread: int | None = None,
                       buckets: int = DEFAULT_BUCKETS):
    """Start the streaming upsert of the panel; returns the running query.

    ``buckets`` sets how finely a new panel table is split for upserts; the
    number grows with the panel.
    """
    store.create(PANEL_TABLE, PANEL_SCHEMA)
    responses = file_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger, spread)
    choices = panel_choices(responses, catalog)

    def handle(batch: DataFrame, txn: str) -> None:
        upsert_panel(store, batch, txn, buckets)

    return (
        choices.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(idempotent_batches(checkpoint, handle, progress))
        .trigger(availableNow=True)
        .start()
    )


def stream_panel(spark: SparkSession, source: str, catalog: C.Catalog, location: str | None = None,
                 checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                 progress: Progress | None = None, spread: int | None = None,
                 buckets: int = DEFAULT_BUCKETS) -> TableStore:
    """Run the panel stream over everything landed so far; returns the store holding the panel.

    Restarting with the same ``location`` and ``checkpoint`` resumes where the
    last run stopped, without losing or repeating a batch.
    """
    base = location or fresh_dir(spark, "panel-stream")
    store = TableStore(spark, base)
    query = start_panel_stream(spark, source, catalog, store, checkpoint or f"{base}/_checkpoint",
                               max_files_per_trigger=max_files_per_trigger, progress=progress,
                               spread=spread, buckets=buckets)
    run_available(query)
    return store
