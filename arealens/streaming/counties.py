"""County figures kept current while survey answers arrive, are corrected or lose values.

The stream keeps the best answer per area and year, as the panel stream does,
and emits the areas whose choice changed. Their values replace the stored ones
in a table that is split by county; only the counties of changed areas are then
summed up anew, so their least and greatest values also stay right when the
area that held them is corrected. Both steps give the same when repeated, so a
batch that was stopped half-way can run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.operators import collect as C
from arealens.operators.values import to_long
from arealens.schema import METRICS, RESPONSE_SCHEMA
from arealens.session import bounded_values, fresh_dir
from arealens.sources.store import TableStore
from arealens.streaming.common import Progress, file_stream, idempotent_batches, run_available
from arealens.streaming.panel import BUCKET, panel_choices

VALUES, SUMMARY = "county_values", "county_summary"
PLACE = ["state", "county"]
VALUES_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in (*PLACE, "area_code")], T.StructField("year", T.IntegerType()),
                              *[T.StructField(m, T.DoubleType()) for m in METRICS]])
SUMMARY_SCHEMA = "state string, county string, year int, metric string, areas long, mean_value double, min_value double, max_value double"


def county_figures(values: DataFrame, years: list[int]) -> DataFrame:
    """Areas with a value and their mean, least and greatest value, for each county, year and metric, also where there is none."""
    found = to_long(values, [*PLACE, "year"], METRICS, "metric", "value").groupBy(*PLACE, "year", "metric").agg(
        F.count("value").alias("areas"), F.avg("value").alias("mean_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    every = values.select(*PLACE).distinct()
    for name, each in (("year", years), ("metric", METRICS)):
        every = every.withColumn(name, F.explode(F.array(*map(F.lit, each))))
    return every.join(found, [*PLACE, "year", "metric"], "left").na.fill(0, ["areas"])


def update_counties(store: TableStore, changed: DataFrame, area_dim: DataFrame, txn: str, buckets: int) -> None:
    """Store the changed areas' values and bring the figures of their counties up to date."""
    bucket = F.pmod(F.xxhash64(*PLACE), F.lit(buckets)).cast("int")
    known = set(store.meta(SUMMARY).get("years", []))
    years = sorted(known | set(bounded_values(changed, "year", C.MAX_YEARS) or []))
    rows = C.panel_columns(changed).join(area_dim.select("area_code", *PLACE), "area_code").withColumn(BUCKET, bucket)
    rows = rows.select(*VALUES_SCHEMA.fieldNames(), BUCKET).checkpoint()
    touched = bounded_values(rows, BUCKET, buckets)
    if touched and not store.has_transaction(VALUES, txn):
        kept = store.read_buckets(VALUES, BUCKET, touched).join(rows.select("area_code", "year"), ["area_code", "year"], "left_anti")
        store.replace_buckets(VALUES, kept.withColumn(BUCKET, bucket).unionByName(rows), BUCKET, touched, txn=txn)
    renewed = touched if set(years) == known else list(range(buckets))  # every county has a row for a new year
    if renewed:
        figures = county_figures(store.read_buckets(VALUES, BUCKET, renewed), years).withColumn(BUCKET, bucket)
        store.replace_buckets(SUMMARY, figures, BUCKET, renewed, txn=txn, meta={"years": years})


def stream_counties(spark: SparkSession, source: str, catalog: C.Catalog, area_dim: DataFrame, location: str | None = None,
                    max_files_per_trigger: int | None = None, progress: Progress | None = None, spread: int | None = None, buckets: int = 16) -> TableStore:
    """Run the stream over everything landed so far; returns the store with the summary.

    Restarting with the same ``location`` resumes where the last run stopped.
    The first run fixes ``buckets``, how finely the tables are split by county.
    """
    base = location or fresh_dir(spark, "county-stream")
    store, checkpoint = TableStore(spark, base), f"{base}/_checkpoint"
    store.create(VALUES, VALUES_SCHEMA)
    store.create(SUMMARY, spark.createDataFrame([], SUMMARY_SCHEMA).schema, meta={"buckets": buckets})
    buckets = store.meta(SUMMARY)["buckets"]
    choices = panel_choices(file_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger, spread), catalog)

    def handle(batch: DataFrame, txn: str) -> None:
        update_counties(store, batch, area_dim, txn, buckets)

    query = choices.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        idempotent_batches(checkpoint, handle, progress)).trigger(availableNow=True).start()
    run_available(query)
    return store
