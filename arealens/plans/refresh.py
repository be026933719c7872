"""The whole refresh: collect, load, and refresh the dashboard extract, in that order."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.functions import numeric as N
from arealens.operators import collect as C
from arealens.operators import facts as FO
from arealens.operators import load as L
from arealens.operators.positions import with_positions
from arealens.plans.collect import catalog, collect_panel
from arealens.plans.load import _max_fact_id, _merge_area, _merge_year, load_lines, refresh_snapshot
from arealens.schema import PANEL_LINE_SCHEMA, PANEL_SCHEMA
from arealens.sources.csvpanel import read_csv, write_csv
from arealens.sources.fetch import land_responses
from arealens.sources.store import TableStore
from arealens.sources.tables import read_table
from arealens.sources.warehouse import open_warehouse

log = logging.getLogger(__name__)

_TEXT_PANEL = T.StructType([T.StructField(f.name, T.StringType(), True) for f in PANEL_SCHEMA.fields])


def staged_lines(spark: SparkSession, panel_csv: str, batch_id: int) -> DataFrame:
    """The text lines of a written panel CSV as one staged batch (header is line 1).

    Lines are numbered 2, 3, ... in (area, year) order without gaps.
    """
    text = read_csv(spark, panel_csv, _TEXT_PANEL)
    numbered = with_positions(text, ["area_code", "year"], name="line_no", start=1)
    return numbered.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.col("line_no").cast("int").alias("line_no"),
        *[c for c in PANEL_LINE_SCHEMA.fieldNames() if c not in ("batch_id", "line_no")],
    )


def fresh_staging(store: TableStore) -> str:
    """A new folder of the warehouse for one run's panel."""
    return f"{store.location}/staging/panel-{uuid.uuid4().hex[:12]}"


def refresh_reports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Land the answers in the warehouse, collect, load, and report from the loaded tables.

    Returns every fact row, old and new, with place names, survey label, rent
    burden and hardship.
    """
    store = open_warehouse(spark, root, warehouse)
    land_responses(read_table(spark, root, "survey_responses"), store)
    path = fresh_staging(store)
    rows = write_csv(C.collect_panel(store.read("survey_responses"), catalog(spark, root)), path)
    new = L.fact_rows_from_panel(read_csv(spark, path, PANEL_SCHEMA), _max_fact_id(store))
    store.append("socio_facts", new)
    log.info("refresh: loaded %d panel rows", rows)
    _merge_area(store, spark, root)
    _merge_year(store, spark, root)
    places = FO.star_join(store.read("socio_facts"), store.read("area_dim"), store.read("year_dim"))
    return places.withColumns({"rent_burden_pct": N.rent_burden(), "hardship_index": N.hardship_five()})


def end_to_end_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Collect the responses into a staging CSV, load it as a new batch, refresh the extract.

    Returns the refreshed extract. The new batch is numbered after the
    largest staged batch id; dimensions are merged from their feeds first.
    """
    store = open_warehouse(spark, root, warehouse)
    panel_path = fresh_staging(store)
    collect_panel(spark, root, out=panel_path)
    last = read_table(spark, root, "panel_batches").agg(F.max("batch_id")).first()[0]
    batch = int(last or 0) + 1
    lines = staged_lines(spark, panel_path, batch)
    log.info("refresh: staged the collected panel as batch %d", batch)
    _merge_area(store, spark, root)
    _merge_year(store, spark, root)
    load_lines(store, lines, contiguous_batch=True)
    return refresh_snapshot(store)
