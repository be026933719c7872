"""Streaming jobs and the resumable collection, run over everything landed so far.

Each job reads its input folder's table as a file stream (a landing folder
in production), runs with ``availableNow`` to completion and returns the
result table. Output and checkpoint go to new folders under the shared
folder unless given; reusing them resumes a stopped run.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from arealens.plans.collect import catalog
from arealens.schema import PANEL_SCHEMA
from arealens.session import fresh_dir
from arealens.sources.csvpanel import read_csv, write_csv
from arealens.sources.tables import read_table, table_path
from arealens.sources.warehouse import open_warehouse
from arealens.streaming.common import Progress
from arealens.streaming.counties import SUMMARY, stream_counties
from arealens.streaming.facts import stream_facts
from arealens.streaming.monitor import COUNTS_TABLE, stream_outcomes
from arealens.streaming.panel import PANEL_TABLE, stream_panel

log = logging.getLogger(__name__)


def landing_glob(root: str, name: str) -> str:
    """A glob naming one table's files, usable as a file-stream source."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def stream_outcome_monitor(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Streaming count of landed responses per fetch hour, endpoint and outcome."""
    store = stream_outcomes(spark, landing_glob(root, "survey_responses"), location,
                            spread=_cores(spark))
    return store.read(COUNTS_TABLE)


def stream_panel_upsert(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Streaming collection: the panel kept current by upserts per area and year."""
    store = stream_panel(spark, landing_glob(root, "survey_responses"), catalog(spark, root), location,
                         spread=_cores(spark))
    return store.read(PANEL_TABLE)


def stream_county_summary(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """County figures for every year and metric, kept current while survey answers arrive."""
    store = stream_counties(spark, landing_glob(root, "survey_responses"), catalog(spark, root), read_table(spark, root, "area_dim"), location,
                            spread=_cores(spark))
    return store.read(SUMMARY)


def stream_load_facts(spark: SparkSession, root: str, warehouse: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Streaming fact load: staged files appended once each to the fact table."""
    store = open_warehouse(spark, root, warehouse)
    return stream_facts(spark, landing_glob(root, "panel_batches"), store, checkpoint)


def _publish_csv(spark: SparkSession, df: DataFrame, out: str) -> int:
    """Write CSV to a hidden sibling folder, then rename it into place in one step."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(out)
    fs = target.getFileSystem(conf)
    staging = f"{out.rstrip('/')}.tmp-{uuid.uuid4().hex[:12]}"
    rows = write_csv(df, staging)
    if fs.exists(target):
        raise FileExistsError(f"{out} already holds a published panel")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise RuntimeError(f"could not publish {staging} as {out}")
    return rows


def resume_collect(spark: SparkSession, root: str, location: str | None = None,
                   source: str | None = None, max_files_per_trigger: int | None = None,
                   progress: Progress | None = None) -> DataFrame:
    """Collection that survives stops: restart with the same ``location`` to resume.

    Progress is durable: the stream's checkpoint records the files taken and
    the state of every (area, year) choice, and each micro-batch's panel
    upsert commits once under its batch tag. The staging CSV is written to a
    hidden folder and renamed into place, so a stop never leaves a partial
    panel visible. The result equals ``collect_panel``.
    """
    base = location or fresh_dir(spark, "collect")
    store = stream_panel(spark, source or landing_glob(root, "survey_responses"), catalog(spark, root),
                         location=f"{base}/state", checkpoint=f"{base}/checkpoint",
                         max_files_per_trigger=max_files_per_trigger, progress=progress,
                         spread=None if source else _cores(spark))
    version = store.current(PANEL_TABLE)["number"]
    out = f"{base}/panel-v{version}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        rows = _publish_csv(spark, store.read(PANEL_TABLE), out)
        log.info("resume_collect published %d panel rows at %s", rows, out)
    return read_csv(spark, out, PANEL_SCHEMA)
