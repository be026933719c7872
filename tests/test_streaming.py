"""Streaming jobs equal their batch forms, also after stops and restarts."""

import pytest

from arealens.plans import collect as PC
from arealens.plans import streams as PS
from arealens.schema import PANEL_SCHEMA
from arealens.sources.store import TableStore
from arealens.sources.tables import read_table
from arealens.streaming.facts import TRACED_FACT_SCHEMA, stream_facts
from arealens.streaming.monitor import COUNTS_TABLE, hourly_outcomes, stream_outcomes
from arealens.streaming.panel import PANEL_TABLE, stream_panel
from arealens.sources.warehouse import open_warehouse
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def landing(spark, root, tmp_path_factory):
    """The responses split into several files, landed one after another."""
    path = str(tmp_path_factory.mktemp("landing") / "responses")
    read_table(spark, root, "survey_responses").repartition(4, "run_id").write.parquet(path)
    return path


@pytest.fixture(scope="module")
def batch_panel(spark, root):
    return PC.build_panel(spark, root).collect()


def test_panel_stream_equals_batch(spark, root, landing, batch_panel, tmp_path):
    store = stream_panel(spark, landing, PC.catalog(spark, root), location=str(tmp_path / "s"),
                         max_files_per_trigger=1)
    assert store.current(PANEL_TABLE)["number"] >= 2
    assert_same_rows(store.read(PANEL_TABLE).collect(), batch_panel)


class Stop(Exception):
    pass


@pytest.mark.parametrize("stage,batch", [("start", 2), ("committed", 1)])
def test_resume_collect_after_stop(spark, root, landing, batch_panel, tmp_path, stage, batch):
    location = str(tmp_path / "collect")
    fired = []

    def stop_once(s, b):
        if (s, b) == (stage, batch) and not fired:
            fired.append(b)
            raise Stop(f"stopped at {s} of batch {b}")

    with pytest.raises(Exception):
        PS.resume_collect(spark, root, location=location, source=landing, max_files_per_trigger=1,
                          progress=stop_once)
    assert fired
    resumed = PS.resume_collect(spark, root, location=location, source=landing, max_files_per_trigger=1)
    assert_same_rows(resumed.collect(), batch_panel)
    assert resumed.schema == PANEL_SCHEMA


def test_outcome_monitor_equals_batch(spark, root, landing, tmp_path):
    store = stream_outcomes(spark, landing, location=str(tmp_path / "m"), max_files_per_trigger=1)
    want = hourly_outcomes(read_table(spark, root, "survey_responses")).collect()
    assert_same_rows(store.read(COUNTS_TABLE).collect(), want)


def test_fact_stream_loads_each_file_once(spark, root, tmp_path):
    staged = str(tmp_path / "staged")
    lines = read_table(spark, root, "panel_batches")
    lines.repartition("batch_id").write.partitionBy("batch_id").parquet(staged + "_parts")
    # One file per batch, as the collector drops them.
    for row in lines.select("batch_id").distinct().collect():
        (spark.read.parquet(f"{staged}_parts/batch_id={row[0]}")
         .selectExpr(f"CAST({row[0]} AS BIGINT) AS batch_id", "*")
         .select(*lines.columns).coalesce(1).write.parquet(f"{staged}/b{row[0]}"))
    store = open_warehouse(spark, root, str(tmp_path / "wh"))
    before = store.read("socio_facts").agg({"fact_id": "max"}).first()[0]
    checkpoint = str(tmp_path / "ck")
    loaded = stream_facts(spark, staged + "/*", store, checkpoint, max_files_per_trigger=2)
    rows = loaded.collect()
    assert len(rows) == lines.count()
    ids = [r["fact_id"] for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > before
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_id"], []).append((r["line_no"], r["fact_id"]))
    for pairs in by_batch.values():
        pairs.sort()
        assert [f for _, f in pairs] == sorted(f for _, f in pairs)
    again = stream_facts(spark, staged + "/*", store, checkpoint, max_files_per_trigger=2)
    assert again.count() == len(rows)
    assert store.read("socio_facts", TRACED_FACT_SCHEMA).count() == store.read("socio_facts").count()


def test_stream_jobs_on_table_files(spark, root, tmp_path, batch_panel):
    assert_same_rows(PS.stream_panel_upsert(spark, root, str(tmp_path / "p")).collect(), batch_panel)
    store = TableStore(spark, str(tmp_path / "p"))
    assert store.exists(PANEL_TABLE)


def test_upsert_rewrites_only_touched_buckets(spark, root, tmp_path):
    from pyspark.sql import functions as F

    from arealens.schema import PANEL_SCHEMA
    from arealens.streaming.panel import BUCKET, panel_choices, upsert_panel

    responses = read_table(spark, root, "survey_responses")
    choices = panel_choices(responses, PC.catalog(spark, root))
    store = TableStore(spark, str(tmp_path / "b"))
    store.create(PANEL_TABLE, PANEL_SCHEMA)
    upsert_panel(store, choices, "first", buckets=8)
    before = set(store.current(PANEL_TABLE)["paths"])
    one_area = choices.where(F.col("area_code") == choices.first()["area_code"])
    upsert_panel(store, one_area, "second", buckets=8)
    after = set(store.current(PANEL_TABLE)["paths"])
    assert len(before - after) == 1 and len(after - before) == 1
    assert all(p.rsplit("/", 1)[-1].startswith(BUCKET + "=") for p in after)
    upsert_panel(store, one_area, "second", buckets=8)
    assert set(store.current(PANEL_TABLE)["paths"]) == after


def test_a_restart_with_another_bucket_count_repeats_no_key(spark, root, tmp_path):
    from arealens.schema import PANEL_SCHEMA
    from arealens.streaming.panel import panel_choices, upsert_panel

    choices = panel_choices(read_table(spark, root, "survey_responses"), PC.catalog(spark, root))
    store = TableStore(spark, str(tmp_path / "b"))
    store.create(PANEL_TABLE, PANEL_SCHEMA)
    upsert_panel(store, choices, "first", buckets=4)
    upsert_panel(store, choices, "second", buckets=9)
    panel = store.read(PANEL_TABLE)
    assert panel.count() == panel.select("area_code", "year").distinct().count()


def test_buckets_grow_with_the_panel(spark, root, tmp_path, batch_panel):
    from arealens.streaming.panel import panel_choices, upsert_panel

    choices = panel_choices(read_table(spark, root, "survey_responses"), PC.catalog(spark, root))
    store = TableStore(spark, str(tmp_path / "b"))
    store.create(PANEL_TABLE, PANEL_SCHEMA)
    upsert_panel(store, choices, "first", buckets=2)
    assert store.meta(PANEL_TABLE)["buckets"] == 2
    one_area = choices.where(choices["area_code"] == choices.first()["area_code"])
    upsert_panel(store, one_area, "second", rows_per_bucket=len(batch_panel) // 7)
    assert store.meta(PANEL_TABLE)["buckets"] == 8 and len(store.current(PANEL_TABLE)["paths"]) == 8
    assert_same_rows(store.read(PANEL_TABLE).collect(), batch_panel)
    upsert_panel(store, one_area, "third")
    assert store.meta(PANEL_TABLE)["buckets"] == 8
    assert_same_rows(store.read(PANEL_TABLE).collect(), batch_panel)
