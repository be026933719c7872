"""Load jobs against their reference SQL, plus idempotence and atomic replacement."""

import pytest

from arealens.plans import load as P
from arealens.sources.warehouse import open_warehouse
from tests.conftest import assert_matches_sql, assert_same_rows


@pytest.fixture()
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


def test_merge_area_dim(spark, root, duck, warehouse):
    merged = P.merge_area_dim(spark, root, warehouse)
    assert_matches_sql(merged, duck, P.MERGE_AREA_DIM_SQL)
    again = P.merge_area_dim(spark, root, warehouse)
    assert_same_rows(again.collect(), merged.collect())


def test_merge_year_dim(spark, root, duck, warehouse):
    merged = P.merge_year_dim(spark, root, warehouse)
    assert_matches_sql(merged, duck, P.MERGE_YEAR_DIM_SQL)
    assert_same_rows(P.merge_year_dim(spark, root, warehouse).collect(), merged.collect())


def test_load_star_schema(spark, root, duck, warehouse):
    loaded = P.load_star_schema(spark, root, warehouse)
    assert_matches_sql(loaded, duck, P.LOAD_STAR_SCHEMA_SQL)
    store = open_warehouse(spark, root, warehouse)
    before = duck.sql("SELECT COUNT(*) FROM socio_facts").fetchall()[0][0]
    assert store.read("socio_facts").count() == before + loaded.count()
    assert_matches_sql(store.read("area_dim"), duck, P.MERGE_AREA_DIM_SQL)


def test_largest_id_comes_from_file_footers(spark, root, duck, warehouse):
    store = open_warehouse(spark, root, warehouse)
    assert store.greatest("socio_facts", "fact_id") == duck.sql("SELECT MAX(fact_id) FROM socio_facts").fetchall()[0][0]
    plan = store.footer_maximum("socio_facts", "fact_id")._jdf.queryExecution().toString()
    assert "PushedAggregation: [MAX(fact_id)]" in plan
    loaded = P.load_star_schema(spark, root, warehouse)
    assert store.greatest("socio_facts", "fact_id") == max(r.fact_id for r in loaded.collect())
    store.create("empty", store.schema("socio_facts"))
    assert store.greatest("empty", "fact_id") is None
    store.append("empty", loaded.limit(0))
    assert store.greatest("empty", "fact_id") is None


def test_skip_existing_is_idempotent(spark, root, duck, warehouse):
    loaded = P.load_facts_skip_existing(spark, root, warehouse)
    assert_matches_sql(loaded, duck, P.LOAD_FACTS_SKIP_EXISTING_SQL)
    assert P.load_facts_skip_existing(spark, root, warehouse).count() == 0


def test_refresh_extract_and_profile(spark, root, duck, warehouse):
    extract = P.refresh_extract(spark, root, warehouse)
    assert_matches_sql(extract, duck, P.FACT_TABLE_SQL)
    store = open_warehouse(spark, root, warehouse)
    assert store.meta("extract_profile")["extract_rows"] == extract.count()
    assert store.read("extract_profile").count() == 14


def test_csv_roundtrip_keeps_everything(spark, root, duck, tmp_path):
    assert_matches_sql(P.panel_csv_roundtrip(spark, root, str(tmp_path / "csv")), duck, P.FACT_TABLE_SQL)


def test_dedupe_facts(spark, root, duck, warehouse):
    assert_matches_sql(P.dedupe_facts(spark, root, warehouse), duck, P.DEDUPE_FACTS_SQL)


def test_insert_only_merge_operator(spark, root, duck):
    from arealens.operators.load import insert_only_merge
    from arealens.sources.tables import read_table

    merged = insert_only_merge(read_table(spark, root, "area_dim"), read_table(spark, root, "area_feed"),
                               "area_code", "feed_seq", P.AREA_COLUMNS)
    assert_matches_sql(merged, duck, P.MERGE_AREA_DIM_SQL)
