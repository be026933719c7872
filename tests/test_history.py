"""Outages, renumbered variables, place names over time and corrected facts."""
from itertools import product

import numpy as np
import pytest
from arealens.plans import collect, facts, load
from arealens.schema import METRICS
from arealens.sources.warehouse import open_warehouse
from tests.conftest import assert_matches_sql, assert_same_rows


def test_outages_agree_with_sql(spark, root, duck):
    assert_matches_sql(collect.service_outages(spark, root), duck, collect.SERVICE_OUTAGES_SQL)


def test_predecessors_of_variables_by_brute_force(spark, root):
    """The raw text of every chosen answer, correlated code by code with the survey year before."""
    from arealens.functions.numeric import clean_number

    chosen = collect.latest_responses(spark, root).where("outcome = 'ok'").select("response_id")
    codes = sorted({(r.endpoint, r.code) for r in spark.read.parquet(f"{root}/metric_catalog.parquet").collect()})
    records = collect.decode_responses(spark, root).join(chosen, "response_id").selectExpr("area_code", "year", "endpoint", "explode(record) AS (code, text)")
    values = {}
    for r in records.select("area_code", "year", "endpoint", "code", clean_number("text").alias("v")).where("v IS NOT NULL").collect():
        values.setdefault((r.endpoint, r.code, r.year), {})[r.area_code] = r.v
    years = sorted(r.year for r in spark.read.parquet(f"{root}/survey_responses.parquet").select("year").distinct().collect())
    want = {}
    for (endpoint, code), (before, year) in product(codes, zip(years, years[1:])):
        now, best = values.get((endpoint, code, year)), []
        if now:
            for e, other in codes:
                then = values.get((endpoint, other, before), {}) if e == endpoint else {}
                both = sorted(set(now) & set(then))
                a, b = [now[k] for k in both], [then[k] for k in both]
                if len(both) >= 10 and len(set(a)) > 1 and len(set(b)) > 1:
                    best.append((round(-np.corrcoef(a, b)[0, 1], 8), other, len(both)))
            want[endpoint, code, year] = (before, *(min(best)[1:] if best else (None, None)), -min(best)[0] if best else None)
    got = {(r.endpoint, r.code, r.year): (r.prev_year, r.prev_code, r.areas, r.correlation and round(r.correlation, 8)) for r in collect.renumbered_variables(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (*start, correlation) in want.items():
        assert got[key][:3] == tuple(start) and got[key][3] == (None if correlation is None else pytest.approx(correlation, abs=1e-7))


def test_place_names_over_time(spark, root, duck, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    assert_matches_sql(load.area_dim_history(spark, root, warehouse), duck, load.AREA_DIM_HISTORY_SQL)
    assert open_warehouse(spark, root, warehouse).exists("area_history")


def test_corrected_facts_agree_with_their_source(spark, root, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    before = {r.fact_id: r for r in facts.facts(spark, root).collect()}
    issues = facts.reconcile_facts(spark, root).where("issue IN ('missing', 'different')").collect()
    got = load.correct_facts(spark, root, warehouse)
    rows = {r.fact_id: r for r in got.collect()}
    store = open_warehouse(spark, root, warehouse)
    assert_same_rows(store.read("socio_facts").collect(), got.drop("corrected").collect())
    assert_same_rows(store.read("fact_corrections").collect(), [(r.fact_id, r.metric, r.stored_value, r.collected_value) for r in issues])
    wanted = {(r.fact_id, r.metric): r.collected_value for r in issues}
    assert issues and rows.keys() == before.keys()
    for i, r in rows.items():
        assert [r[m] for m in METRICS] == [wanted.get((i, m), before[i][m]) for m in METRICS]
        assert r.corrected == sum((i, m) in wanted for m in METRICS)
    assert load.correct_facts(spark, root, warehouse).where("corrected > 0").count() == 0
    assert store.read("fact_corrections").count() == len(issues)
