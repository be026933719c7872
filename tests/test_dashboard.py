"""Dashboard datasets against their reference SQL, and the manual-order and scale rules."""

import pytest

from arealens.plans import dashboard as P
from tests.conftest import assert_matches_sql

CASES = [
    (P.view_area_comparison, P.VIEW_AREA_COMPARISON_SQL),
    (P.view_demographics, P.VIEW_DEMOGRAPHICS_SQL),
    (P.view_hardship, P.VIEW_HARDSHIP_SQL),
    (P.view_hardship_map, P.VIEW_HARDSHIP_MAP_SQL),
    (P.view_income, P.VIEW_INCOME_SQL),
    (P.view_poverty_series, P.VIEW_POVERTY_SERIES_SQL),
    (P.view_poverty_unemployment, P.VIEW_POVERTY_UNEMPLOYMENT_SQL),
    (P.view_rent_burden, P.VIEW_RENT_BURDEN_SQL),
    (P.view_heatmap, P.VIEW_HEATMAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_sql(spark, root, duck, job, sql):
    assert_matches_sql(job(spark, root), duck, sql)


def test_manual_order_positions(spark, root):
    codes = [r[0] for r in P.view_income(spark, root).where("area_code is not null").limit(3).collect()]
    order = [codes[2], "no-such-area", codes[0]]
    rows = P.view_hardship(spark, root, order=order).collect()
    placed = {r["area_code"]: r["position"] for r in rows if r["position"] is not None}
    assert placed == {codes[2]: 1, codes[0]: 3}
    assert [r["area_code"] for r in rows[:2]] == [codes[2], codes[0]]


def test_heatmap_scale_spans_zero_to_one(spark, root):
    scaled = [r["scaled"] for r in P.view_heatmap(spark, root).collect() if r["scaled"] is not None]
    assert min(scaled) == 0.0 and max(scaled) == 1.0


def test_filter_measures_keeps_listed(spark, root):
    from arealens.operators.values import filter_measures, to_long
    from arealens.sources.tables import facts

    long = to_long(facts(spark, root), ["fact_id"])
    kept = filter_measures(long, ["poverty_rate", "snap_rate"])
    assert {r[0] for r in kept.select("measure").distinct().collect()} == {"poverty_rate", "snap_rate"}
    assert kept.count() == 2 * facts(spark, root).count()


def test_heatmap_of_chosen_measures(spark, root):
    kept = P.view_heatmap(spark, root, measures=["poverty_rate", "uninsured_rate"]).collect()
    assert {r["measure"] for r in kept} == {"poverty_rate", "uninsured_rate"}
    scaled = [r["scaled"] for r in kept if r["scaled"] is not None]
    assert min(scaled) == 0.0 and max(scaled) == 1.0
