"""Fact-level jobs against their reference SQL, and the approximate profile's bound."""

import pytest

from arealens.plans import facts as P
from tests.conftest import assert_matches_sql

CASES = [
    (P.derived_metrics, P.DERIVED_METRICS_SQL),
    (P.shares_total_check, P.SHARES_TOTAL_CHECK_SQL),
    (P.completeness_report, P.COMPLETENESS_REPORT_SQL),
    (P.mask_benchmark_area, P.MASK_BENCHMARK_AREA_SQL),
    (P.long_measures, P.LONG_MEASURES_SQL),
    (P.scale_per_measure, P.SCALE_PER_MEASURE_SQL),
    (P.scale_shared, P.SCALE_SHARED_SQL),
    (P.cumulative_shares, P.CUMULATIVE_SHARES_SQL),
    (P.profile_columns, P.PROFILE_COLUMNS_SQL),
    (P.star_join, P.STAR_JOIN_SQL),
    (P.fact_key_violations, P.FACT_KEY_VIOLATIONS_SQL),
    (P.dim_key_violations, P.DIM_KEY_VIOLATIONS_SQL),
    (P.cohort_summary, P.COHORT_SUMMARY_SQL),
    (P.benchmark_gap, P.BENCHMARK_GAP_SQL),
    (P.benchmark_gap_trend, P.BENCHMARK_GAP_TREND_SQL),
    (P.benchmark_gap_all_metrics, P.BENCHMARK_GAP_ALL_METRICS_SQL),
    (P.table_row_counts, P.TABLE_ROW_COUNTS_SQL),
    (P.gap_widening_areas, P.GAP_WIDENING_AREAS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_fact_job_matches_sql(spark, root, duck, job, sql):
    assert_matches_sql(job(spark, root), duck, sql)


def test_profile_approx_within_five_percent(spark, root, duck):
    exact = dict(duck.sql(P.PROFILE_COLUMNS_SQL).fetchall())
    approx = {r[0]: r[1] for r in P.profile_columns_approx(spark, root).collect()}
    assert set(approx) == set(exact)
    for name, value in exact.items():
        assert abs(approx[name] - value) <= 0.05 * value, name
