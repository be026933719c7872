"""The eight analysis reports against their reference SQL, and their row order."""

import pytest

from arealens.plans import reports as P
from tests.conftest import assert_matches_sql

CASES = [
    (P.income_snapshot, P.INCOME_SNAPSHOT_SQL),
    (P.deprivation_snapshot, P.DEPRIVATION_SNAPSHOT_SQL),
    (P.rent_burden_report, P.RENT_BURDEN_REPORT_SQL),
    (P.poverty_trend, P.POVERTY_TREND_SQL),
    (P.income_trend, P.INCOME_TREND_SQL),
    (P.demographic_breakdown, P.DEMOGRAPHIC_BREAKDOWN_SQL),
    (P.hardship_report, P.HARDSHIP_REPORT_SQL),
    (P.full_summary, P.FULL_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, root, duck, job, sql):
    assert_matches_sql(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES[2:5], ids=[c[0].__name__ for c in CASES[2:5]])
def test_report_order(spark, root, duck, job, sql):
    # Rows of equal sort keys may differ in order only when they are identical.
    assert_matches_sql(job(spark, root), duck, sql, ordered=True)
