"""Golden case: five areas in three survey years with hand-worked results.

The inputs are public survey figures for five ZIP areas; the expected values
were worked out from the formulas by hand.
"""

import pytest

from arealens.operators import facts as FO
from arealens.operators import reports as R
from arealens.operators import views as V
from arealens.schema import FACT_SCHEMA

# zip, year, income, poverty, unemployment, hs_grad, uninsured, snap, rent, no_vehicle,
# hispanic, white, black
PANEL = [
    ("08102", 2019, 21138, 47.2, 14.1, 9.9, 12.0, 1044.0, None, None, None, None, None),
    ("08103", 2019, 27057, 39.9, 14.3, 11.8, 11.1, 1777.0, None, None, None, None, None),
    ("08104", 2019, 23617, 37.0, 17.4, 6.5, 8.1, 3303.0, None, None, None, None, None),
    ("08105", 2019, 33353, 32.2, 9.5, 11.0, 14.7, 3284.0, None, None, None, None, None),
    ("08106", 2019, 82295, 4.2, 4.5, 35.0, 4.6, 215.0, None, None, None, None, None),
    ("08102", 2021, 27442, 45.3, 11.4, 15.1, 10.5, 1419.0, 998, 34.8, 63.4, 11.0, 22.4),
    ("08103", 2021, 26007, 36.9, 17.2, 10.3, 8.9, 1694.0, 1040, 37.8, 32.1, 4.0, 61.5),
    ("08104", 2021, 27399, 36.0, 17.2, 10.0, 7.9, 3442.0, 911, 33.8, 40.0, 3.7, 52.7),
    ("08105", 2021, 36274, 28.3, 11.7, 7.6, 13.9, 3425.0, 1106, 29.7, 68.0, 2.6, 25.5),
    ("08106", 2021, 88429, 2.6, 3.8, 39.2, 4.6, 176.0, 982, 7.3, 2.3, 92.4, 2.9),
    ("08102", 2022, 30679, 40.4, 13.1, 15.0, 9.6, 1475.0, 1062, 35.3, 53.8, 16.8, 36.7),
    ("08103", 2022, 34434, 30.7, 18.3, 9.3, 11.6, 1599.0, 1119, 37.7, 26.1, 8.0, 64.4),
    ("08104", 2022, 32637, 35.2, 20.1, 9.8, 6.9, 3730.0, 1044, 35.0, 27.9, 13.6, 61.0),
    ("08105", 2022, 41742, 26.4, 9.4, 7.2, 16.7, 3306.0, 1146, 28.3, 57.9, 25.8, 30.6),
    ("08106", 2022, 93670, 3.5, 5.6, 40.4, 4.7, 257.0, 1046, 7.3, 1.9, 1.4, 96.3),
]
ZIPS = ["08102", "08103", "08104", "08105", "08106"]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(i + 1, z, y, inc, pov, une, hs, uni, snap, rent, nov, his, whi, bla)
            for i, (z, y, inc, pov, une, hs, uni, snap, rent, nov, his, whi, bla) in enumerate(PANEL)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def by_zip(df, column):
    return {r["area_code"]: r[column] for r in df.collect()}


def order(df):
    return [r["area_code"] for r in df.collect()]


def test_rent_burden(golden):
    want = dict(zip(ZIPS, [41.5, 39.0, 38.4, 32.9, 13.4]))
    assert by_zip(R.rent_burden_report(golden), "rent_burden_pct") == want
    assert by_zip(V.rent_burden(golden), "rent_burden_pct") == want
    assert order(R.rent_burden_report(golden)) == ZIPS


def test_trends(golden):
    assert by_zip(R.poverty_trend(golden), "change_2019_to_2022") == dict(zip(ZIPS, [-6.8, -9.2, -1.8, -5.8, -0.7]))
    assert order(R.poverty_trend(golden)) == ["08103", "08102", "08105", "08104", "08106"]
    assert by_zip(R.income_trend(golden), "pct_change") == dict(zip(ZIPS, [45.1, 27.3, 38.2, 25.2, 13.8]))
    assert order(R.income_trend(golden)) == ["08102", "08104", "08103", "08105", "08106"]


def test_hardship_scores(golden):
    assert by_zip(R.hardship_report(golden), "hardship_index") == dict(zip(ZIPS, [314.7, 339.5, 765.4, 677.4, 55.6]))
    assert order(R.hardship_report(golden)) == ["08104", "08105", "08103", "08102", "08106"]
    four = dict(zip(ZIPS, [24.6, 24.6, 24.3, 20.2, 5.3]))
    assert by_zip(V.area_comparison(golden), "hardship_index") == four
    assert by_zip(V.hardship(golden), "hardship_index") == four
    assert by_zip(V.hardship_map(golden), "hardship_index") == four


def test_orders_of_snapshots_and_views(golden):
    assert order(R.income_snapshot(golden)) == ["08106", "08105", "08103", "08104", "08102"]
    assert order(V.income(golden)) == ["08106", "08105", "08103", "08104", "08102"]
    assert order(R.deprivation_snapshot(golden)) == ["08102", "08104", "08103", "08105", "08106"]
    assert order(V.area_comparison(golden)) == ["08102", "08104", "08103", "08105", "08106"]
    assert order(R.demographic_breakdown(golden)) == ZIPS
    black_first = [r["area_code"] for r in V.demographics(golden).collect()][::3]
    assert black_first == ["08106", "08103", "08104", "08102", "08105"]


def test_income_sums_and_shares(golden):
    assert by_zip(V.income(golden), "median_income") == dict(zip(ZIPS, [79259, 87498, 83653, 111369, 264394]))
    last = {r["area_code"]: r["running"] for r in FO.cumulative_shares(golden).collect()
            if r["measure"] == "pct_white"}
    assert {k: round(v, 1) for k, v in last.items()} == dict(zip(ZIPS, [107.3, 98.5, 102.5, 114.3, 99.6]))


def test_comparison_area(golden):
    gaps = {r["area_code"]: r["gap"] for r in FO.benchmark_gap(golden, benchmark="08106").collect()
            if r["year_id"] == 2022}
    assert gaps == dict(zip(ZIPS[:4], [62991.0, 59236.0, 61033.0, 51928.0]))
    change = by_zip(FO.benchmark_gap_trend(golden, benchmark="08106"), "gap_change")
    assert change == dict(zip(ZIPS[:4], [1834.0, 3998.0, 2355.0, 2986.0]))
    cohort = FO.cohort_summary(golden, benchmark="08106").first()
    assert cohort["rows"] == 4 and cohort["mean_income"] == 34873.0
    assert abs(cohort["mean_poverty"] - 33.175) < 1e-9


def test_profile_counts(golden):
    got = {r["column_name"]: r["distinct_values"] for r in FO.profile_columns(golden).collect()}
    assert [got[c] for c in FACT_SCHEMA.fieldNames()] == [15, 5, 3, 15, 15, 14, 15, 14, 15, 11, 10, 11, 11, 11]
