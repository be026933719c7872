"""Comparisons between areas against reference SQL, brute force or held-out values."""

import math
import random

import numpy as np
import pytest

from arealens.operators import dominance, estimates, peers
from arealens.operators.analytics import place_quartiles
from arealens.plans import comparison as P
from arealens.schema import FACT_SCHEMA, METRICS
from arealens.sources.tables import facts
from tests.conftest import assert_matches_sql, assert_same_rows, data_dir


def fact_rows(spark, rows):
    """Facts of (area, year, {metric: value}), numbered as they come."""
    return spark.createDataFrame([(i, a, y, *[v.get(m) for m in METRICS]) for i, (a, y, v) in enumerate(rows)], FACT_SCHEMA)


@pytest.mark.parametrize("name", ["most_deprived_areas", "peer_areas", "index_coverage"])
def test_agrees_with_sql(spark, root, duck, name):
    assert_matches_sql(getattr(P, name)(spark, root), duck, getattr(P, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("digits,n", [(1, 400), (0, 3000), (6, 2500)])
def test_unexceeded_points_by_brute_force(spark, digits, n):
    draw = random.Random(n)
    rows = [tuple(round(draw.random(), digits) for _ in range(2)) for _ in range(n)]
    rows += [(x, round(1.5 - x, 6)) for x in (round(draw.random(), 3) for _ in range(200))]  # none exceeds another
    want = {a for a in rows if not any(b[0] >= a[0] and b[1] >= a[1] and b != a for b in rows)}
    got = dominance.unexceeded_points(spark.createDataFrame(rows, "x double, y double").repartition(5), ["x", "y"]).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_unexceeded_points_of_nothing(spark):
    assert dominance.unexceeded_points(spark.createDataFrame([], "x double, y double"), ["x", "y"]).collect() == []


@pytest.mark.parametrize("leaf", [8, 1000])
def test_peers_by_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(peers, "LEAF", leaf)
    draw, k = random.Random(leaf), 3
    points = [(f"{i:03}", float(draw.randint(0, 9)), draw.choice([0.0, 1.0, draw.random()])) for i in range(150)]
    points += [(f"same{i:02}", 4.0, 0.5) for i in range(40)]  # many areas with the same values
    want = []
    for a, *x in points:
        others = sorted((round(math.dist(x, y), 9), b) for b, *y in points if b != a)
        want += [(a, i + 1, b, d) for i, (d, b) in enumerate(others[:k])]
    got = peers.peer_areas(spark.createDataFrame(points, "area_code string, x double, y double").repartition(4), ["x", "y"], k)
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_areas_than_peers(spark, n):
    found = peers.peer_areas(spark.createDataFrame([(str(i), float(i)) for i in range(n)], "area_code string, x double"), ["x"], 5)
    assert found.count() == n * (n - 1)


def test_quartiles_lie_near_the_exact_ones(spark, root):
    places = {r.area_code: (r.state, r.county, r.city) for r in spark.read.parquet(f"{root}/area_dim.parquet").collect()}
    values, groups = {}, {}
    for r in facts(spark, root).where("area_code IS NOT NULL").collect():
        for m in METRICS:
            if r[m] is not None:
                values[r.area_code, r.year_id, m] = max(r[m], values.get((r.area_code, r.year_id, m), r[m]))
    for (area, year, m), v in values.items():
        if area in places:
            for depth, level in enumerate(["all", "state", "county", "city"]):
                if level != "city" or places[area][2] is not None:
                    groups.setdefault((level, *places[area][:depth], *[None] * (3 - depth), year, m), []).append(v)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in P.place_quartiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, found in groups.items():
        found.sort()
        n, *quartiles = got[key]
        assert n == len(found)
        for p, q in zip((0.25, 0.5, 0.75), quartiles):
            assert found[max(0, math.ceil((p - 0.01) * n) - 1)] <= q <= found[math.ceil((p + 0.01) * n) - 1]


def test_areas_outside_the_dimension_have_no_quartiles(spark):
    dim = spark.createDataFrame([("a", None, "c", "s")], "area_code string, city string, county string, state string")
    got = place_quartiles(fact_rows(spark, [("a", 2020, {"poverty_rate": 3.0}), ("b", 2020, {"poverty_rate": 9.0})]), dim).collect()
    assert {r.level for r in got} == {"all", "state", "county"} and {(r.areas, r.q50) for r in got} == {(1, 3.0)}


def test_withheld_values_are_estimated_better_than_by_means(spark):
    """Withhold one value in twenty and estimate it; the yardstick is the year's mean plus the area's usual distance from it."""
    table = facts(spark, data_dir("sf0.1")).where("area_code IS NOT NULL").groupBy("area_code", "year_id").max().collect()
    draw = random.Random(4)
    known, hidden = {}, {}
    for r in table:
        for m in METRICS:
            if r[f"max({m})"] is not None:
                (hidden if draw.random() < 0.05 else known)[r.area_code, r.year_id, m] = r[f"max({m})"]
    rows = {(r.area_code, r.year_id): {} for r in table}
    for (area, year, m), v in known.items():
        rows[area, year][m] = v
    got = {(r.area_code, r.year_id, r.metric): r for r in estimates.missing_values(fact_rows(spark, [(*k, v) for k, v in rows.items()])).collect()}
    assert set(hidden) <= set(got) and not set(known) & set(got)
    for m in METRICS:
        years, areas = {}, {}
        for (area, year, name), v in known.items():
            if name == m:
                years.setdefault(year, []).append(v)
        means = {y: np.mean(v) for y, v in years.items()}
        for (area, year, name), v in known.items():
            if name == m:
                areas.setdefault(area, []).append(v - means[year])
        cells = [c for c in hidden if c[2] == m]
        error = np.mean([abs(got[c].estimate - hidden[c]) for c in cells])
        simple = np.mean([abs(means[c[1]] + np.mean(areas.get(c[0], [0])) - hidden[c]) for c in cells])
        assert error <= (0.8 if m == "median_income" else 1.1) * simple
        assert got[cells[0]].typical_error == pytest.approx(error, rel=0.2)


def test_estimates_of_sparse_facts(spark):
    rows = [("a", 2019, {"median_income": 10, "poverty_rate": 5.0}), ("b", 2020, {"median_income": 0}), ("c", 2019, {}), (None, 2021, {"snap_rate": 1.0})]
    got = estimates.missing_values(fact_rows(spark, rows)).collect()
    assert {(r.area_code, r.year_id, r.metric) for r in got} == {("a", 2020, "median_income"), ("b", 2019, "median_income"), ("c", 2019, "median_income"), ("c", 2020, "median_income"),
                                                                ("b", 2019, "poverty_rate"), ("c", 2019, "poverty_rate")}
    assert all(math.isfinite(r.estimate) and math.isfinite(r.typical_error) for r in got)
    assert estimates.missing_values(fact_rows(spark, [])).collect() == []


@pytest.mark.parametrize("centre,reached", [(0.0, True), (1.5, False)])
def test_mix_is_the_closest_and_the_most_even(spark, centre, reached):
    """The best mix can't be improved by moving weight to any row; the most even of such mixes is linear where above 0."""
    x = np.random.default_rng(5).uniform(-1, 1, (300, 3)) + centre
    rows = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    point = estimates.matching_point(rows, ["a", "b", "c"], len(x))
    w = estimates.mix_weights(x, point, estimates.EVENNESS[-1])
    assert w.sum() == pytest.approx(1, abs=1e-4)
    rest = w @ x
    assert (x @ rest).min() >= rest @ rest - 1e-4
    assert (np.abs(rest).max() < 1e-4) == reached
    if reached:
        design = np.column_stack([x, np.ones(len(x))])[w > 0]
        assert np.abs(design @ np.linalg.lstsq(design, w[w > 0], rcond=None)[0] - w[w > 0]).max() < 1e-6


def test_matched_comparison_follows_its_twin(spark):
    def series(area, level):
        return [(area, y, {"median_income": level + 100 * (y - 2015)}) for y in range(2015, 2024)]

    rows = series("me", 5000) + series("low", 4000) + series("high", 7000) + [("short", 2019, {"median_income": 5400})]
    got = estimates.matched_comparison(fact_rows(spark, rows), "me").collect()
    assert [r.year_id for r in got] == list(range(2015, 2024)) and all(abs(r.gap) < 5 for r in got)
    assert estimates.matched_comparison(fact_rows(spark, rows), "nobody").collect() == []
    assert estimates.matched_comparison(fact_rows(spark, series("me", 1)), "me").collect() == []
