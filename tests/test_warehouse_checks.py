"""Metric continuity, cohorts, reconciliation and code repair against plain Python."""

import math
from itertools import product
from statistics import correlation, fmean, pstdev

import pytest

from arealens.operators import analytics as A
from arealens.operators import facts as O
from arealens.plans import collect, load, refresh, reports
from arealens.schema import FACT_SCHEMA, METRICS, PANEL_SCHEMA
from arealens.sources.csvpanel import read_panel_files
from arealens.sources.tables import read_table
from arealens.sources.warehouse import open_warehouse


def fact(fact_id, area, year, **values):
    return (fact_id, area, year, *[values.get(m) for m in METRICS])


def largest_values(rows):
    found = {}
    for r in rows:
        for m in METRICS:
            if r["area_code"] is not None and r[m] is not None:
                key = (r["area_code"], r["year_id"], m)
                found[key] = max(float(r[m]), found.get(key, -math.inf))
    return found


def test_continuity_of_a_constant_metric_is_undefined(spark):
    rows = [fact(i, str(i % 3), 2019 + i // 3, poverty_rate=20.3, snap_rate=float(i)) for i in range(6)]
    got = {r["metric"]: r for r in A.metric_continuity(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    assert got["poverty_rate"]["correlation"] is None and got["poverty_rate"]["areas"] == 3
    assert got["snap_rate"]["correlation"] == pytest.approx(1.0) and got["snap_rate"]["mean_change"] == 3.0
    assert got["pct_white"]["areas"] == 0 and got["pct_white"]["mean_change"] is None


def test_cohorts_reach_the_best_division(spark):
    rows = [fact(i, f"{i:02d}", 2022, **{m: float((i * k) % 7 + (20 if i % 3 else 0)) for k, m in enumerate(A.CONDITIONS, 2)}) for i in range(11)]
    rows += [fact(50, "incomplete", 2022, poverty_rate=3.0), fact(51, None, 2022, poverty_rate=3.0), rows[0]]
    got = {r["area_code"]: r for r in A.area_cohorts(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    assert sorted(got) == [f"{i:02d}" for i in range(11)]
    columns = [[r[3 + METRICS.index(m)] for r in rows[:11]] for m in A.CONDITIONS]
    points = list(zip(*[[(v - fmean(c)) / pstdev(c) for v in c] for c in columns]))

    def cost(side):
        total = 0
        for s in set(side):
            own = [p for p, x in zip(points, side) if x == s]
            total += sum((v - fmean(c)) ** 2 for c in zip(*own) for v in c)
        return total

    best = min(cost(side) for side in product((0, 1), repeat=11))
    assert sum(r["distance"] ** 2 for r in got.values()) <= 1.02 * best
    poverty = [fmean([rows[int(a)][3 + METRICS.index("poverty_rate")] for a, r in got.items() if r["cohort"] == c]) for c in (1, 2)]
    assert poverty[0] < poverty[1]


def test_cohorts_of_nothing(spark):
    assert A.area_cohorts(spark.createDataFrame([], FACT_SCHEMA)).count() == 0


def test_reconcile_names_each_difference(spark):
    stored = [fact(1, "a", 2019, median_income=10, poverty_rate=1.0), fact(2, "a", 2020, snap_rate=2.0),
              fact(3, None, 2019, snap_rate=2.0), fact(4, "a", 2019, median_income=11, pct_white=5.0)]
    values = {"median_income": 10.9, "poverty_rate": 1.0}
    panel = [("a", 2019, *[values.get(m) for m in METRICS], "ok", "ok")]
    got = O.reconcile(spark.createDataFrame(stored, FACT_SCHEMA), spark.createDataFrame(panel, PANEL_SCHEMA)).collect()
    assert sorted((r["fact_id"], r["metric"], r["stored_value"], r["collected_value"], r["issue"]) for r in got if r["metric"] != "poverty_rate") == [
        (2, "snap_rate", 2.0, None, "not_collected"), (3, "snap_rate", 2.0, None, "not_collected"),
        (4, "median_income", 11.0, 10.0, "different"), (4, "pct_white", 5.0, None, "unsupported")]
    assert [(r["fact_id"], r["issue"]) for r in got if r["metric"] == "poverty_rate"] == [(4, "missing")]


def test_repaired_codes(spark):
    codes = ["1001000100", "01001000100", "", None, "12 ", "7\n", "123456789012", "٣", "0"]
    rows = spark.createDataFrame([fact(i, c, 2019) for i, c in enumerate(codes)], FACT_SCHEMA)
    got = [r["area_code"] for r in O.repaired_codes(rows).orderBy("fact_id").collect()]
    assert got == ["01001000100", "01001000100", "", None, "12 ", "7\n", "123456789012", "٣", "00000000000"]


def test_repair_replaces_the_stored_facts(spark, root, tmp_path):
    warehouse = str(tmp_path / "w")
    repaired = load.repair_area_codes(spark, root, warehouse=warehouse)
    assert repaired.count() == read_table(spark, root, "socio_facts").count()
    assert not open_warehouse(spark, root, warehouse).read("socio_facts").where(O.is_shortened("area_code", 11)).count()


def test_refetch_requests_are_those_listed(spark, root):
    listed = {tuple(r) for r in collect.refetch_list(spark, root).collect()}
    got = collect.refetch_requests(spark, root).collect()
    assert {(r["area_code"], r["year"], r["endpoint"], r["last_outcome"]) for r in got} == listed and len(got) == len(listed)
    sample = collect.request_urls(spark, root).select("year", "endpoint", "get_list").distinct().collect()
    lists = {(r["year"], r["endpoint"]): r["get_list"] for r in sample}
    assert all(r["get_list"] == lists[r["year"], r["endpoint"]] and r["geo"] == f"zcta area:{r['area_code']}" for r in got)


def csv_folder(tmp_path, **files):
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return str(tmp_path)


def test_panel_files_by_header(spark, tmp_path):
    rest = ",".join(METRICS[1:])
    folder = csv_folder(tmp_path, a=f'year,area_code,median_income,{rest}\n2019," 00""5,\n1 ",7{"," * 10}\n2020,"",{"," * 10}\n',
                        b=f"median_income,area_code,year,{rest}\n,01,2021{',' * 10}\n")
    got = read_panel_files(spark, folder).orderBy("file", "place").collect()
    assert [(r["area_code"], r["year"], r["median_income"], r["pct_black"]) for r in got] == [
        (' 00"5,\n1 ', "2019", "7", None), ("", "2020", None, None), ("01", "2021", None, None)]


def test_panel_load_is_all_or_nothing(spark, root, tmp_path):
    head, warehouse = ",".join(["area_code", "year", *METRICS]), str(tmp_path / "w")
    (tmp_path / "good").mkdir(), (tmp_path / "bad").mkdir()
    good = csv_folder(tmp_path / "good", b2=f"{head}\n03,2021,5.9{',' * 10}\n", b1=f"{head}\n02,2021{',' * 11}\n02,2021{',' * 11}\n")
    bad = csv_folder(tmp_path / "bad", x=f"{head}\n02,2021{',' * 11}\n02,soon{',' * 11}\n")
    store = open_warehouse(spark, root, warehouse)
    before = store.read("socio_facts")
    n, last = before.count(), before.agg({"fact_id": "max"}).first()[0]
    with pytest.raises(Exception, match="not an integer"):
        load.load_panel_csv(spark, bad, root, warehouse)
    assert store.read("socio_facts").count() == n
    got = load.load_panel_csv(spark, good, root, warehouse).orderBy("fact_id").collect()
    assert [(r["fact_id"] - last, r["area_code"], r["median_income"]) for r in got] == [(1, "02", None), (2, "02", None), (3, "03", 5)]
    assert store.read("socio_facts").count() == n + 3


def test_reports_see_what_was_just_loaded(spark, root, tmp_path):
    stored = read_table(spark, root, "socio_facts")
    panel = [r for r in collect.build_panel(spark, root).collect()]
    warehouse = str(tmp_path / "w")
    got = refresh.refresh_reports(spark, root, warehouse)
    last = stored.agg({"fact_id": "max"}).first()[0]
    new = got.where(f"fact_id > {last}").orderBy("fact_id").collect()
    expected = sorted(panel, key=lambda r: (r["year"], r["area_code"]))
    assert [(r["year_id"], r["area_code"], r["poverty_rate"]) for r in new] == [(r["year"], r["area_code"], r["poverty_rate"]) for r in expected]
    assert got.count() == stored.count() + len(panel)
    assert {r["area_code"] for r in reports.income_snapshot(spark, warehouse).collect()} >= {
        r["area_code"] for r in panel if r["year"] == 2022 and r["median_income"]}
