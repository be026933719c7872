"""Collection jobs against a plain-Python restatement of the rules and against SQL."""

import os

import duckdb
import pytest

from arealens.functions import responses as RF
from arealens.plans import collect as P
from arealens.schema import PIPELINE_TABLES
from tests import brute_collect as B
from tests.conftest import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    for name in PIPELINE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return root, con


def test_decode_matches_python_json(spark, scale):
    root, con = scale
    got = P.decode_responses(spark, root).collect()
    want = B.decoded(con)
    assert_same_rows([tuple(r) for r in got], want)


def test_outcome_counts(spark, scale):
    root, con = scale
    counts = {}
    for r in B.decoded(con):
        key = (r[3], r[2], r[5])
        counts[key] = counts.get(key, 0) + 1
    want = [(*k, v) for k, v in counts.items()]
    assert_same_rows(P.response_outcome_counts(spark, root).collect(), want)


def test_map_variables(spark, scale):
    root, con = scale
    assert_same_rows(P.map_variables(spark, root).collect(), B.mapped(con))


def test_collect_panel_round_trip(spark, scale, tmp_path):
    root, con = scale
    got = P.collect_panel(spark, root, out=str(tmp_path / "panel"))
    assert_same_rows(got.collect(), B.panel(con))


def test_coerce_and_audit_match_sql(spark, scale):
    root, con = scale
    assert_matches_sql(P.coerce_metrics(spark, root), con, P.COERCE_METRICS_SQL)
    assert_matches_sql(P.cleaning_audit(spark, root), con, P.CLEANING_AUDIT_SQL)


def test_request_grid_matches_sql(spark, root, duck):
    assert_matches_sql(P.request_grid(spark, root), duck, P.REQUEST_GRID_SQL)


def test_request_urls(spark, root, duck):
    rows = P.request_urls(spark, root).collect()
    grid = duck.sql(P.REQUEST_GRID_SQL).fetchall()
    assert len(rows) == 2 * len(grid)
    r = next(x for x in rows if x["year"] == 2015 and x["endpoint"] == "profile")
    assert r["url"] == "https://survey.example/data/2015/acs/acs5/profile"
    assert r["get_list"] == "DP04_0132E,DP04_0059PE,DP05_0066PE,DP05_0072PE,DP05_0073PE"
    assert r["geo"] == "zcta area:" + r["area_code"]


def test_strict_json_shapes(spark):
    # Bodies made up for the test: each shape the decoder must tell apart.
    cases = [
        (200, '[["A","B"],["1","2"]]', "ok", {"A": "1", "B": "2"}),
        (200, '[["B","A"],["2",null]]', "ok", {"A": None, "B": "2"}),
        (200, '[["A"],["1"],["9"]]', "ok", {"A": "1"}),
        (200, '[["A","B"],["1"]]', "ok", {"A": "1"}),
        (200, '[["A","A"],["1","2"]]', "ok", {"A": "2"}),
        (200, '[["A","B"]]', "empty", None),
        (200, "[]", "empty", None),
        (200, "<html>", "malformed", None),
        (200, '[["A"],[1]]', "malformed", None),
        (200, '[["A"],["1"]', "malformed", None),
        (200, None, "malformed", None),
        (400, '[["A"],["1"]]', "http_error", None),
        (None, None, "transport_error", None),
    ]
    df = spark.createDataFrame([(i, s, b) for i, (s, b, _, _) in enumerate(cases)],
                               "i int, status int, body string")
    from arealens.operators.collect import classify
    got = {r["i"]: (r["outcome"], r["record"]) for r in classify(df).collect()}
    for i, (_, _, outcome, record) in enumerate(cases):
        assert got[i] == (outcome, record), (i, got[i])
    assert RF.OUTCOMES


def test_panel_coverage(spark, scale):
    root, con = scale
    rows, _ = B.load(con)
    areas = {r[2] for r in rows}
    years = {r[3] for r in rows}
    ok = {(r[2], r[3], r[4]) for r in rows if B.decode(r[6], r[7])[0] == "ok"}
    want = []
    for y in years:
        for e in ("subject", "profile"):
            n = sum(1 for a in areas if (a, y, e) in ok)
            want.append((y, e, len(areas), n, float(int(n * 1000 / len(areas) + 0.5)) / 10))
    assert_same_rows(P.panel_coverage(spark, root).collect(), want)


def _by_key(con):
    rows, _ = B.load(con)
    keys = {}
    for r in rows:
        outcome, _ = B.decode(r[6], r[7])
        keys.setdefault((r[2], r[3], r[4]), []).append((outcome == "ok", r[8], r[0], outcome))
    return rows, keys


def test_latest_responses(spark, scale):
    root, con = scale
    _, keys = _by_key(con)
    want = [(*k, max(v)[2], max(v)[3], len(v)) for k, v in keys.items()]
    assert_same_rows(P.latest_responses(spark, root).collect(), want)


def test_refetch_list(spark, scale):
    root, con = scale
    rows, keys = _by_key(con)
    areas, years = {r[2] for r in rows}, {r[3] for r in rows}
    want = []
    for a in areas:
        for y in years:
            for e in ("subject", "profile"):
                got = keys.get((a, y, e))
                if got and any(ok for ok, *_ in got):
                    continue
                last = max(((f, i, o) for _, f, i, o in got), default=None) if got else None
                want.append((a, y, e, last[2] if last else "missing"))
    assert_same_rows(P.refetch_list(spark, root).collect(), want)


def test_run_summary(spark, scale):
    root, con = scale
    rows, _ = B.load(con)
    runs = {}
    for r in rows:
        ok = B.decode(r[6], r[7])[0] == "ok"
        delay = r[9] - r[8]
        micros = (delay.days * 86400 + delay.seconds) * 1_000_000 + delay.microseconds
        s = runs.setdefault(r[1], [0, 0, 0, 0, 0, None])
        s[0] += 1
        s[1] += ok
        s[2] += not ok
        s[3] += r[5] > 1
        s[4] += micros > 86400 * 1_000_000
        s[5] = micros if s[5] is None else max(s[5], micros)
    want = [(k, v[0], v[1], v[2], v[3], v[4], int(v[5] / 1_000_000)) for k, v in runs.items()]
    assert_same_rows(P.run_summary(spark, root).collect(), want)


def test_catalog_resolution(spark, scale):
    root, con = scale
    rows, catalog = B.load(con)
    years = {r[3] for r in rows}
    types = {(c[0], c[1], c[2], c[3]): t for *c, t in con.sql(
        "SELECT metric, endpoint, code, year, value_type FROM metric_catalog").fetchall()}
    want = []
    for m in {c[0] for c in catalog}:
        for y in years:
            c = B.resolve(catalog, m, y)
            if c:
                want.append((m, y, c[1], c[2], types[(c[0], c[1], c[2], c[3])]))
    assert_same_rows(P.catalog_resolution(spark, root).collect(), want)


def test_distinct_areas_within_bound(spark, scale):
    root, con = scale
    rows, _ = B.load(con)
    exact = {}
    for r in rows:
        if B.decode(r[6], r[7])[0] == "ok":
            exact.setdefault((r[3], r[4]), set()).add(r[2])
    got = {(r[0], r[1]): r[2] for r in P.distinct_areas_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for k, areas in exact.items():
        assert abs(got[k] - len(areas)) <= 0.05 * len(areas), k


def test_request_urls_match_sql(spark, root, duck):
    assert_matches_sql(P.request_urls(spark, root), duck, P.REQUEST_URLS_SQL)


def test_catalog_resolution_matches_sql(spark, root, duck):
    assert_matches_sql(P.catalog_resolution(spark, root), duck, P.CATALOG_RESOLUTION_SQL)
