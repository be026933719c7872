"""The fetch source with an injected transport, and the end-to-end refresh."""

import os
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from arealens.plans import collect as PC
from arealens.plans.refresh import end_to_end_refresh
from arealens.schema import RESPONSE_SCHEMA
from arealens.sources.fetch import API_KEY_VARIABLE, fetch_responses, land_responses
from arealens.sources.store import TableStore
from arealens.sources.warehouse import open_warehouse


# The made-up service below runs in tasks; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_service(request, timeout):
    # A made-up service: areas whose code starts with a multiple of 3 time out once,
    # and profile requests before 2015 are refused.
    if request["endpoint"] == "profile" and request["year"] < 2015:
        return 400, "error: unknown variable"
    if int(request["area_code"][:2]) % 3 == 0 and request.get("_tries", 0) == 0:
        request["_tries"] = 1
        return None, None
    codes = request["get_list"].split(",")
    header = ",".join(f'"{c}"' for c in codes)
    values = ",".join('"1.5"' for _ in codes)
    return 200, f"[[{header}],[{values}]]"


def test_fetch_lands_every_attempt(spark, root):
    # A made-up key for the test: it must never reach a column or an error text.
    os.environ[API_KEY_VARIABLE] = "made-up-key-for-the-test"
    requests = PC.request_urls(spark, root).where(F.col("year").isin(2014, 2022))
    landed = fetch_responses(requests, run_id=7, transport=fake_service, partitions=4, backoff=0.0)
    assert [(f.name, f.dataType) for f in landed.schema] == [(f.name, f.dataType) for f in RESPONSE_SCHEMA]
    rows = landed.collect()
    assert len({r["response_id"] for r in rows}) == len(rows)
    assert all(r["run_id"] == 7 for r in rows)
    keys = {(r["area_code"], r["year"], r["endpoint"]) for r in rows}
    assert len(keys) == requests.count()
    retried = [r for r in rows if r["attempt"] == 2]
    assert retried and all(int(r["area_code"][:2]) % 3 == 0 for r in retried)
    assert not any("made-up-key" in (r["body"] or "") for r in rows)
    decoded = PC.C.decode_responses(landed).groupBy("outcome").count().collect()
    outcomes = {r["outcome"] for r in decoded}
    assert outcomes == {"ok", "http_error", "transport_error"}


def test_landing_appends_once_per_run(spark, root, tmp_path):
    requests = PC.request_urls(spark, root).where(F.col("year") == 2022)
    store = TableStore(spark, str(tmp_path / "landing"))
    first = land_responses(fetch_responses(requests, 1, fake_service, backoff=0.0), store)
    second = land_responses(fetch_responses(requests, 2, fake_service, backoff=0.0), store)
    landed = store.read("survey_responses")
    assert landed.count() == first.rows + second.rows
    assert landed.select("response_id").distinct().count() == landed.count()


def test_end_to_end_refresh(spark, root, duck, tmp_path):
    extract = end_to_end_refresh(spark, root, str(tmp_path / "wh"))
    facts = duck.sql("SELECT COUNT(*), MAX(fact_id) FROM socio_facts").fetchall()[0]
    areas = duck.sql("SELECT COUNT(DISTINCT area_code) FROM survey_responses").fetchall()[0][0]
    years = duck.sql("SELECT COUNT(DISTINCT year) FROM survey_responses").fetchall()[0][0]
    assert extract.count() == facts[0] + areas * years
    new = extract.where(F.col("fact_id") > facts[1])
    assert new.agg(F.min("fact_id"), F.max("fact_id")).first() == (facts[1] + 1, facts[1] + areas * years)
    store = open_warehouse(spark, root, str(tmp_path / "wh"))
    assert store.meta("extract_profile")["extract_rows"] == extract.count()
