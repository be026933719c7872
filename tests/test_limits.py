"""Sizes, repeats and restarts that jobs must take without a limit of their own."""

import json

from pyspark.sql import functions as F

from arealens.functions import numeric as N
from arealens.functions.responses import cells, outcome
from arealens.operators import views
from arealens.plans import facts, load, reports
from arealens.sources.csvpanel import read_csv, write_csv
from arealens.sources.fetch import fetch_responses
from arealens.sources.store import TableStore
from arealens.session import fresh_dir


def test_bodies_of_many_rows_are_decoded(spark):
    long = json.dumps([["A", "B"], *[["1", None]] * 33_000])
    rows = spark.createDataFrame([(200, long), (200, long[:-1] + ",]"), (200, long[:-1] + ", 5]")], "status int, body string")
    found = rows.withColumn("_cells", cells()).select(outcome()).collect()
    assert [r[0] for r in found] == ["ok", "malformed", "malformed"]


def test_rounding_rests_on_the_exact_value_at_any_size(spark):
    rows = spark.createDataFrame([(0.19999999999, 0.0), (1e12, 0.0), (1e15, 1e15), (20.25, 20.25), (None, 1.0)], "a double, b double")
    got = rows.select(N.mean_round1("a", "b", "b", "b"), N.diff_round1("a", "b")).collect()
    assert [tuple(r) for r in got] == [(0.0, 0.2), (2.5e11, 1e12), (1e15, 0.0), (20.3, 0.0), (None, None)]


def test_area_sums_hold_rates_of_any_size(spark):
    rates = [("a", 4e15), ("a", 40.0), ("b", 4e15), ("c", 40.0), ("d", None)]  # made up for the test
    rows = spark.createDataFrame(rates, "area_code string, poverty_rate double").select(
        "*", F.lit(2022).alias("year_id"), F.lit(1).alias("median_income"), *[F.lit(0.0).alias(c) for c in N.HARDSHIP_FOUR[1:]])
    for view in (views.area_comparison, views.hardship, views.hardship_map):
        found = {r.area_code: r.hardship_index for r in view(rows, 2022).collect()}
        assert found == {"a": 1e15 + 10, "b": 1e15, "c": 10.0, "d": None}


def test_csv_keeps_outer_spaces(spark):
    out = fresh_dir(spark, "csv")
    rows = spark.createDataFrame([(" 00501 ",), ("\ta",)], "area_code string")
    write_csv(rows, out)
    assert {r[0] for r in read_csv(spark, out, rows.schema).collect()} == {" 00501 ", "\ta"}


def test_an_old_batch_is_not_loaded_again(spark):
    store = TableStore(spark, fresh_dir(spark, "store"))
    rows = spark.range(1).toDF("a")
    store.create("t", rows.schema)
    assert store.append("t", rows, txn="stream#0").rows == 1 and store.append("t", rows, txn="stream#1").rows == 1
    assert store.append("t", rows, txn="other#0").rows == 1
    assert store.append("t", rows, txn="stream#0").rows == 0 and store.current("t")["txns"] == ["stream#1", "other#0"]


def test_answers_of_many_partitions_have_ids_of_their_own(spark):
    requests = spark.range(700).select(F.col("id").cast("string").alias("area_code"), F.lit(2019).alias("year"), F.lit("subject").alias("endpoint"),
                                       F.lit("u").alias("url"), F.lit("g").alias("get_list"), F.lit("f").alias("geo"))
    answer = lambda request, timeout: (200, "[]")
    found = [fetch_responses(requests, run, answer, partitions=600) for run in (1, 2)]
    assert found[0].union(found[1]).select("response_id").distinct().count() == 1400


def test_reports_read_what_was_loaded(spark, root):
    warehouse = fresh_dir(spark, "warehouse")
    loaded = load.load_star_schema(spark, root, warehouse=warehouse)
    before, after = (facts.star_join(spark, place).count() for place in (root, warehouse))
    assert loaded.count() > 0 and after > before
    assert reports.rent_burden_report(spark, warehouse).count() >= reports.rent_burden_report(spark, root).count()
