"""Global positions, competition ranks and exact medians against brute force.

The rows are made up for the test: one group holds most of them (a hot key),
values tie often, and some values are NULL.
"""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from arealens.operators.positions import competition_rank_desc, exact_median, with_positions


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        group = "hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 20)}"
        value = None if rnd.random() < 0.05 else float(rnd.randint(0, 50))
        rows.append((i, group, value))
    return rows


@pytest.mark.parametrize("partitions", ["3", "16"])
def test_positions_are_dense_and_ordered(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = _rows(1)
        df = spark.createDataFrame(rows, "id int, grp string, v double")
        got = sorted(with_positions(df, ["grp", "id"], start=100).collect(), key=lambda r: r["_pos"])
        assert [r["_pos"] for r in got] == list(range(101, 101 + len(rows)))
        assert [(r["grp"], r["id"]) for r in got] == sorted((g, i) for i, g, _ in rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_competition_rank_matches_brute_force(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    got = {r["id"]: (r["rank"], r["size"]) for r in competition_rank_desc(df, ["grp"], "v").collect()}
    by_group = {}
    for i, g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    want = {i: (1 + sum(1 for x in by_group[g] if x > v), len(by_group[g]))
            for i, g, v in rows if v is not None}
    assert got == want


def test_exact_median_matches_brute_force(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    got = {r["grp"]: (r["median_value"], r["count"]) for r in exact_median(df, ["grp"], "v").collect()}
    by_group = {}
    for _, g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    want = {g: (statistics.median(vs), len(vs)) for g, vs in by_group.items()}
    assert got == want


def test_one_value_held_by_most_rows_is_split(spark):
    # Made-up rows: one group where almost every row has the same value.
    rows = [(i, "hot", 0.0 if i % 50 else float(i)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    ranked = competition_rank_desc(df, ["grp"], "v").collect()
    zeros = [r for r in ranked if r["v"] == 0.0]
    assert {r["rank"] for r in zeros} == {1 + sum(1 for _, _, v in rows if v > 0.0)}
    # No task of the join that hands out the ranks may hold all rows of the value.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = competition_rank_desc(df, ["grp"], "v").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(r["count"] for r in parts) < 0.9 * len(rows)
    median = exact_median(df, ["grp"], "v").first()
    assert median["median_value"] == 0.0 and median["count"] == 4000
    pos = with_positions(df, ["grp", "v", "id"])
    sizes = pos.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) > 1
