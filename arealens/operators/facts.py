"""Fact-table checks, derived metrics, long form, scaling and benchmark gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.functions import numeric as N
from arealens.operators.values import area_year_values, bounds_by, scaled, scaled_to_range, to_long
from arealens.schema import DEFAULT_BENCHMARK, DEFAULT_YEAR, FACT_SCHEMA, METRICS, WHOLE_METRICS
from arealens.session import broadcast_if_bounded


def derived_metrics(facts: DataFrame) -> DataFrame:
    """Rent burden and both hardship scores for every fact row."""
    return facts.select(
        "fact_id",
        N.rent_burden().alias("rent_burden_pct"),
        N.hardship_four().alias("hardship_four"),
        N.hardship_five().alias("hardship_five"),
    )


def shares_total_check(facts: DataFrame) -> DataFrame:
    """Rows with all three ethnic shares, their rounded total and whether it exceeds 100."""
    shares = ["pct_hispanic", "pct_white", "pct_black"]
    total = N.sum_round1(*shares)
    return (
        facts.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in shares]))
        .select("fact_id", "area_code", "year_id", total.alias("share_total"))
        .withColumn("over_100", F.col("share_total") > F.lit(100.0))
    )


def completeness(facts: DataFrame, metrics=METRICS) -> DataFrame:
    """Per year and metric: rows, filled values and the filled percent."""
    counts = facts.groupBy("year_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(m).alias(m) for m in metrics]
    )
    long = counts.unpivot(["year_id", "rows"], list(metrics), "metric", "filled")
    return long.select(
        "year_id", "metric", "rows", "filled",
        N.ratio_round1(F.col("filled") * F.lit(100), F.col("rows")).alias("filled_pct"),
    )


def mask_benchmark(facts: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Income and poverty hidden for the comparison area; every row kept."""
    hide = F.col("area_code") == F.lit(benchmark)
    cols = [
        F.when(hide, F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
        if f.name in ("median_income", "poverty_rate") else F.col(f.name)
        for f in FACT_SCHEMA.fields
    ]
    return facts.select(*cols)


def long_measures(facts: DataFrame) -> DataFrame:
    """Every fact value as a (measure, value) row, NULLs included."""
    return to_long(facts, ["fact_id", "area_code", "year_id"])


def scale_per_measure(facts: DataFrame) -> DataFrame:
    """Each value placed in its own measure's range (0 at the least, 1 at the greatest)."""
    long = long_measures(facts)
    # One row per metric: at most len(METRICS) rows, so broadcasting it is safe.
    bounds = F.broadcast(bounds_by(long, "measure"))
    return long.join(bounds, "measure", "left").select(
        "fact_id", "area_code", "year_id", "measure", "value",
        scaled(F.col("value"), F.col("lo"), F.col("hi")).alias("scaled"),
    )


def scale_shared(facts: DataFrame) -> DataFrame:
    """Each value placed on one range shared by all measures."""
    return scaled_to_range(long_measures(facts), "value")


def cumulative_shares(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Running totals of the summed Black, Hispanic and White shares per area.

    The three measures are summed per area, then stacked in that order; the
    running total skips NULL sums and is NULL while all are NULL.
    """
    order = ["pct_black", "pct_hispanic", "pct_white"]
    sums = facts.where(F.col("year_id") == F.lit(year)).groupBy("area_code").agg(
        *[F.sum(c).alias(c) for c in order]
    )
    entries = []
    for i, c in enumerate(order):
        upto = order[: i + 1]
        running = F.when(
            reduce(lambda a, b: a | b, [F.col(x).isNotNull() for x in upto]),
            reduce(lambda a, b: a + b, [F.coalesce(F.col(x), F.lit(0.0)) for x in upto]),
        )
        entries.append(F.struct(F.lit(c).alias("measure"), F.col(c).alias("value"), running.alias("running")))
    return sums.select("area_code", F.inline(F.array(*entries)))


def sketch_distinct(c: Column, lg_k: int = 14) -> Column:
    """Approximate distinct count from a mergeable HLL sketch (relative error about 0.8%).

    Sketches take integers, strings and binary; other values are compared
    through their exact text form.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def _sketchable(df: DataFrame, name: str) -> Column:
    kind = dict(df.dtypes)[name]
    return F.col(name) if kind in ("int", "bigint", "string", "binary") else F.col(name).cast("string")


def profile_columns(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct values per column, a NULL counting as one value.

    The exact form uses ``count_distinct``; the approximate form merges one
    HLL sketch per column in a single pass, with no per-value shuffle.
    """
    aggs = []
    for name in df.columns:
        distinct = sketch_distinct(_sketchable(df, name)) if approximate else F.count_distinct(name)
        has_null = F.max(F.when(F.col(name).isNull(), 1).otherwise(0))
        aggs.append((distinct + has_null).alias(name))
    wide = df.agg(*aggs)
    value = "approx_distinct" if approximate else "distinct_values"
    long = wide.unpivot([], df.columns, "column_name", value)
    if approximate:
        long = long.withColumn(value, F.col(value).cast("double"))
    return long


def star_join(facts: DataFrame, area_dim: DataFrame, year_dim: DataFrame) -> DataFrame:
    """Fact rows with place names and survey labels; unmatched keys give NULLs."""
    areas = area_dim.select("area_code", "city", "county", "state")
    years = year_dim.select("year_id", "survey_label")
    return (
        facts.join(areas, "area_code", "left")
        .join(years, "year_id", "left")
        .select(*FACT_SCHEMA.fieldNames(), "city", "county", "state", "survey_label")
    )


def fact_key_violations(facts: DataFrame) -> DataFrame:
    """(area, year) groups with more than one row, and every group with a NULL area."""
    return (
        facts.groupBy("area_code", "year_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("fact_id").alias("first_fact_id"),
            F.max("fact_id").alias("last_fact_id"),
        )
        .where((F.col("rows") > 1) | F.col("area_code").isNull())
    )


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values of one table that are NULL or occur in more than one row."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.col(key).cast("string").alias("key_value"),
            "rows",
        )
    )


def cohort_summary(facts: DataFrame, year: int = DEFAULT_YEAR,
                   benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Mean, least and greatest income and poverty outside the comparison area in one year."""
    others = facts.where(
        (F.col("year_id") == F.lit(year)) & ~F.col("area_code").eqNullSafe(F.lit(benchmark))
    )
    return others.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("median_income").alias("mean_income"),
        F.min("median_income").alias("min_income"),
        F.max("median_income").alias("max_income"),
        F.avg("poverty_rate").alias("mean_poverty"),
        F.min("poverty_rate").alias("min_poverty"),
        F.max("poverty_rate").alias("max_poverty"),
    )


# Most survey years a comparison area's rows are broadcast for.
MAX_BENCHMARK_YEARS = 10_000


def _values_and_benchmark(facts: DataFrame, metrics, benchmark: str):
    """Per-area-year values of the other areas, and the comparison area's own.

    The comparison side has one row per year it was surveyed. Joining on the
    year, which has few distinct values, would send every row of a year to
    one task; the comparison side is therefore broadcast once its number of
    rows is checked against a bound (beyond it, the join is left to Spark).
    """
    values = area_year_values(facts, metrics)
    others = values.where(F.col("area_code") != F.lit(benchmark))
    bench = values.where(F.col("area_code") == F.lit(benchmark)).drop("area_code")
    return others, broadcast_if_bounded(bench, MAX_BENCHMARK_YEARS)


def benchmark_gap(facts: DataFrame, metric: str = "median_income",
                  benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Comparison-area value minus each other area's value, per year, for one metric."""
    others, bench = _values_and_benchmark(facts, [metric], benchmark)
    bench = bench.select("year_id", F.col(metric).alias("benchmark_value"))
    return others.join(bench, "year_id").select(
        "area_code", "year_id", "benchmark_value",
        F.col(metric).alias("area_value"),
        (F.col("benchmark_value") - F.col(metric)).alias("gap"),
    )


def benchmark_gap_trend(facts: DataFrame, metric: str = "median_income",
                        benchmark: str = DEFAULT_BENCHMARK, start: int = 2019,
                        end: int = 2022) -> DataFrame:
    """Each area's gap to the comparison area in two years and how it changed."""
    others, bench = _values_and_benchmark(facts, [metric], benchmark)
    bench = bench.select("year_id", F.col(metric).alias("_b"))
    joined = others.join(bench, "year_id", "left")

    def at(year, c):
        return F.max(F.when(F.col("year_id") == F.lit(year), F.col(c)))

    per_area = joined.groupBy("area_code").agg(
        at(start, "_b").alias("b0"), at(start, metric).alias("a0"),
        at(end, "_b").alias("b1"), at(end, metric).alias("a1"),
    )
    change = (N.exact("b1") - N.exact("a1")) - (N.exact("b0") - N.exact("a0"))
    return per_area.select(
        "area_code",
        (F.col("b0") - F.col("a0")).alias("gap_start"),
        (F.col("b1") - F.col("a1")).alias("gap_end"),
        N.round1(change).alias("gap_change"),
    )


def gap_widening_areas(facts: DataFrame, metric: str = "median_income",
                       benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Areas whose gap to the comparison area grew in every step between surveyed years.

    Gaps are those of ``benchmark_gap``; an area needs at least two years
    with a gap, and every step from one such year to the next must widen it.
    The window per area is bounded by the number of survey years.
    """
    gaps = benchmark_gap(facts, metric, benchmark).where(F.col("gap").isNotNull())
    w = Window.partitionBy("area_code").orderBy("year_id")
    steps = gaps.select("area_code", "year_id", "gap", F.lag("gap").over(w).alias("_prev"))
    return steps.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year_id").alias("first_year"),
        F.max("year_id").alias("last_year"),
        F.min_by("gap", "year_id").alias("first_gap"),
        F.max_by("gap", "year_id").alias("last_gap"),
        F.bool_and(F.col("_prev").isNull() | (F.col("gap") > F.col("_prev"))).alias("_widened"),
    ).where((F.col("years") >= 2) & F.col("_widened")).drop("_widened")


def benchmark_gap_all_metrics(facts: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Gap to the comparison area for every metric, area and year, in long form."""
    others, bench = _values_and_benchmark(facts, METRICS, benchmark)
    long = to_long(others, ["area_code", "year_id"], METRICS, "metric", "area_value")
    # At most one row per year and metric: bounded with the comparison rows.
    bench_long = F.broadcast(to_long(bench, ["year_id"], METRICS, "metric", "benchmark_value"))
    return long.join(bench_long, ["year_id", "metric"]).select(
        "area_code", "year_id", "metric", "benchmark_value", "area_value",
        (F.col("benchmark_value") - F.col("area_value")).alias("gap"),
    )


def first_load_per_key(facts: DataFrame) -> DataFrame:
    """Facts with repeated loads of an (area, year) removed, keeping the smallest fact_id.

    ``min`` over a struct led by fact_id picks the first load with partial
    aggregation, so a repeated key never gathers its rows in one task. Rows
    with a NULL area code are all kept.
    """
    cols = FACT_SCHEMA.fieldNames()
    keyed = facts.where(F.col("area_code").isNotNull())
    first = keyed.groupBy("area_code", "year_id").agg(F.min(F.struct(*cols)).alias("_r")).select("_r.*")
    return first.unionByName(facts.where(F.col("area_code").isNull()).select(*cols))


def repaired_codes(facts: DataFrame, width: int = 11) -> DataFrame:
    """The facts with zeros put back in front of all-digit area codes shorter than ``width``."""
    return facts.withColumn("area_code", F.when(is_shortened("area_code", width), F.lpad("area_code", width, "0"))
                            .otherwise(F.col("area_code")))


def is_shortened(code: str, width: int) -> Column:
    """Whether a code has digits only, and fewer than ``width``."""
    return F.col(code).rlike(r"\A[0-9]+\z") & (F.length(code) < width)


def corrected(facts: DataFrame, panel: DataFrame) -> DataFrame:
    """Fact rows with the collected panel's values, where it has any, and ``changes``: each metric's old and new value."""
    collected = panel.select("area_code", F.col("year").alias("year_id"), F.struct(*[
        (N.truncate_whole(F.col(m)) if m in WHOLE_METRICS else F.col(m)).alias(m) for m in METRICS]).alias("panel"))
    rows = facts.join(collected, ["area_code", "year_id"], "left")
    new = {m: F.coalesce(F.col(f"panel.{m}"), F.col(m)) for m in METRICS}
    changes = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("old_value"), new[m].cast("double").alias("new_value")) for m in METRICS])
    return rows.select("fact_id", "area_code", "year_id", *[v.alias(m) for m, v in new.items()],
                       F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"])).alias("changes"))


def reconcile(facts: DataFrame, panel: DataFrame) -> DataFrame:
    """Every stored fact value that differs from the collected panel's, and how."""
    collected = panel.select("area_code", F.col("year").alias("year_id"), F.struct(*[
        (N.truncate_whole(F.col(m)) if m in WHOLE_METRICS else F.col(m)).cast("double").alias(m) for m in METRICS]).alias("panel"))
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("stored_value"),
                                F.col(f"panel.{m}").alias("collected_value")) for m in METRICS])
    issue = (F.when(F.col("panel").isNull(), "not_collected").when(F.col("stored_value").isNull(), "missing")
             .when(F.col("collected_value").isNull(), "unsupported").otherwise("different"))
    rows = facts.join(collected, ["area_code", "year_id"], "left").select("fact_id", "area_code", "year_id", "panel", F.inline(values))
    return rows.where(~F.col("stored_value").eqNullSafe(F.col("collected_value"))).select(
        "fact_id", "metric", "area_code", "year_id", "stored_value", "collected_value", issue.alias("issue"))
