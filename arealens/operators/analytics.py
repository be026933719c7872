"""Per-area analytics over v(area, year, metric), the per-area-year values.

Everything starts from ``area_year_values`` (one partial-aggregated row per
area and year). Ranks and medians use global positions rather than a window
per group, so a state or year holding a third of all areas is still split
across many tasks. Only windows whose partitions are bounded by the number
of survey years (an area's own years) use ``Window`` directly.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealens.functions import numeric as N
from arealens.operators.peers import peer_areas as nearest_peers
from arealens.operators.positions import competition_rank_desc, exact_median
from arealens.operators.values import area_year_values, pivot_periods, to_long
from arealens.schema import DEFAULT_YEAR, METRICS, WIDE_YEARS
from arealens.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package

#: What living conditions are compared by.
CONDITIONS = ["hs_grad_rate", "no_vehicle_pct", "poverty_rate", "unemployment_rate", "uninsured_rate"]


def year_over_year_change(facts: DataFrame) -> DataFrame:
    """Change of every metric of every area from its previous surveyed year."""
    values = area_year_values(facts)
    # An area has one row per surveyed year, so each window partition is tiny.
    w = Window.partitionBy("area_code").orderBy("year_id")
    prev = values.select(
        "area_code", "year_id", F.lag("year_id").over(w).alias("prev_year_id"),
        *METRICS, *[F.lag(m).over(w).alias(f"_p_{m}") for m in METRICS],
    ).where(F.col("prev_year_id").isNotNull())
    entries = F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            F.col(m).alias("value"),
            F.col(f"_p_{m}").alias("prev_value"),
            N.diff_round1(m, f"_p_{m}").alias("change"),
        )
        for m in METRICS
    ])
    return prev.select("area_code", "year_id", "prev_year_id", F.inline(entries)).select(
        "area_code", "metric", "year_id", "prev_year_id", "value", "prev_value", "change"
    )


def metric_change(facts: DataFrame, start: int = 2019, end: int = 2022) -> DataFrame:
    """Start-to-end absolute and percent change of every metric for every area."""
    values = area_year_values(facts)

    def at(year, m):
        return F.max(F.when(F.col("year_id") == F.lit(year), F.col(m)))

    per_area = values.groupBy("area_code").agg(
        *[at(start, m).alias(f"_s_{m}") for m in METRICS],
        *[at(end, m).alias(f"_e_{m}") for m in METRICS],
    )
    entries = F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"_s_{m}").alias("value_start"),
            F.col(f"_e_{m}").alias("value_end"),
            N.diff_round1(f"_e_{m}", f"_s_{m}").alias("change"),
            N.pct_change_round1(f"_e_{m}", f"_s_{m}").alias("pct_change"),
        )
        for m in METRICS
    ])
    return per_area.select("area_code", F.inline(entries))


def rank_by_metric(facts: DataFrame) -> DataFrame:
    """Every area ranked within each year for every metric, highest first; ties share a rank."""
    long = to_long(area_year_values(facts), ["area_code", "year_id"], METRICS, "metric", "value")
    ranked = competition_rank_desc(long, ["year_id", "metric"], "value", rank="rank", size="areas")
    return ranked.select("year_id", "metric", "area_code", "value", "rank", "areas")


def _values_with_place(facts: DataFrame, area_dim: DataFrame, place_cols: list[str]) -> DataFrame:
    places = area_dim.select("area_code", *place_cols)
    return area_year_values(facts).join(places, "area_code")


def county_year_summary(facts: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Per county, year and metric: reporting areas and their mean, least and greatest value."""
    values = _values_with_place(facts, area_dim, ["state", "county"])
    long = to_long(values, ["state", "county", "area_code", "year_id"], METRICS, "metric", "value")
    return long.groupBy("state", "county", "year_id", "metric").agg(
        F.count("value").alias("areas"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def state_year_summary(facts: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Per state, year and metric: the exact median and the mean over its areas."""
    values = _values_with_place(facts, area_dim, ["state"])
    long = to_long(values, ["state", "area_code", "year_id"], METRICS, "metric", "value").where(
        F.col("value").isNotNull()
    )
    keys = ["state", "year_id", "metric"]
    means = long.groupBy(*keys).agg(F.avg("value").alias("mean_value"))
    medians = exact_median(long, keys, "value").withColumnRenamed("count", "areas")
    return medians.join(means, keys).select(*keys, "areas", "median_value", "mean_value")


def _hardship_values(facts: DataFrame) -> DataFrame:
    values = area_year_values(facts, list(N.HARDSHIP_FOUR))
    return values.select("area_code", "year_id", N.hardship_four().alias("hardship_index"))


def top_hardship_per_county(facts: DataFrame, area_dim: DataFrame, year: int = DEFAULT_YEAR,
                            k: int = 3) -> DataFrame:
    """The k areas with the most four-term hardship in each county for one year.

    The row-number filter lets Spark insert a partial per-group limit before
    the shuffle, so a large county ships at most k rows per map task.
    """
    hardship = _hardship_values(facts.where(F.col("year_id") == F.lit(year))).where(
        F.col("hardship_index").isNotNull()
    )
    placed = hardship.join(area_dim.select("area_code", "state", "county"), "area_code")
    w = Window.partitionBy("state", "county").orderBy(F.col("hardship_index").desc(), F.col("area_code"))
    return (
        placed.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("state", "county", F.col("rank").cast("int").alias("rank"), "area_code", "hardship_index")
    )


def hardship_rank_change(facts: DataFrame, start: int = 2019, end: int = 2022) -> DataFrame:
    """How each area's four-term hardship rank moved between two years."""
    two_years = facts.where(F.col("year_id").isin(start, end))
    ranked = competition_rank_desc(_hardship_values(two_years), ["year_id"], "hardship_index")

    def at(year, c):
        return F.max(F.when(F.col("year_id") == F.lit(year), F.col(c)))

    per_area = ranked.groupBy("area_code").agg(
        at(start, "hardship_index").alias("hardship_start"),
        at(end, "hardship_index").alias("hardship_end"),
        at(start, "rank").alias("rank_start"),
        at(end, "rank").alias("rank_end"),
    )
    return per_area.where(F.col("rank_start").isNotNull() & F.col("rank_end").isNotNull()).withColumn(
        "rank_change", (F.col("rank_start") - F.col("rank_end")).cast("int")
    )


def income_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of area median income per year (rank error 1/accuracy)."""
    values = area_year_values(facts, ["median_income"]).where(F.col("median_income").isNotNull())
    q = F.percentile_approx("median_income", [0.25, 0.5, 0.75], accuracy)
    return values.groupBy("year_id").agg(F.count(F.lit(1)).alias("areas"), q.alias("_q")).select(
        "year_id", "areas",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
    )


def metric_correlation(facts: DataFrame) -> DataFrame:
    """Pearson correlation of every metric pair across areas, per year.

    Each area-year row is expanded into its 55 (metric_a, metric_b) pairs and
    aggregated per (year, pair) with small, code-generated aggregates. A pair
    is used only where both values are present; the correlation is NULL for
    fewer than two such areas or a constant metric.
    """
    values = area_year_values(facts)
    pairs = F.array(*[
        F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"),
                 F.col(a).alias("a"), F.col(b).alias("b"))
        for a, b in combinations(sorted(METRICS), 2)
    ])
    long = values.select("year_id", F.inline(pairs))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    a, b = F.when(both, F.col("a")), F.when(both, F.col("b"))
    stats = long.groupBy("year_id", "metric_a", "metric_b").agg(
        F.count(F.when(both, 1)).alias("pairs"),
        F.corr(a, b).alias("_c"),
        F.var_pop(a).alias("_va"),
        F.var_pop(b).alias("_vb"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("_va") > 0) & (F.col("_vb") > 0)
    return stats.select("year_id", "metric_a", "metric_b", "pairs",
                        F.when(defined, F.col("_c")).alias("correlation"))


def metric_trend_slope(facts: DataFrame) -> DataFrame:
    """Least-squares yearly slope of every metric for every area over its surveyed years."""
    long = to_long(area_year_values(facts), ["area_code", "year_id"], METRICS, "metric", "value")
    x = F.col("year_id").cast("double")
    return long.groupBy("area_code", "metric").agg(
        F.count("value").alias("points"),
        F.regr_slope(F.col("value"), F.when(F.col("value").isNotNull(), x)).alias("_slope"),
    ).select("area_code", "metric", "points", F.when(F.col("points") >= 2, F.col("_slope")).alias("slope"))


def metric_by_year_wide(facts: DataFrame, metric: str = "poverty_rate", years=WIDE_YEARS) -> DataFrame:
    """One metric per area with one column per survey year (largest value of that year)."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    names = [f"value_{y}" for y in years]
    wide = pivot_periods(facts, ["area_code"], metric, years, names)
    return wide.select("area_code", *[F.col(n).cast("double").alias(n) for n in names])


def rent_burden_trend(facts: DataFrame, start: int = 2019, end: int = 2022) -> DataFrame:
    """Rent burden of each area in two survey years and its change in percentage points.

    Burden per area and year uses the largest rent and income of that area
    and year; the change is exact because both burdens carry one decimal.
    """
    values = area_year_values(facts, ["median_gross_rent", "median_income"])
    burden = values.select(
        "area_code", "year_id",
        N.rent_burden_exact("median_gross_rent", "median_income").alias("_burden"),
    )

    def at(year):
        return F.max(F.when(F.col("year_id") == F.lit(year), F.col("_burden")))

    per_area = burden.groupBy("area_code").agg(at(start).alias("_s"), at(end).alias("_e"))
    return per_area.select(
        "area_code",
        F.col("_s").cast("double").alias("burden_start"),
        F.col("_e").cast("double").alias("burden_end"),
        (F.col("_e") - F.col("_s")).cast("double").alias("change"),
    )


def metric_continuity(facts: DataFrame) -> DataFrame:
    """How well each metric agrees, over areas, with itself in the survey year before.

    A low correlation is a sign that the metric changed its meaning, for
    example because its survey variable was renumbered.
    """
    years = facts.select("year_id").where("year_id IS NOT NULL").distinct()
    # One row per survey year, so one task and a broadcast are enough.
    steps = years.select("year_id", F.lag("year_id").over(Window.orderBy("year_id")).alias("prev_year_id")).where("prev_year_id IS NOT NULL")
    before = F.lag(F.struct("year_id", *METRICS)).over(Window.partitionBy("area_code").orderBy("year_id"))
    both = area_year_values(facts).withColumn("before", before).join(F.broadcast(steps), "year_id").where("before.year_id = prev_year_id")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("now"), F.col(f"before.{m}").alias("then")) for m in METRICS])
    long = both.select("year_id", F.inline(pairs)).where("now IS NOT NULL AND then IS NOT NULL")
    varies = (F.min("now") < F.max("now")) & (F.min("then") < F.max("then"))
    spread = F.sqrt(F.var_pop("now") * F.var_pop("then"))
    found = long.groupBy("year_id", "metric").agg(
        F.count("*").alias("areas"), F.when(varies, F.try_divide(F.covar_pop("now", "then"), spread)).alias("correlation"),
        F.avg(F.col("now") - F.col("then")).alias("mean_change"))
    every = steps.withColumn("metric", F.explode(F.array(*map(F.lit, METRICS))))
    return every.join(found, ["year_id", "metric"], "left").select(
        "metric", "year_id", "prev_year_id", F.coalesce("areas", F.lit(0)).cast("bigint").alias("areas"), "correlation", "mean_change")


def scaled_conditions(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Areas with all living conditions of a year; ``x_<metric>`` has mean 0 and standard deviation 1 over them."""
    areas = area_year_values(facts.where(F.col("year_id") == year), CONDITIONS).dropna(subset=CONDITIONS)
    size = areas.agg(*[f(m).alias(f"{name}_{m}") for m in CONDITIONS for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    return areas.withColumns({f"x_{m}": (F.col(m) - F.lit(size[f"mean_{m}"])) / F.lit(size[f"sd_{m}"]) if size[f"sd_{m}"] else F.lit(0.0) for m in CONDITIONS})


def peer_areas(facts: DataFrame, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The k areas most similar to each area in living conditions, wherever they are."""
    return nearest_peers(scaled_conditions(facts, year), [f"x_{m}" for m in CONDITIONS], k)


def place_quartiles(facts: DataFrame, area_dim: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles of every metric over all areas, per state, per county and per city, for every year.

    One pass feeds mergeable quantile summaries at all four levels, so each
    task sends a summary per place, not its rows; ranks are off by at most
    one in ``accuracy``.
    """
    places = ["state", "county", "city"]
    levels = [places[:i] for i in range(4)]
    values = _values_with_place(facts, area_dim, places)
    found = values.groupingSets([["year_id", *level] for level in levels], "year_id", *places).agg(
        F.grouping_id().alias("level"), *[F.struct(F.count(m).alias("areas"), F.percentile_approx(m, [0.25, 0.5, 0.75], accuracy).alias("q")).alias(m) for m in METRICS])
    named = {(1 << 3 - i) - 1: name for i, name in enumerate(["all", *places])}
    level = F.element_at(F.create_map(*[F.lit(x) for pair in named.items() for x in pair]), F.col("level").cast("int"))
    long = found.select(level.alias("level"), *places, "year_id", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("found")) for m in METRICS])))
    return long.where("found.areas > 0 AND (level <> 'city' OR city IS NOT NULL)").select(
        "level", *places, "year_id", "metric", "found.areas", *[F.col("found.q")[i].alias(f"q{p}") for i, p in enumerate((25, 50, 75))])


def index_coverage(facts: DataFrame) -> DataFrame:
    """For every year and set of metrics, how many areas have them all and how many have none.

    An area and year is a bit mask of the metrics it has. Areas are counted per
    mask; sums over all masks that contain a set, or miss it, are then built up
    bit by bit, once per year.
    """
    size = 1 << len(METRICS)
    has = [F.max(F.when(F.col(m).isNotNull(), 1 << i).otherwise(0)) for i, m in enumerate(METRICS)]
    masks = facts.groupBy("area_code", "year_id").agg(sum(has[1:], has[0]).alias("mask"))
    counted = masks.groupBy("year_id", "mask").agg(F.count("area_code").alias("n"))
    # At most one element for each of the 2,048 masks.
    years = counted.groupBy("year_id").agg(F.map_from_entries(F.collect_list(F.struct("mask", "n"))).alias("n"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda mask: F.coalesce(F.element_at("n", mask), F.lit(0)))
    return years.select("year_id", counts.alias("n")).mapInArrow(_coverage, "year_id int, metrics string, areas long, complete long, absent long")


def _coverage(batches):
    names = METRICS
    for batch in batches:
        for year, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            within = np.array(counts).reshape([2] * len(names))  # areas by mask; the last metric is the first axis
            above, below = within.copy(), within.copy()
            for axis in range(len(names)):
                low, high = [(slice(None),) * axis + (i,) for i in (0, 1)]
                above[low] += above[high]
                below[high] += below[low]
            complete, absent = above.ravel(), below.ravel()[::-1]
            sets = range(1, len(complete))
            texts = [",".join(m for i, m in enumerate(names) if mask >> i & 1) for mask in sets]
            yield pa.RecordBatch.from_arrays([pa.array([year] * len(texts), pa.int32()), pa.array(texts), pa.array([sum(counts)] * len(texts), pa.int64()),
                                              pa.array(complete[1:]), pa.array(absent[1:])], ["year_id", "metrics", "areas", "complete", "absent"])


def area_cohorts(facts: DataFrame, year: int = DEFAULT_YEAR, cohorts: int = 2, starts: int = 5) -> DataFrame:
    """Areas of one year sorted into cohorts of similar living conditions by k-means.

    Each condition is scaled to mean 0 and standard deviation 1. Of several
    starts the division with the least sum of squared distances counts.
    Cohorts are numbered by mean poverty rate, lowest first.
    """
    shared_dir(facts.sparkSession)
    areas = scaled_conditions(facts, year)
    points = areas.select("area_code", "poverty_rate", *[f"x_{m}" for m in CONDITIONS]).withColumn("point", array_to_vector(F.array(*[f"x_{m}" for m in CONDITIONS]))).checkpoint()
    if cohorts > 1 and not points.isEmpty():
        models = [KMeans(k=cohorts, featuresCol="point", predictionCol="group", maxIter=100, tol=1e-7, seed=s).fit(points) for s in range(starts)]
        grouped = min(models, key=lambda m: m.summary.trainingCost).transform(points)
    else:
        grouped = points.withColumn("group", F.lit(0))
    # One row per cohort.
    centres = grouped.groupBy("group").agg(F.avg("poverty_rate").alias("poverty"), *[F.avg(f"x_{m}").alias(f"c_{m}") for m in CONDITIONS])
    centres = centres.withColumn("cohort", F.row_number().over(Window.orderBy("poverty", "group")))
    distance = F.sqrt(sum((F.pow(F.col(f"x_{m}") - F.col(f"c_{m}"), 2) for m in CONDITIONS), F.lit(0.0)))
    return grouped.join(F.broadcast(centres), "group").select("area_code", "cohort", distance.alias("distance"))
