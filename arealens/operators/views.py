"""Dashboard datasets: the table behind each chart, as DataFrame operators.

Every measure is a sum over fact rows (an area-year loaded twice counts
twice; a sum of only NULLs is NULL). Calculated measures are rounded per row
and then summed, in decimals so the sum is exact. Global ranges for colour
scales are scalar subqueries: Spark computes them once with partial
aggregation and inlines the value, so there is neither a cross join nor a
driver round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions import numeric as N
from arealens.operators.values import filter_measures, manual_position, scaled_to_range, sort_by, sum_measures
from arealens.schema import DEFAULT_YEAR


def _year(facts: DataFrame, year: int) -> DataFrame:
    return facts.where(F.col("year_id") == F.lit(year))


def _by_area():
    return F.col("area_code").asc_nulls_last()


def area_comparison(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Summed income, poverty, unemployment and four-term hardship per area, lowest income first."""
    per_area = _year(facts, year).groupBy("area_code").agg(
        *[F.sum(c).alias(c) for c in ("median_income", "poverty_rate", "unemployment_rate")],
        N.hardship_four_sum().alias("hardship_index"),
    )
    return sort_by(per_area, "median_income", descending=False)


DEMOGRAPHIC_MEASURES = [
    ("Black Population", "pct_black"),
    ("Hispanic Population", "pct_hispanic"),
    ("White Population", "pct_white"),
]


def demographics(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Summed Black, Hispanic and White shares per area, three rows per area.

    ``black_total`` repeats the area's Black share on every row so a chart
    can order areas by it.
    """
    sums = sum_measures(_year(facts, year), ["area_code"], [c for _, c in DEMOGRAPHIC_MEASURES])
    rows = F.array(*[F.struct(F.lit(label).alias("measure"), F.col(c).alias("value"))
                     for label, c in DEMOGRAPHIC_MEASURES])
    return sums.select(
        "area_code", F.inline(rows), F.col("pct_black").alias("black_total")
    ).orderBy(F.col("black_total").desc_nulls_last(), _by_area(), "measure")


def _hardship_by_area(facts: DataFrame, year: int) -> DataFrame:
    return _year(facts, year).groupBy("area_code").agg(
        N.hardship_four_sum().alias("hardship_index")
    )


def hardship(facts: DataFrame, year: int = DEFAULT_YEAR, order=()) -> DataFrame:
    """Four-term hardship per area with its place in a manual order of areas."""
    return (
        _hardship_by_area(facts, year)
        .withColumn("position", manual_position(F.col("area_code"), list(order)))
        .orderBy(F.col("position").asc_nulls_last(), _by_area())
    )


def hardship_map(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Four-term hardship per area with its intensity scaled to that year's range."""
    per_area = _hardship_by_area(facts.where(F.col("area_code").isNotNull()), year)
    return scaled_to_range(per_area, "hardship_index", "intensity")


def income(facts: DataFrame) -> DataFrame:
    """Median income summed over all years and rows per area, highest first."""
    return sort_by(sum_measures(facts, ["area_code"], ["median_income"]), "median_income")


def poverty_series(facts: DataFrame) -> DataFrame:
    """Summed poverty per area and year, over all years, for a line chart."""
    return (
        facts.groupBy("area_code", "year_id")
        .agg(F.sum("poverty_rate").alias("poverty_rate"))
        .select("area_code", F.col("year_id").alias("year"), "poverty_rate")
        .orderBy(_by_area(), "year")
    )


def poverty_unemployment(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One summed (poverty, unemployment) pair per area, for a scatter plot."""
    return sum_measures(_year(facts, year), ["area_code"], ["poverty_rate", "unemployment_rate"])


def rent_burden(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Summed per-row rent burden per area, highest first, with no filter on missing inputs."""
    per_area = _year(facts, year).groupBy("area_code").agg(
        F.sum(N.rent_burden_exact()).cast("double").alias("rent_burden_pct"))
    return sort_by(per_area, "rent_burden_pct")


HEATMAP_MEASURES = ["hs_grad_rate", "no_vehicle_pct", "poverty_rate", "unemployment_rate", "uninsured_rate"]


def heatmap(facts: DataFrame, year: int = DEFAULT_YEAR, order=(), measures=tuple(HEATMAP_MEASURES)) -> DataFrame:
    """Summed indicators per area on one shared scale, in a manual area order; only the listed ones count."""
    sums = sum_measures(_year(facts, year), ["area_code"], HEATMAP_MEASURES)
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in HEATMAP_MEASURES])
    long = filter_measures(sums.select("area_code", F.inline(rows)), measures)
    return (
        scaled_to_range(long, "value")
        .withColumn("position", manual_position(F.col("area_code"), list(order)))
        .orderBy(F.col("position").asc_nulls_last(), _by_area(), "measure")
    )
