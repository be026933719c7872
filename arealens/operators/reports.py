"""The analysis reports over the fact table, as DataFrame operators.

One-year reports filter on ``year_id`` (pushed into the Parquet scan) and
keep repeated area-years as repeated rows. Trend reports group by area with
conditional maxima, which plans one exchange with partial aggregation and
keeps areas that lack the requested years. Orders are for display: NULLs
last in both directions, ties broken by area code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions import numeric as N
from arealens.operators.values import pivot_periods, sort_by
from arealens.schema import DEFAULT_TREND_YEARS, DEFAULT_YEAR, SUMMARY_METRIC_ORDER


def _one_year(facts: DataFrame, year: int) -> DataFrame:
    return facts.where(F.col("year_id") == F.lit(year))


def _by_area():
    return F.col("area_code").asc_nulls_last()


def income_snapshot(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Income, poverty and unemployment per fact row of one year, highest income first."""
    rows = _one_year(facts, year).select("area_code", "median_income", "poverty_rate", "unemployment_rate")
    return sort_by(rows, "median_income")


def deprivation_snapshot(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Poverty, unemployment, schooling, food aid and insurance per row of one year, poorest first."""
    rows = _one_year(facts, year).select(
        "area_code", "poverty_rate", "unemployment_rate", "hs_grad_rate", "snap_rate", "uninsured_rate")
    return sort_by(rows, "poverty_rate")


def rent_burden_report(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rent as a percent of monthly income for rows with both inputs, highest burden first.

    A zero income keeps its row with a NULL burden.
    """
    rows = (
        _one_year(facts, year)
        .where(F.col("median_income").isNotNull() & F.col("median_gross_rent").isNotNull())
        .select("area_code", "median_gross_rent", "median_income",
                N.rent_burden().alias("rent_burden_pct"))
    )
    return sort_by(rows, "rent_burden_pct")


def poverty_trend(facts: DataFrame, years=DEFAULT_TREND_YEARS) -> DataFrame:
    """Poverty per area in each given year and the change from the first to the last."""
    first, last = years[0], years[-1]
    cols = [f"poverty_{y}" for y in years]
    change = f"change_{first}_to_{last}"
    wide = pivot_periods(facts, ["area_code"], "poverty_rate", years, cols)
    rows = wide.withColumn(change, N.diff_round1(cols[-1], cols[0])).select("area_code", *cols, change)
    return sort_by(rows, change, descending=False)


def income_trend(facts: DataFrame, years=DEFAULT_TREND_YEARS) -> DataFrame:
    """Income per area in each given year and its percent growth from the first to the last."""
    cols = [f"income_{y}" for y in years]
    growth = N.ratio_round1((F.col(cols[-1]) - F.col(cols[0])) * F.lit(100), F.col(cols[0]))
    wide = pivot_periods(facts, ["area_code"], "median_income", years, cols)
    return sort_by(wide.withColumn("pct_change", growth).select("area_code", *cols, "pct_change"), "pct_change")


def demographic_breakdown(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Ethnic shares with poverty and income per fact row of one year, by area."""
    return (
        _one_year(facts, year)
        .select("area_code", "pct_black", "pct_hispanic", "pct_white", "poverty_rate", "median_income")
        .orderBy(_by_area())
    )


def hardship_report(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Five-term hardship per fact row of one year, most hardship first."""
    rows = _one_year(facts, year).select(
        "area_code", "poverty_rate", "unemployment_rate", "uninsured_rate", "snap_rate",
        "no_vehicle_pct", N.hardship_five().alias("hardship_index"))
    return sort_by(rows, "hardship_index")


def full_summary(facts: DataFrame) -> DataFrame:
    """Every fact row with rent burden and five-term hardship, by area and year."""
    return facts.select(
        "area_code",
        F.col("year_id").alias("year"),
        *SUMMARY_METRIC_ORDER,
        N.rent_burden().alias("rent_burden_pct"),
        N.hardship_five().alias("hardship_index"),
    ).orderBy(_by_area(), F.col("year").asc_nulls_last())
