"""Report jobs: read the fact table from a folder and run one report.

Each job takes the SparkSession and the folder holding the tables. The SQL
constants state, for DuckDB over the same tables, what each report returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import reports as R
from arealens.plans import duck as D
from arealens.schema import DEFAULT_TREND_YEARS, DEFAULT_YEAR
from arealens.sources.tables import facts


def income_snapshot(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Income, poverty and unemployment of every area in one year, highest income first."""
    return R.income_snapshot(facts(spark, root), year)


def deprivation_snapshot(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Poverty, unemployment, schooling, food aid and insurance per area in one year."""
    return R.deprivation_snapshot(facts(spark, root), year)


def rent_burden_report(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Monthly rent as a percent of monthly income per area in one year."""
    return R.rent_burden_report(facts(spark, root), year)


def poverty_trend(spark: SparkSession, root: str, years=DEFAULT_TREND_YEARS) -> DataFrame:
    """Poverty of each area in the trend years and its change from first to last."""
    return R.poverty_trend(facts(spark, root), years)


def income_trend(spark: SparkSession, root: str, years=DEFAULT_TREND_YEARS) -> DataFrame:
    """Median income of each area in the trend years and its percent growth."""
    return R.income_trend(facts(spark, root), years)


def demographic_breakdown(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Ethnic shares with poverty and income per area in one year."""
    return R.demographic_breakdown(facts(spark, root), year)


def hardship_report(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Five-indicator hardship score per area in one year."""
    return R.hardship_report(facts(spark, root), year)


def full_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with both derived scores, for a dashboard."""
    return R.full_summary(facts(spark, root))


INCOME_SNAPSHOT_SQL = """
SELECT area_code, median_income, poverty_rate, unemployment_rate
FROM socio_facts WHERE year_id = 2022
ORDER BY median_income DESC NULLS LAST, area_code NULLS LAST
"""

DEPRIVATION_SNAPSHOT_SQL = """
SELECT area_code, poverty_rate, unemployment_rate, hs_grad_rate, snap_rate, uninsured_rate
FROM socio_facts WHERE year_id = 2022
ORDER BY poverty_rate DESC NULLS LAST, area_code NULLS LAST
"""

RENT_BURDEN_REPORT_SQL = f"""
SELECT area_code, median_gross_rent, median_income, {D.rent_burden()} AS rent_burden_pct
FROM socio_facts
WHERE year_id = 2022 AND median_income IS NOT NULL AND median_gross_rent IS NOT NULL
ORDER BY rent_burden_pct DESC NULLS LAST, area_code NULLS LAST
"""

POVERTY_TREND_SQL = f"""
WITH t AS (
  SELECT area_code,
         MAX(CASE WHEN year_id = 2019 THEN poverty_rate END) AS poverty_2019,
         MAX(CASE WHEN year_id = 2021 THEN poverty_rate END) AS poverty_2021,
         MAX(CASE WHEN year_id = 2022 THEN poverty_rate END) AS poverty_2022
  FROM socio_facts GROUP BY area_code)
SELECT area_code, poverty_2019, poverty_2021, poverty_2022,
       {D.diff_r1('poverty_2022', 'poverty_2019')} AS change_2019_to_2022
FROM t ORDER BY change_2019_to_2022 ASC NULLS LAST, area_code NULLS LAST
"""

INCOME_TREND_SQL = f"""
WITH t AS (
  SELECT area_code,
         MAX(CASE WHEN year_id = 2019 THEN median_income END) AS income_2019,
         MAX(CASE WHEN year_id = 2021 THEN median_income END) AS income_2021,
         MAX(CASE WHEN year_id = 2022 THEN median_income END) AS income_2022
  FROM socio_facts GROUP BY area_code)
SELECT area_code, income_2019, income_2021, income_2022,
       {D.ratio_r1('(income_2022 - income_2019) * 100', 'income_2019')} AS pct_change
FROM t ORDER BY pct_change DESC NULLS LAST, area_code NULLS LAST
"""

DEMOGRAPHIC_BREAKDOWN_SQL = """
SELECT area_code, pct_black, pct_hispanic, pct_white, poverty_rate, median_income
FROM socio_facts WHERE year_id = 2022 ORDER BY area_code NULLS LAST
"""

HARDSHIP_REPORT_SQL = f"""
SELECT area_code, poverty_rate, unemployment_rate, uninsured_rate, snap_rate, no_vehicle_pct,
       {D.hardship_five()} AS hardship_index
FROM socio_facts WHERE year_id = 2022
ORDER BY hardship_index DESC NULLS LAST, area_code NULLS LAST
"""

FULL_SUMMARY_SQL = f"""
SELECT area_code, year_id AS year, median_income, poverty_rate, unemployment_rate, hs_grad_rate,
       uninsured_rate, snap_rate, median_gross_rent, no_vehicle_pct, pct_black, pct_hispanic,
       pct_white, {D.rent_burden()} AS rent_burden_pct, {D.hardship_five()} AS hardship_index
FROM socio_facts ORDER BY area_code NULLS LAST, year NULLS LAST
"""
