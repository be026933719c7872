"""Dashboard jobs: the table behind each chart, read from the fact table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import views as V
from arealens.plans import duck as D
from arealens.schema import DEFAULT_YEAR
from arealens.sources.tables import facts


def view_area_comparison(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Summed income, poverty, unemployment and four-term hardship per area, lowest income first."""
    return V.area_comparison(facts(spark, root), year)


def view_demographics(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Summed Black, Hispanic and White shares per area in long form."""
    return V.demographics(facts(spark, root), year)


def view_hardship(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, order=()) -> DataFrame:
    """Four-term hardship per area in a manual order of areas."""
    return V.hardship(facts(spark, root), year, order)


def view_hardship_map(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Four-term hardship per area with its intensity scaled to the year's range."""
    return V.hardship_map(facts(spark, root), year)


def view_income(spark: SparkSession, root: str) -> DataFrame:
    """Median income summed over all years per area, highest first."""
    return V.income(facts(spark, root))


def view_poverty_series(spark: SparkSession, root: str) -> DataFrame:
    """Poverty per area and year over all years, for a line chart."""
    return V.poverty_series(facts(spark, root))


def view_poverty_unemployment(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One poverty and unemployment pair per area, for a scatter plot."""
    return V.poverty_unemployment(facts(spark, root), year)


def view_rent_burden(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Summed rent burden per area, highest first, with no filter on missing inputs."""
    return V.rent_burden(facts(spark, root), year)


def view_heatmap(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, order=(), measures=tuple(V.HEATMAP_MEASURES)) -> DataFrame:
    """Up to five indicators per area on one shared scale, in a manual area order."""
    return V.heatmap(facts(spark, root), year, order, measures)


_H4 = "ROUND((" + " + ".join(D.ex(c) for c in
                             ["poverty_rate", "unemployment_rate", "uninsured_rate", "no_vehicle_pct"]) + ") * 0.25, 1)"

VIEW_AREA_COMPARISON_SQL = f"""
SELECT area_code, CAST(SUM(median_income) AS BIGINT) AS median_income,
       SUM(poverty_rate) AS poverty_rate, SUM(unemployment_rate) AS unemployment_rate,
       CAST(SUM({_H4}) AS DOUBLE) AS hardship_index
FROM socio_facts WHERE year_id = 2022 GROUP BY area_code
ORDER BY median_income ASC NULLS LAST, area_code NULLS LAST
"""

VIEW_DEMOGRAPHICS_SQL = """
WITH s AS (
  SELECT area_code, SUM(pct_black) AS b, SUM(pct_hispanic) AS h, SUM(pct_white) AS w
  FROM socio_facts WHERE year_id = 2022 GROUP BY area_code)
SELECT area_code, 'Black Population' AS measure, b AS value, b AS black_total FROM s
UNION ALL SELECT area_code, 'Hispanic Population', h, b FROM s
UNION ALL SELECT area_code, 'White Population', w, b FROM s
"""

VIEW_HARDSHIP_SQL = f"""
SELECT area_code, CAST(SUM({_H4}) AS DOUBLE) AS hardship_index, CAST(NULL AS INTEGER) AS position
FROM socio_facts WHERE year_id = 2022 GROUP BY area_code
"""

VIEW_HARDSHIP_MAP_SQL = f"""
WITH a AS (
  SELECT area_code, CAST(SUM({_H4}) AS DOUBLE) AS hardship_index
  FROM socio_facts WHERE year_id = 2022 AND area_code IS NOT NULL GROUP BY area_code),
b AS (SELECT MIN(hardship_index) AS lo, MAX(hardship_index) AS hi FROM a)
SELECT area_code, hardship_index,
       CASE WHEN hardship_index IS NULL OR hi = lo THEN NULL
            ELSE (hardship_index - lo) / (hi - lo) END AS intensity
FROM a, b
"""

VIEW_INCOME_SQL = """
SELECT area_code, CAST(SUM(median_income) AS BIGINT) AS median_income
FROM socio_facts GROUP BY area_code ORDER BY median_income DESC NULLS LAST, area_code NULLS LAST
"""

VIEW_POVERTY_SERIES_SQL = """
SELECT area_code, year_id AS year, SUM(poverty_rate) AS poverty_rate
FROM socio_facts GROUP BY area_code, year_id
"""

VIEW_POVERTY_UNEMPLOYMENT_SQL = """
SELECT area_code, SUM(poverty_rate) AS poverty_rate, SUM(unemployment_rate) AS unemployment_rate
FROM socio_facts WHERE year_id = 2022 GROUP BY area_code
"""

VIEW_RENT_BURDEN_SQL = f"""
SELECT area_code, SUM({D.rent_burden()}) AS rent_burden_pct
FROM socio_facts WHERE year_id = 2022 GROUP BY area_code
ORDER BY rent_burden_pct DESC NULLS LAST, area_code NULLS LAST
"""

VIEW_HEATMAP_SQL = """
WITH s AS (
  SELECT area_code, SUM(hs_grad_rate) AS hs_grad_rate, SUM(no_vehicle_pct) AS no_vehicle_pct,
         SUM(poverty_rate) AS poverty_rate, SUM(unemployment_rate) AS unemployment_rate,
         SUM(uninsured_rate) AS uninsured_rate
  FROM socio_facts WHERE year_id = 2022 GROUP BY area_code),
l AS (
  SELECT area_code, 'hs_grad_rate' AS measure, hs_grad_rate AS value FROM s
  UNION ALL SELECT area_code, 'no_vehicle_pct', no_vehicle_pct FROM s
  UNION ALL SELECT area_code, 'poverty_rate', poverty_rate FROM s
  UNION ALL SELECT area_code, 'unemployment_rate', unemployment_rate FROM s
  UNION ALL SELECT area_code, 'uninsured_rate', uninsured_rate FROM s),
b AS (SELECT MIN(value) AS lo, MAX(value) AS hi FROM l)
SELECT area_code, measure, value,
       CASE WHEN value IS NULL OR hi = lo THEN NULL ELSE (value - lo) / (hi - lo) END AS scaled,
       CAST(NULL AS INTEGER) AS position
FROM l, b
"""
