"""Jobs that compare areas with each other: peers, the most deprived, spread, coverage, and what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.functions.numeric import HARDSHIP_FOUR
from arealens.operators import analytics as A
from arealens.operators import dominance, estimates
from arealens.plans.facts import _V
from arealens.schema import DEFAULT_BENCHMARK, DEFAULT_YEAR, METRICS
from arealens.sources.tables import facts, read_table


def peer_areas(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The k areas most similar to each area in living conditions, wherever they are."""
    return A.peer_areas(facts(spark, root), year, k)


def most_deprived_areas(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Areas that no other area exceeds in deprivation on all four indicators."""
    return dominance.most_deprived_areas(facts(spark, root), year)


def matched_comparison(spark: SparkSession, root: str, area: str = DEFAULT_BENCHMARK, metric: str = "median_income", until: int = 2019) -> DataFrame:
    """The comparison area beside the mix of other areas that matched it until a year."""
    return estimates.matched_comparison(facts(spark, root), area, metric, until)


def fill_missing_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Estimates of all metric values that the survey left out, with their typical error."""
    return estimates.missing_values(facts(spark, root))


def place_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of every metric over all areas, per state, county and city, for every year."""
    return A.place_quartiles(facts(spark, root), read_table(spark, root, "area_dim"))


def index_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every year and set of metrics, how many areas have them all and how many have none."""
    return A.index_coverage(facts(spark, root))


# -- reference SQL -------------------------------------------------------------

MOST_DEPRIVED_AREAS_SQL = f"""
WITH {_V},
a AS (SELECT area_code, {', '.join(HARDSHIP_FOUR)} FROM v
      WHERE year_id = {DEFAULT_YEAR} AND {' AND '.join(f'{m} IS NOT NULL' for m in HARDSHIP_FOUR)})
SELECT * FROM a WHERE NOT EXISTS (
  SELECT 1 FROM a b WHERE {' AND '.join(f'b.{m} >= a.{m}' for m in HARDSHIP_FOUR)}
                    AND ({' OR '.join(f'b.{m} > a.{m}' for m in HARDSHIP_FOUR)}))
"""

PEER_AREAS_SQL = f"""
WITH {_V},
a AS (SELECT * FROM v WHERE year_id = {DEFAULT_YEAR} AND {' AND '.join(f'{m} IS NOT NULL' for m in A.CONDITIONS)}),
s AS (SELECT {', '.join(f'AVG({m}) AS mean_{m}, STDDEV_POP({m}) AS sd_{m}' for m in A.CONDITIONS)} FROM a),
x AS (SELECT area_code, {', '.join(f'COALESCE(({m} - mean_{m}) / NULLIF(sd_{m}, 0), 0) AS {m}' for m in A.CONDITIONS)} FROM a, s),
d AS (SELECT p.area_code, q.area_code AS peer_code,
             ROUND(SQRT({' + '.join(f'POWER(p.{m} - q.{m}, 2)' for m in A.CONDITIONS)}), 9) AS distance
      FROM x p JOIN x q ON p.area_code <> q.area_code)
SELECT area_code, CAST(ROW_NUMBER() OVER (PARTITION BY area_code ORDER BY distance, peer_code) AS INTEGER) AS rank, peer_code, distance
FROM d QUALIFY rank <= 5
"""

INDEX_COVERAGE_SQL = f"""
WITH m AS (SELECT year_id, area_code, {' + '.join(f'{1 << i} * MAX(CAST({m} IS NOT NULL AS INTEGER))' for i, m in enumerate(METRICS))} AS mask
           FROM socio_facts GROUP BY year_id, area_code)
SELECT year_id, CONCAT_WS(',', {', '.join(f"CASE WHEN s & {1 << i} > 0 THEN '{m}' END" for i, m in enumerate(METRICS))}) AS metrics,
       COUNT(area_code) AS areas, COUNT(area_code) FILTER (mask & s = s) AS complete, COUNT(area_code) FILTER (mask & s = 0) AS absent
FROM m, RANGE(1, {1 << len(METRICS)}) r(s) GROUP BY year_id, s
"""
