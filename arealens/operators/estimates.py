"""Estimates from other years and other areas: missing metric values, and a matched mix of areas."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.operators.sums import array_sums, matrix
from arealens.operators.values import area_year_values
from arealens.schema import DEFAULT_BENCHMARK, METRICS, WHOLE_METRICS
from arealens.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package

#: Amounts of money change in proportion, so they are estimated by their logarithms.
AMOUNTS = [m in WHOLE_METRICS for m in METRICS]


# -- missing values --------------------------------------------------------------


def _cubes(batch: pa.RecordBatch, years: list[int]) -> np.ndarray:
    """The values of each area of a batch by metric and year, NaN where missing."""
    rows = batch.column("rows")
    entries, at = rows.flatten(), np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
    found = np.full((len(rows), len(METRICS), len(years)), np.nan)
    place = np.searchsorted(years, entries.field("year_id").to_numpy())
    for i, m in enumerate(METRICS):
        found[at, i, place] = entries.field(m).to_numpy(zero_copy_only=False)
    return found


def _on_scale(cubes: np.ndarray) -> np.ndarray:
    """Amounts as logarithms; an amount of 0 says nothing about other years."""
    with np.errstate(divide="ignore", invalid="ignore"):
        logs = np.log(np.where(cubes > 0, cubes, np.nan))
    return np.where(np.array(AMOUNTS)[:, None], logs, cubes)


def _moments(cubes: np.ndarray) -> np.ndarray:
    """Per metric: number and sum of each year's values, and number, sum and sum of squares of every two years' differences."""
    x = _on_scale(cubes)
    known, apart = ~np.isnan(x), x[:, :, :, None] - x[:, :, None]
    both = ~np.isnan(apart)
    apart = np.where(both, apart, 0)
    return np.concatenate([np.ravel(a) for a in (known.sum(0), np.where(known, x, 0).sum(0), both.sum(0), apart.sum(0), (apart**2).sum(0))])


class YearModel:
    """How far a metric's values of two years lie apart, as found over all areas.

    An area's missing value is the year's mean plus a weighted sum of the
    area's known departures from their years' means. The weights add up to 1,
    so an area's own level is kept, and make the expected error smallest.
    """

    def __init__(self, sums: np.ndarray, years: int):
        cells = len(METRICS) * years
        n, total = sums[: 2 * cells].reshape(2, len(METRICS), years)
        pairs, apart, squares = sums[2 * cells :].reshape(3, len(METRICS), years, years)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.means = total / n
            self.apart = (squares / pairs - (apart / pairs) ** 2) / 2
            self.apart = np.where(pairs > 0, self.apart, np.nanmax(np.where(pairs > 0, self.apart, 0), axis=(1, 2), keepdims=True))
        self.weights: dict[tuple, np.ndarray] = {}

    def weights_for(self, metric: int, known: np.ndarray) -> np.ndarray:
        """A row of weights for each year, given which years an area knows; none on the year itself."""
        key = (metric, known.tobytes())
        if key not in self.weights:
            found = np.zeros((len(known), len(known)))
            for year in range(len(known)):
                rows = np.flatnonzero(known & (np.arange(len(known)) != year))
                if len(rows):
                    system = np.pad(self.apart[metric][np.ix_(rows, rows)], ((0, 1), (0, 1)), constant_values=1.0)
                    system[-1, -1] = 0
                    found[year, rows] = np.linalg.lstsq(system, np.append(self.apart[metric][rows, year], 1), rcond=None)[0][:-1]
            self.weights[key] = found
        return self.weights[key]

    def estimates(self, cubes: np.ndarray) -> np.ndarray:
        """Every value of ``cubes`` as the other years of its area and metric suggest it."""
        scaled, found = _on_scale(cubes), np.empty_like(cubes)
        for metric, means in enumerate(self.means):
            usual = np.where(np.isnan(means), np.nanmean(means) if not np.isnan(means).all() else 0.0, means)
            departures = scaled[:, metric] - usual
            patterns, which = np.unique(~np.isnan(departures), axis=0, return_inverse=True)
            for i, known in enumerate(patterns):
                rows = np.flatnonzero(which == i)
                found[rows, metric] = usual + np.nan_to_num(departures[rows]) @ self.weights_for(metric, known).T
            if AMOUNTS[metric]:
                found[:, metric] = np.exp(found[:, metric])
        return found


def missing_values(facts: DataFrame) -> DataFrame:
    """``area_code, year_id, metric, estimate, typical_error`` for every value an area lacks though others have it.

    Each known value is also estimated from the rest of its area; the mean size
    of those errors is the metric's ``typical_error``. Estimates stay within the
    metric's known range.
    """
    shared_dir(facts.sparkSession)
    values = area_year_values(facts)
    ranges = values.agg(*[f(m) for m in METRICS for f in (F.min, F.max)]).first()
    low, high = np.array([np.nan if v is None else v for v in ranges], float).reshape(-1, 2).T
    years = sorted(r.year_id for r in facts.select("year_id").where("year_id IS NOT NULL").distinct().collect())
    schema = "area_code string, year_id int, metric string, estimate double, typical_error double"
    if not years:
        return facts.sparkSession.createDataFrame([], schema)
    areas = values.groupBy("area_code").agg(F.collect_list(F.struct("year_id", *METRICS)).alias("rows")).checkpoint()
    cells = len(METRICS) * len(years)
    sums = array_sums(areas, lambda batch: _moments(_cubes(batch, years)), cells * (2 + 3 * len(years)))
    model = YearModel(sums, len(years))

    def guesses(cubes: np.ndarray) -> np.ndarray:
        return np.clip(model.estimates(cubes), low[:, None], high[:, None])

    def errors(batch: pa.RecordBatch) -> np.ndarray:
        cubes = _cubes(batch, years)
        missed = np.abs(guesses(cubes) - cubes)
        return np.array([(~np.isnan(missed)).sum((0, 2)), np.nansum(missed, (0, 2))])

    n, total = array_sums(areas, errors, 2 * len(METRICS)).reshape(2, -1)
    typical = total / np.maximum(n, 1)
    offered = array_sums(areas, lambda batch: (~np.isnan(_cubes(batch, years))).sum(0), cells).reshape(len(METRICS), -1) > 0

    def fill(batches):
        for batch in batches:
            cubes, codes = _cubes(batch, years), batch.column("area_code").to_pylist()
            area, metric, year = np.nonzero(np.isnan(cubes) & offered)
            if not len(area):
                continue
            columns = ([codes[a] for a in area], np.array(years, np.int32)[year], np.array(METRICS)[metric].tolist(), guesses(cubes)[area, metric, year], typical[metric])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["area_code", "year_id", "metric", "estimate", "typical_error"])

    return areas.mapInArrow(fill, schema)


# -- a matched mix of areas --------------------------------------------------------

#: Weight of the mix's evenness against its match, from start to end, and steps tried at once.
EVENNESS, STEPS = (1.0, 1e-2, 1e-4, 1e-6, 1e-8), 0.5 ** np.arange(12)


def mix_weights(x: np.ndarray, point: np.ndarray, evenness: float) -> np.ndarray:
    """The weight of each row of ``x`` at a point of the dual problem: a residual for each year, then a level."""
    return np.maximum(0, x @ point[:-1] - point[-1]) / evenness


def matching_point(others: DataFrame, columns: list[str], count: int) -> np.ndarray:
    """Where the least-squares mix of the rows that adds up to 0 in every column lies in the dual problem.

    Weights are at least 0 and add up to 1. The dual has one unknown per column
    and one more, however many rows there are, and each Newton step needs only
    sums of products over the rows. The best of several step lengths is taken.
    """
    width = len(columns) + 1
    point = np.append(np.zeros(width - 1), -EVENNESS[0] / count)
    for evenness in EVENNESS:
        trials, last = [point], np.inf
        for _ in range(50):
            def partial(batch: pa.RecordBatch, trials=trials, evenness=evenness) -> np.ndarray:
                x, found = matrix(batch, columns), []
                for trial in trials:
                    w = mix_weights(x, trial, evenness)
                    used = np.column_stack([x, -np.ones(len(x))])[w > 0]
                    found.append(np.concatenate([[(w**2).sum() * evenness / 2], used.T @ w[w > 0], (used.T @ used).ravel() / evenness]))
                return np.concatenate(found)

            sums = array_sums(others, partial, len(trials) * (1 + width + width**2)).reshape(len(trials), -1)
            heights = [s[0] + (t[:-1] ** 2).sum() / 2 + t[-1] for s, t in zip(sums, trials)]
            best = int(np.argmin(heights))
            if heights[best] >= last - 1e-12 * abs(last):
                break
            point, last = trials[best], heights[best]
            slope = sums[best, 1 : width + 1] + np.append(point[:-1], 1.0)
            bend = sums[best, width + 1 :].reshape(width, width) + np.diag(np.append(np.ones(width - 1), 0.0))
            if np.abs(slope).max() < 1e-7:
                break
            trials = list(point - STEPS[:, None] * np.linalg.lstsq(bend, slope, rcond=None)[0])
    return point


def matched_comparison(facts: DataFrame, area: str = DEFAULT_BENCHMARK, metric: str = "median_income", until: int = 2019) -> DataFrame:
    """``year_id, actual, matched, gap``: an area beside the mix of others that comes closest to it up to a year.

    Others count if they have the metric in all of the area's years. Among
    equally close mixes the most even one is taken.
    """
    spark = facts.sparkSession
    shared_dir(spark)
    values = area_year_values(facts, [metric]).where(F.col(metric).isNotNull())
    actual = {r.year_id: r[metric] for r in values.where(F.col("area_code") == area).collect()}  # a row per survey year
    years = sorted(actual)
    fitted = [f"y{y}" for y in years if y <= until]
    schema = "year_id int, actual double, matched double, gap double"
    scale = max([abs(actual[y]) for y in years], default=0) or 1.0
    gaps = [F.max(F.when(F.col("year_id") == y, (F.col(metric) - actual[y]) / scale)).alias(f"y{y}") for y in years]
    others = values.where(F.col("area_code") != area).groupBy("area_code").agg(*gaps, F.lit(0)).dropna().checkpoint() if fitted else None
    count = others.count() if fitted else 0
    if not count:
        return spark.createDataFrame([], schema)
    point, columns = matching_point(others, fitted, count), [f"y{y}" for y in years]

    def mix(batch: pa.RecordBatch) -> np.ndarray:
        w = mix_weights(matrix(batch, fitted), point, EVENNESS[-1])
        return np.append(w @ matrix(batch, columns), w.sum())

    sums = array_sums(others, mix, len(years) + 1)
    gap = -sums[:-1] / sums[-1] * scale
    return spark.createDataFrame(pd.DataFrame({"year_id": years, "actual": [actual[y] for y in years], "matched": [actual[y] - g for y, g in zip(years, gap)], "gap": gap}), schema)
