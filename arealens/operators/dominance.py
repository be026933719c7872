"""Areas that no other area exceeds on every indicator at once."""

from __future__ import annotations

import sys
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions.numeric import HARDSHIP_FOUR
from arealens.operators.joins import join_by_counted_key
from arealens.operators.values import area_year_values
from arealens.schema import DEFAULT_YEAR
from arealens.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package

#: Ranges that each indicator is cut into, and rows compared at once.
RANGES, CHUNK = 6, 1000


def unexceeded(x: np.ndarray) -> np.ndarray:
    """Places of the rows that no other row exceeds: none is at least as great everywhere and greater somewhere.

    A row that exceeds another has the greater sum, or the same after rounding
    and comes later in dictionary order, so each row is compared with what was
    kept before it only.
    """
    order = np.lexsort([*x.T[::-1], x.sum(1)])[::-1]
    kept = np.zeros(0, int)

    def exceeded(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
        found = np.zeros(len(rows), bool)
        for at in range(0, len(by), CHUNK):
            other = x[by[at : at + CHUNK]][None]
            found |= ((other >= x[rows][:, None]).all(2) & (other > x[rows][:, None]).any(2)).any(1)
        return found

    for at in range(0, len(order), CHUNK):
        rows = order[at : at + CHUNK]
        rows = rows[~exceeded(rows, kept)]
        kept = np.append(kept, rows[~exceeded(rows, rows)])
    return kept


def unexceeded_points(points: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows of ``columns`` that no other row exceeds.

    Tasks first drop what their own rows exceed. The rest is sorted into cells,
    a range of every column each. Cells below another in all columns are
    dropped whole; the rows of a cell are then compared with those cells only
    that are nowhere below it.
    """
    def reduced(parts):
        for part in parts:
            yield part.iloc[unexceeded(part[columns].to_numpy())]

    shared_dir(points.sparkSession)
    points = points.select(*columns).distinct().mapInPandas(reduced, points.select(*columns).schema).checkpoint()
    cuts = points.approxQuantile(columns, [i / RANGES for i in range(1, RANGES)], 0.01)
    cell = F.array(*[sum((F.col(c) >= F.lit(v)).cast("int") for v in sorted(set(vs))) if vs else F.lit(0) for c, vs in zip(columns, cuts)])
    placed = points.withColumn("cell", cell)
    cells = [tuple(r.cell) for r in placed.select("cell").distinct().collect()]  # at most RANGES for each column, multiplied
    cells = [a for a in cells if not any(all(x < y for x, y in zip(a, b)) for b in cells)]
    compared = [(list(b), list(a)) for a, b in product(cells, cells) if all(x <= y for x, y in zip(a, b))]
    if not compared:
        return points
    pairs = points.sparkSession.createDataFrame(compared, "cell array<int>, target array<int>")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = rows.iloc[unexceeded(rows[columns].to_numpy())]
        return found.loc[found["own"], columns]

    dealt = placed.join(F.broadcast(pairs), "cell").select("target", (F.col("cell") == F.col("target")).alias("own"), *columns)
    return dealt.groupBy("target").applyInPandas(compare, points.schema)


def most_deprived_areas(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Areas that no other area exceeds in poverty, unemployment, lack of insurance and lack of a vehicle.

    Whatever weights an index gives the four, its most deprived area is among them.
    """
    columns = list(HARDSHIP_FOUR)
    areas = area_year_values(facts.where(F.col("year_id") == year), columns).dropna(subset=columns)
    counted = areas.groupBy(*columns).agg(F.count("*").alias("n_areas"))
    found = counted.join(unexceeded_points(counted, columns), columns)
    return join_by_counted_key(areas, found, columns, "n_areas").select("area_code", *columns)
