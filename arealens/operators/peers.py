"""The most similar areas of every area, without comparing all pairs.

Areas with equal values are one point. Points are sorted into the leaves of a
tree that halves the widest range again and again. The nearest points within a
point's own leaf bound the distance to its peers, so it visits only those other
leaves that lie within that distance. The result is exact for any tree.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealens.operators.joins import join_by_counted_key
from arealens.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package

#: Points in a leaf, levels of the tree, points it is planned from, and digits of a distance.
LEAF, LEVELS, PLANNED_FROM, DIGITS = 1000, 14, 100_000, 9
CHUNK = 500


def split_points(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Column and value at which each inner node of the tree splits; node i has children 2i + 1 and 2i + 2."""
    columns, values = np.zeros(2**levels - 1, int), np.zeros(2**levels - 1)
    parts = {0: sample}
    for node in range(len(columns)):
        part = parts.pop(node)
        if len(part):
            columns[node] = np.ptp(part, axis=0).argmax()
            values[node] = np.median(part[:, columns[node]])
        right = part[:, columns[node]] > values[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[~right], part[right]
    return columns, values


def leaves_of(x: np.ndarray, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    node = np.zeros(len(x), int)
    while len(columns) and node.min(initial=len(columns)) < len(columns):
        node = 2 * node + 1 + (x[np.arange(len(x)), columns[node]] > values[node])
    return node


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(2))


def nearest_areas(points: DataFrame, k: int) -> DataFrame:
    """``point, peers`` for points of ``point, x, codes``: the nearest k + 1 areas, the point's own included.

    ``codes`` are the first k + 1 areas at the point; more can't be anyone's peers.
    """
    n = points.count()
    levels = min(LEVELS, max(0, math.ceil(math.log2(max(n, 1) / LEAF))))
    sample = points.select("x").orderBy(F.xxhash64("point")).limit(PLANNED_FROM).collect()
    columns, values = split_points(np.array([r.x for r in sample]), levels) if levels else (np.zeros(0, int), np.zeros(0))

    def place(parts):
        for part in parts:
            yield part.assign(leaf=leaves_of(np.stack(part["x"]), columns, values)) if len(part) else part.assign(leaf=0)

    points = points.mapInPandas(place, "point long, x array<double>, codes array<string>, leaf long").checkpoint()
    width = len(sample[0].x) if sample else 0
    ends = [f(F.col("x")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(width)]
    boxes = np.array([list(r) for r in points.groupBy("leaf").agg(*ends).collect()]) if n else np.zeros((0, 1))  # at most 2**LEVELS rows

    def visits(rows: pd.DataFrame) -> pd.DataFrame:
        x, found = np.stack(rows["x"]), []
        low, high = boxes[:, 1 : width + 1], boxes[:, width + 1 :]
        for at in range(0, len(x), CHUNK):
            part = x[at : at + CHUNK]
            reach = np.partition(_distances(part, x), k, axis=1)[:, k] if len(x) > k else np.full(len(part), np.inf)
            gaps = (np.maximum(np.maximum(a - v[:, None], v[:, None] - z), 0) for a, z, v in zip(low.T, high.T, part.T))
            query, leaf = np.nonzero(np.sqrt(sum(g**2 for g in gaps)) <= reach[:, None] + 2 * 10.0**-DIGITS)
            found.append(pd.DataFrame({"leaf": boxes[leaf, 0].astype(int), "point": rows["point"].to_numpy()[at + query], "x": list(part[query])}))
        return pd.concat(found)

    def answers(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"point": [], "distance": [], "code": []})
        x, asked, found = np.stack(rows["x"]), np.stack(queries["x"]), []
        sizes, codes = rows["codes"].map(len).to_numpy(), np.concatenate(rows["codes"].to_numpy())
        starts = np.cumsum(sizes) - sizes
        for at in range(0, len(asked), CHUNK):
            distance = np.round(_distances(asked[at : at + CHUNK], x), DIGITS)
            most = np.partition(distance, k, axis=1)[:, k] if len(x) > k else np.full(len(distance), np.inf)
            query, point = np.nonzero(distance <= most[:, None])
            each = sizes[point]
            place = np.repeat(starts[point] - (np.cumsum(each) - each), each) + np.arange(each.sum())
            part = pd.DataFrame({"point": queries["point"].to_numpy()[at + np.repeat(query, each)], "distance": np.repeat(distance[query, point], each), "code": codes[place]})
            found.append(part.sort_values(["point", "distance", "code"]).groupby("point").head(k + 1))
        return pd.concat(found)

    asked = points.groupBy("leaf").applyInPandas(visits, "leaf long, point long, x array<double>")
    found = asked.groupBy("leaf").cogroup(points.groupBy("leaf")).applyInPandas(answers, "point long, distance double, code string")
    first = F.row_number().over(Window.partitionBy("point").orderBy("distance", "code"))
    return found.withColumn("place", first).where(F.col("place") <= k + 1).groupBy("point").agg(F.sort_array(F.collect_list(F.struct("distance", "code"))).alias("peers"))


def peer_areas(scaled: DataFrame, columns: list[str], k: int = 5) -> DataFrame:
    """The k nearest other areas of every area by straight-line distance over ``columns``, nearest first.

    Equal distances are in order of area code.
    """
    shared_dir(scaled.sparkSession)
    place = F.row_number().over(Window.partitionBy(*columns).orderBy("area_code"))
    codes = scaled.withColumn("place", place).where(F.col("place") <= k + 1).groupBy(*columns).agg(F.sort_array(F.collect_list("area_code")).alias("codes"))
    counted = scaled.groupBy(*columns).agg(F.count("*").alias("n_areas"))
    points = counted.join(codes, columns).withColumn("point", F.monotonically_increasing_id()).checkpoint()
    nearest = nearest_areas(points.select("point", F.array(*columns).alias("x"), "codes"), k)
    lists = points.select("point", "n_areas", *columns).join(nearest, "point").drop("point").checkpoint()
    others = F.slice(F.filter("peers", lambda p: p["code"] != F.col("area_code")), 1, k)
    found = join_by_counted_key(scaled, lists, columns, "n_areas").select("area_code", F.posexplode(others).alias("place", "peer"))
    return found.select("area_code", (F.col("place") + 1).alias("rank"), F.col("peer.code").alias("peer_code"), F.col("peer.distance").alias("distance"))
