"""Joins that stay balanced when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that may be broadcast because each holds more than one in so many rows.
HOT_KEYS = 1000


def join_by_counted_key(rows: DataFrame, table: DataFrame, keys: str | list[str], count: str) -> DataFrame:
    """``rows`` joined with the one row that ``table`` has for each key.

    ``count`` tells how many of ``rows`` have the key. Keys with more than one
    in HOT_KEYS of all rows are fewer than HOT_KEYS, so they can be broadcast;
    the rows of the others are shuffled.
    """
    keys = [keys] if isinstance(keys, str) else keys
    most = (table.agg(F.sum(count)).first()[0] or 0) / HOT_KEYS
    hot, cold = (table.where(c).drop(count) for c in (F.col(count) > most, F.col(count) <= most))
    hot = F.broadcast(hot)
    return rows.join(hot, keys).unionByName(rows.join(hot.select(*keys), keys, "left_anti").join(cold, keys))
