"""Sums of small arrays over all rows of a table, for models that are fitted on aggregates."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package


def array_sums(df: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``partial(batch)``, arrays of ``size`` numbers, over all batches.

    Tasks add up their own batches, and Spark adds the tasks' sums per cell, so
    the driver receives ``size`` numbers however many rows there are.
    """
    def run(batches):
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += np.ravel(partial(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["cell", "total"])

    cells = df.mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(size)
    for r in cells:
        found[r.cell] = r.total
    return found


def matrix(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Number columns of a batch side by side, NULL as NaN."""
    return np.column_stack([batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns])
