"""The CSV hand-off between collection and loading.

Written with a header line, ',' between fields and an empty field for NULL;
always read back with a declared schema, so area codes keep their leading
zeros and numbers keep their types. Spark's file committer makes the folder
appear only when every task has finished (``_SUCCESS`` marks it).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.schema import METRICS


def write_csv(df: DataFrame, path: str) -> int:
    """Write the rows of ``df`` as CSV to the new folder ``path``; returns the number of rows written."""
    observed = Observation(f"csv_{uuid.uuid4().hex[:8]}")
    (
        df.observe(observed, F.count(F.lit(1)).alias("rows"))
        .write
        .option("header", True)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(observed.get["rows"])


# The parser reports an unquoted empty field as this marker (it cannot occur in
# text), so an empty field reads as NULL while a quoted "" stays empty text.
_EMPTY_FIELD = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with its header and a declared schema; malformed lines fail the read.

    An empty field is NULL; a quoted empty string ("") is empty text.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", _EMPTY_FIELD)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_panel_files(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """``file, place`` and the text fields ``area_code, year`` and metrics of every data line.

    ``files`` are CSV files or folders of them. Fields are found by the names in
    each file's first line, whatever their order; a file that lacks one fails the
    read. Quoted values may hold commas, doubled quotes and line breaks. ``place``
    increases with the lines of a file.
    """
    raw = (
        spark.read.option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("escape", '"')
        .option("nullValue", _EMPTY_FIELD)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(files)
    )
    rows = raw.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"),
                      F.array(*raw.columns).alias("cells"))
    # One row per file; Spark's driver lists the files anyway.
    headers = F.broadcast(rows.groupBy("file").agg(F.min("place").alias("top"), F.min_by("cells", "place").alias("header")))
    field = lambda name: F.element_at("cells", F.array_position("header", F.lit(name)).cast("int"))
    return rows.join(headers, "file").where("place > top").select(
        "file", "place", *[field(name).alias(name) for name in ("area_code", "year", *METRICS)])
