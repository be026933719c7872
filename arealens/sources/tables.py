"""Reading the pipeline's tables from a folder of Parquet files.

Each table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
part files) and is always read with its declared schema, so Parquet column
pruning and filter pushdown apply and no type is ever guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.schema import TABLE_SCHEMAS
from arealens.sources.store import TableStore


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One pipeline table with its declared schema and declared column order.

    ``root`` is a folder of Parquet tables or a warehouse that jobs load into;
    a warehouse table is read as of its newest commit.
    """
    schema = TABLE_SCHEMAS[name]
    store = TableStore(spark, root)
    if store.exists(name):
        return store.read(name).select(*schema.fieldNames())
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*schema.fieldNames())


def facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "socio_facts")


def responses(spark: SparkSession, root: str) -> DataFrame:
    """The landed survey responses."""
    return read_table(spark, root, "survey_responses")
