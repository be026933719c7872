"""Shared pieces of the text-corpus operators: tables, words, row keys, staging.

Every operator takes a DataFrame of documents and keeps the caller's columns.
To keep its own working columns apart from them, an operator packs the
caller's row into one struct column (``pack``) and unpacks it at the end
(``unpack``); a result column replaces an input column of the same name.
"""

from __future__ import annotations

import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import arealens
from arealens.session import fresh_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
#: One word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
#: One separator: a run of white space.
GAP = r"[\x20\x09-\x0D]+"

ROW = "_row"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``, by whatever store Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later jobs read the files instead of repeating the work, a lost executor
    costs nothing that was written, and Spark knows the size of what it joins,
    so it broadcasts a table only if that is below its own threshold.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """The caller's row as the struct ``_row`` beside working columns."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(ROW),
                     *[c.alias(name) for name, c in columns.items()])


def unpack(df: DataFrame, *results: str) -> DataFrame:
    """The caller's columns followed by the named results."""
    kept = [c for c in df.schema[ROW].dataType.fieldNames() if c not in results]
    return df.select(*[F.col(f"{ROW}.`{c}`").alias(c) for c in kept], *results)


def text_of(column: str | Column = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order; an empty array if there are none."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, GAP))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Spark may copy a projected expression into every place that refers to it,
    also into lambdas that run per array element; a lambda variable is
    evaluated once.
    """
    return F.transform(F.array(value), body)[0]


def row_key(df: DataFrame, *columns: str) -> Column:
    """A 64-bit key of a row by content: the same on every run and for repeated rows."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\x00null")) for c in columns])


@lru_cache(4)
def _package_archive() -> str:
    """This package as a zip file in a new temporary folder of the driver."""
    top = Path(arealens.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="arealens-code-")) / "arealens.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(top.rglob("*.py")):
            out.write(source, source.relative_to(top.parent))
    return str(archive)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that tasks can import it."""
    sc = spark.sparkContext
    if sc.applicationId not in _SHIPPED:
        sc.addPyFile(_package_archive())
        _SHIPPED.add(sc.applicationId)


_SHIPPED: set[str] = set()
