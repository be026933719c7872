"""From raw documents to token ids: filter, remove repeats, drop near copies, mix, encode.

Each stage takes all that the one before kept. ``run`` writes the result of
every stage to the shared folder and reads it again, so a failed run loses one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.llm.byte_bpe import encode
from arealens.llm.common import read, staged
from arealens.llm.jaccard_join import without_near_copies
from arealens.llm.line_dedup import without_repeats
from arealens.llm.mixing import mixed
from arealens.llm.quality import judged


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the plain limits and are no outliers of their language and source."""
    return judged(docs).where("kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without later copies of line runs; those with nothing else are gone."""
    rows = without_repeats(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that links connect."""
    return without_near_copies(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed(docs)


def byte_bpe(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids and byte offsets in place of the texts."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near copies", near_copies),
          ("source mixing", source_mixing), ("byte-level BPE", byte_bpe)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table of documents in the folder ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
