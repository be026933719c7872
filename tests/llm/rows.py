"""Made-up documents for the tests of the text operators, odd rows included."""

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
                     StructField("source", StringType()), StructField("_row", StringType())])

ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "a b c d", "a b c d e", "it's we're o'clock 'tis  it''s",
             "tab\tand\x0bvertical\x0cform\rreturn", "naïve café 日本語 🙂   no-break", "same line\nsame line\n\nsame line", "x" * 5000]


def sentence(draw: random.Random, words: int) -> str:
    """Made-up prose."""
    return " ".join("".join(draw.choice(["an", "ter", "o", "shi", "el", "u", "ing"]) for _ in range(draw.randint(1, 4))) for _ in range(words))


def documents(spark, texts, sources=("a", "b", None), partitions=3):
    """Texts as documents; the extra column has the name of an operator's working column."""
    rows = [(i, t, "en" if i % 3 else None, sources[i % len(sources)], "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)
