import random

import pytest
from pyspark.sql import functions as F

from arealens.llm.fingerprints import as_text, likeness, packed_fingerprint
from tests.llm.rows import ODD_TEXTS, documents, sentence


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_is_near_the_true_similarity(spark):
    draw = random.Random(7)
    pairs = []
    for _ in range(300):
        a, size = sentence(draw, draw.randint(8, 900)).split(), 0
        size = int(len(a) * draw.random())
        pairs.append((" ".join(a), " ".join(a[:size] + sentence(draw, len(a) - size).split())))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", *[packed_fingerprint(F.col(c)).alias("p" + c) for c in "ab"])
    errors = []
    for row in rows.select("a", "b", likeness(F.col("pa"), F.col("pb")).alias("near")).collect():
        a, b = shingles(row.a), shingles(row.b)
        errors.append(row.near - len(a & b) / len(a | b))
        assert abs(errors[-1]) < 4 * (0.25 / min(len(a | b), 256)) ** 0.5  # in standard deviations of as many bins
    assert abs(sum(errors)) / len(errors) < 0.01
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.045


def test_odd_texts_have_defined_fingerprints(spark):
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    rows = documents(spark, texts).select("doc_id", packed_fingerprint(F.coalesce("text", F.lit(""))).alias("p"))
    rows = rows.select("doc_id", as_text(F.col("p")).alias("f"), likeness(F.col("p"), F.col("p")).alias("self")).collect()
    found = {r.doc_id: r.f for r in rows}
    assert all(r.self == pytest.approx(1) for r in rows)
    for i, text in enumerate(ODD_TEXTS):
        assert found[i] == found[i + len(ODD_TEXTS)] and len(found[i]) == (256 if shingles(text) else 0)
