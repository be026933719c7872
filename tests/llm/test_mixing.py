import random

import pytest
from pyspark.sql import functions as F

from arealens.llm.mixing import cyclic_weights, mixed, mixing_report, source_targets, text_size, with_copies
from tests.llm.rows import ODD_TEXTS, documents, sentence


def shared_out(sizes, weights, budget, ceiling):
    """Share a budget by weight, again and again, until no source is above its ceiling."""
    targets, left, free = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values()), set(sizes)
    while free:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] >= ceiling * sizes[s]}
        if not full:
            return targets | share
        for s in full:
            targets[s] = ceiling * sizes[s]
            left -= targets[s]
        free -= full
    return targets


def test_targets_equal_repeated_sharing(spark):
    draw = random.Random(5)
    for _ in range(4):
        sizes = {name: draw.choice([0, 10, 100, 5000]) for name in "abcdefg"[: draw.randint(1, 7)]}
        table = spark.createDataFrame([*sizes.items(), (None, 50)], "source string, size long")
        weights = dict(zip([*sorted(sizes), None], [3, 1, 2] * 3))
        want = shared_out(sizes | {None: 50}, weights, 1.5, 2.0)
        assert {r.source: r.target for r in source_targets(cyclic_weights(table)).collect()} == pytest.approx(want)


def test_mix_repeats_documents_near_their_targets(spark):
    draw = random.Random(6)
    docs = documents(spark, [*ODD_TEXTS, *[sentence(draw, draw.randint(5, 60)) for _ in range(4000)]])
    sizes = docs.select("doc_id", "source", text_size(docs["text"]).alias("size")).fillna(0, "size")
    plan = with_copies(sizes, source_targets(cyclic_weights(sizes))).collect()
    assert len(plan) == 4000 + len(ODD_TEXTS) and max(r.copies for r in plan) <= 2
    for source in ("a", "b", None):
        rows = [r for r in plan if r.source == source]
        assert sum(r.size * r.copies for r in rows) == pytest.approx(rows[0].target, rel=0.05)
    first, again = (sorted(r.doc_id for r in mixed(d).collect()) for d in (docs, docs.repartition(7)))
    assert first == again and mixed(docs).columns == docs.columns


def test_report_tells_what_the_mix_takes(spark, tmp_path):
    """Also for documents without an id, which are told apart by their text."""
    draw = random.Random(7)
    docs = documents(spark, [*ODD_TEXTS, *[sentence(draw, draw.randint(1, 30)) for _ in range(500)]])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    words = mixed(docs).select("doc_id", text_size(F.col("text")).alias("taken"))
    total, said = ({r.doc_id: r.taken for r in rows.groupBy("doc_id").agg(F.sum("taken").alias("taken")).collect()} for rows in (words, mixing_report(spark, str(tmp_path))))
    assert {k: v for k, v in said.items() if v} == {k: v for k, v in total.items() if v}


def test_empty_table(spark):
    assert mixed(documents(spark, [])).count() == 0
