import random

from pyspark.sql import functions as F

from arealens.llm.common import staged
from corpus_pipeline import STAGES, run
from tests.llm.rows import documents, sentence


def test_stages_remove_what_they_should_and_keep_clean_documents(spark, tmp_path):
    draw = random.Random(13)
    clean = ["\n".join(sentence(draw, 20) for _ in range(5)) for _ in range(300)]
    passage = sentence(draw, 70)
    near = [" ".join([*clean[i].replace("\n", " ").split(" ")[:-1], "changed"]) for i in range(20)]
    junk = [" ".join(w + "###" for w in sentence(draw, 60).split()) for _ in range(10)]
    texts = [*clean, *clean[:30], *near, *junk, *[f"{x}\n{passage}" for x in (sentence(draw, 50) for _ in range(15))]]
    docs = documents(spark, texts, sources=("a",)).withColumn("n_chars", F.length("text").cast("long"))
    docs.drop("_row").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in STAGES[:4]:
        docs = staged(stage(spark, docs, str(tmp_path)), "test-stage")
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})
    rules, lines, copies, mix = kept
    assert set(rules) == set(range(350)) | set(range(360, 375))
    assert set(lines) == set(range(300)) | set(range(330, 350)) | set(range(360, 375))
    assert [i for i in range(360, 375) if passage in lines[i]] == [360]
    assert set(copies) == set(range(300)) | set(range(360, 375)) and set(mix) <= set(copies)
    assert set(run(spark, str(tmp_path)).columns) == {"doc_id", "lang", "source", "n_chars", "ids", "offsets"}
