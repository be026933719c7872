import random

from arealens.llm.line_dedup import without_repeats
from tests.llm.rows import ODD_TEXTS, documents, sentence


def expected(texts):
    """Cut every line that lies in a run of 50 words or more with a copy further up."""
    lines = [[(i, x) for i, x in enumerate((t or "").split("\n")) if x.split()] for t in texts]
    seen, cut = {}, [set() for _ in texts]
    for doc, own in enumerate(lines):
        for start in range(len(own)):
            words = 0
            for end in range(start, len(own)):
                words += len(own[end][1].split())
                if words >= 50:
                    run = tuple(x for _, x in own[start : end + 1])
                    first = seen.setdefault(run, (doc, start))
                    if first[0] != doc or start >= first[1] + len(run):
                        cut[doc].add((start, end))
    found = []
    for text, own, windows in zip(texts, lines, cut):
        runs = []
        for start, end in sorted(windows):
            if runs and start <= runs[-1][1] + 1:
                runs[-1][1] = max(runs[-1][1], end)
            else:
                runs.append([start, end])
        gone = {i for a, z in runs for i in range(own[a][0], own[z][0] + 1)}
        found.append(text if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
    return found


def test_texts_equal_a_plain_search_for_runs(spark):
    draw = random.Random(9)
    lines = [sentence(draw, draw.choice([1, 3, 12, 30, 70])) for _ in range(60)] + ["", " "]
    passages = [draw.choices(lines, k=draw.randint(1, 9)) for _ in range(12)]
    texts = [*ODD_TEXTS, "\n".join([lines[3], "a b"] * 90), *["word\n" * 120] * 2]
    for _ in range(90):
        parts = [draw.choice([draw.choice(passages), draw.choices(lines, k=2), [sentence(draw, 9)]]) for _ in range(draw.randint(1, 5))]
        texts.append("\n".join(x for part in parts for x in part))
    rows = without_repeats(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    want = expected(texts)
    for row in rows:
        assert row.text == want[row.doc_id], row.doc_id
        assert row._row == "kept" and (row.n_removed > 0) == (row.text != texts[row.doc_id])


def test_repeated_rows_are_one_document(spark):
    draw = random.Random(10)
    text, other = ("\n".join(sentence(draw, 5) for _ in range(40)) for _ in range(2))
    rows = [(1, text), (1, text), (1, text), (2, f"{text}\n{other}"), (2, f"{text}\n{other}")]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, text, 0)] * 3 + [(2, other, 40)] * 2


def test_empty_table(spark):
    assert without_repeats(documents(spark, [])).count() == 0
