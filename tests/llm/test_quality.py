import random
import re
from collections import Counter

from arealens.llm.quality import STATISTICS, judged
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_calculation(spark):
    draw = random.Random(1)
    texts = [*ODD_TEXTS, *[" ".join(draw.choices("abc", k=draw.randrange(60))) for _ in range(60)],
             "# $5 <b>|x|</b> & 3 * 4 %", "one two three four five\none two three four five six " * 3]
    rows = judged(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[c] for c in STATISTICS) == expected_counts(texts[row.doc_id]), texts[row.doc_id]
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert row.text == texts[row.doc_id] and row._row == "kept"


def test_outliers_go_and_clean_documents_stay(spark):
    draw = random.Random(2)
    clean = [sentence(draw, draw.randint(30, 300)) for _ in range(700)]
    junk = [" ".join(w + "%%%" for w in sentence(draw, 80).split()) for _ in range(60)]
    kept = {row.doc_id for row in judged(documents(spark, clean + junk, sources=("a",))).where("kept").collect()}
    assert kept == set(range(700))


def test_outliers_go_where_few_rows_pass_the_plain_limits(spark):
    draw = random.Random(3)
    rows = []
    # a source, and two sources of a language, of 210 rows each time with 190 that pass the limits
    for lang, source, clean, junk, short in [("en", "a", 400, 0, 0), ("en", "b", 180, 10, 20), ("fr", "c", 90, 5, 10), ("fr", "d", 90, 5, 10)]:
        texts = [("clean", sentence(draw, draw.randint(30, 300))) for _ in range(clean)]
        texts += [("junk", " ".join(w + "%%%" for w in sentence(draw, 80).split())) for _ in range(junk)]
        texts += [("short", "too short")] * short
        rows += [(len(rows) + i, text, lang, source, kind) for i, (kind, text) in enumerate(texts)]
    found = judged(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert [r.doc_id for r in found if r.kept != (r._row == "clean")] == []


def test_empty_table(spark):
    assert judged(documents(spark, [])).count() == 0
