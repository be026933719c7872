import random

import numpy as np
import pytest

from arealens.llm import jaccard_join
from arealens.llm.jaccard_join import linked
from tests.llm.rows import ODD_TEXTS, documents, sentence


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys([9, 10, 11, 12, 13], " ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(t) for t in texts]
    names = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and names[i] != names[j]:
                old, new = max(names[i], names[j]), min(names[i], names[j])
                names = [new if n == old else n for n in names]
    return {i: (len(s), n) for i, (s, n) in enumerate(zip(sets, names))}


def texts(draw):
    found = [*ODD_TEXTS, *ODD_TEXTS, "ONE", "Two Words"]
    for _ in range(25):
        base = sentence(draw, draw.randint(5, 200)).split()
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randint(0, 1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = sentence(draw, 1)
            found.append(" ".join(copy))
    passage = sentence(draw, 60)
    return found + [f"{sentence(draw, 40)} {passage}" for _ in range(40)]


@pytest.mark.parametrize("most", [2000, 5])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", most)
    found = texts(random.Random(most))
    rows = linked(documents(spark, found)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(found)


def test_work_grows_with_the_texts_not_their_pairs(spark, monkeypatch):
    """Different texts around a common passage, few of which link."""
    compared = []
    whole = jaccard_join._compared
    monkeypatch.setattr(jaccard_join, "_compared", lambda rows, *keys: compared.append(rows.count()) or whole(rows, *keys))
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 20)
    draw = random.Random(9)
    passage, work = sentence(draw, 60), []
    for n in (200, 400):
        compared.clear()
        found = [f"{passage} {sentence(draw, draw.randint(10, 40))}" for _ in range(n)]
        rows = linked(documents(spark, found)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(found)
        work.append(sum(compared))
    assert work[0] <= 2 * 200 and work[1] <= 2 * 400


def test_tree_keeps_every_linked_pair():
    draw = np.random.default_rng(4)
    base = draw.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([draw.choice(base, draw.integers(20, 300), False), draw.integers(0, 2**63, 9).astype(np.uint64)])) for _ in range(90)]
    pairs = {tuple(sorted(p)) for p in jaccard_join.tree_pairs(sets).tolist()}
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(a, sets[j]))
            assert 100 * common < 75 * (len(a) + len(sets[j]) - common) or (j, i) in pairs


def test_empty_table(spark):
    assert linked(documents(spark, [])).count() == 0
