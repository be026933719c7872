import random
from collections import Counter

import pytest

from arealens.llm.token_rollup import SIDE, TokenRollup
from arealens.session import fresh_dir


def test_totals_follow_inserts_revisions_and_deletes(spark):
    draw = random.Random(12)
    rollup, now = TokenRollup(spark, fresh_dir(spark, "test-rollup")), {}
    assert rollup.totals().count() == 0
    for batch in range(5):
        changes = []
        for doc in draw.sample(range(60), 25 if batch else 60):
            new = None if draw.random() < 0.3 else (draw.choice(["a", None]), draw.choice(["en", "de"]), draw.choice(["v1", "v2"]), draw.randrange(9))
            changes.append((now.get(doc), new))
            now[doc] = new
        table = spark.createDataFrame(changes, f"old {SIDE}, new {SIDE}")
        assert rollup.apply(f"day {batch}/x", table) and not rollup.apply(f"day {batch}/x", table)
        docs, tokens = Counter(), Counter()
        for side in filter(None, now.values()):
            docs[side[:3]] += 1
            tokens[side[:3]] += side[3]
        assert {tuple(r)[:3]: tuple(r)[3:] for r in rollup.totals().collect()} == {k: (docs[k], tokens[k]) for k in docs}
        if batch in (1, 3):
            assert rollup.merge()
            assert {tuple(r)[:3]: tuple(r)[3:] for r in rollup.totals().collect()} == {k: (docs[k], tokens[k]) for k in docs}
    assert not rollup.apply("day 0/x", table) and len(rollup._current(rollup._committed())[1]) == 2


@pytest.mark.parametrize("stop", ["_written", "_publish"])
def test_a_stopped_batch_can_be_applied_again(spark, monkeypatch, stop):
    """The writer stops before its table is there, or after its marker's draft but before the marker has its name."""
    changes = spark.createDataFrame([(None, ("a", "en", "v1", 5))], f"old {SIDE}, new {SIDE}")
    rollup = TokenRollup(spark, fresh_dir(spark, "test-rollup"))
    assert rollup.apply("first", changes)
    with monkeypatch.context() as patched:
        def stopped(self, *args):
            if stop == "_publish":
                for folder in ("committed", "merged"):
                    self.store.create(self.path(f"{self.location}/{folder}/.draft-left-over"), False).close()
            raise InterruptedError

        patched.setattr(TokenRollup, stop, stopped)
        with pytest.raises(InterruptedError):
            rollup.apply("_second", changes)
    assert [r.n_tokens for r in rollup.totals().collect()] == [5]
    assert rollup.apply("_second", changes) and not rollup.apply("_second", changes)
    assert [r.n_tokens for r in rollup.totals().collect()] == [10]
    assert rollup.merge() and rollup.merge()
    assert [r.n_tokens for r in rollup.totals().collect()] == [10]


def test_only_one_of_two_writers_publishes(spark):
    rollup = TokenRollup(spark, fresh_dir(spark, "test-rollup"))
    assert rollup._publish("committed/x", "mine") and not rollup._publish("committed/x", "yours")
    assert [r.part for r in rollup._committed().collect()] == ["mine"]
