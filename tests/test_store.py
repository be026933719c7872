"""The versioned table store: atomic replacement, conflicting commits, idempotent tags."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from arealens.sources.publish import publish
from arealens.sources.store import TableStore


def test_replace_is_atomic_and_old_readers_keep_working(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    store.replace("t", first, schema=first.schema)
    old_reader = store.read("t")
    store.replace("t", spark.createDataFrame([(3, "c")], first.schema))
    assert sorted(r["k"] for r in store.read("t").collect()) == [3]
    assert sorted(r["k"] for r in old_reader.collect()) == [1, 2]


def test_a_stale_commit_is_refused(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    df = spark.createDataFrame([(1,)], "k int")
    store.create("t", df.schema)
    stale = store.current("t")
    store.append("t", df)
    with pytest.raises(RuntimeError):
        store._commit("t", {**stale, "paths": []}, stale["number"])
    assert store.read("t").count() == 1


def test_transaction_tags_make_appends_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    df = spark.createDataFrame([(1,), (2,)], "k int")
    store.create("t", df.schema)
    assert store.append("t", df, txn="batch-7").rows == 2
    assert store.append("t", df, txn="batch-7").rows == 0
    assert store.read("t").count() == 2
    assert store.has_transaction("t", "batch-7")


def test_of_many_writers_one_publishes(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for name in range(20):
            path = f"{tmp_path}/versions/{name}"
            won = list(pool.map(lambda writer: publish(spark, path, f"writer {writer}"), range(8)))
            assert won.count(True) == 1 and open(path).read() == f"writer {won.index(True)}"
    assert len(list((tmp_path / "versions").iterdir())) == 20
