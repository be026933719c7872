"""Whitening against a plain calculation with exact sums, and its solver against the library's."""

import math
from fractions import Fraction

import numpy as np
import pytest

from arealens.llm import whitening as W
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>"


def written(spark, tmp_path, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def plain(rows):
    """The expected rows, without the sign of ``whitened``."""
    usable = {i: [math.floor(64 * float(c)) + 1_000_000 for c in v] for i, v in rows
              if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.array(sorted(set(map(tuple, usable.values()))))
    n, sums = len(fit), fit.sum(0)
    centred = np.array([[float(Fraction(int(n * x - s), n)) for x, s in zip(v, sums)] for v in fit])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for i, v in usable.items():
        gap = [n * x - int(s) for x, s in zip(v, sums)]
        along = (np.array([g / n for g in gap]) @ vectors / np.sqrt(np.maximum(values, 1e-30)))[::-1][:16]
        for k, y in enumerate(along):
            yield (i, k + 1), (n, sum(g * g for g in gap), abs(y), values[::-1][k] / values.sum())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_agrees_with_a_plain_calculation(spark, scale):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want = dict(plain(rows))
    got = W.whitened_embeddings(spark, data_dir(scale)).collect()
    assert {(r.vec_id, r.component) for r in got} == set(want)
    for r in got:
        n, deviation, size, explained = want[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(size, abs=1e-7) and r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = [(i, rng.standard_normal(3).tolist()) for i in range(20)]
    odd = [(20, None), (21, []), (22, [1.0, None, 2.0]), (23, [1.0, math.nan, 2.0]), (24, [math.inf, 0.0, 0.0]), (25, [1.0, 2.0])]
    repeated = [(30 + i, good[0][1]) for i in range(5)]
    rows = [(i, v, "clash") for i, v in good + odd + repeated]
    root = written(spark, tmp_path, rows, "vec_id long, embedding array<float>, whitened string")
    got = W.whitened_embeddings(spark, root).collect()
    assert {r.vec_id for r in got} == set(range(20)) | set(range(30, 35)) and len(got) == 75 and {r.n for r in got} == {20}
    assert len({r.whitened for r in got if r.component == 1 and r.vec_id in (0, 30, 34)}) == 1


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_tell_apart(spark, tmp_path, rows):
    assert W.whitened_embeddings(spark, written(spark, tmp_path, rows)).collect() == []


def test_an_entry_beyond_the_grid_and_a_deviation_beyond_64_bits(spark, tmp_path):
    got = W.whitened_embeddings(spark, written(spark, tmp_path, [(1, [3e38]), (2, [0.0]), (3, [1.0])])).collect()
    assert [r.deviation for r in sorted(got)] == [None] * 3 and all(math.isfinite(r.whitened) for r in got)


@pytest.mark.parametrize("matrix", [np.eye(20), np.diag([3.0, 3, 3, 1, 1]), np.ones((8, 8)), np.zeros((3, 3)), np.diag([1.0, 1 + 1e-15, 1e-9]),
                                    np.kron(np.eye(4), [[2.0, 1], [1, 2]]), np.cov(np.random.default_rng(1).standard_normal((40, 200)))])
def test_solver_finds_orthogonal_eigenvectors(matrix):
    values, vectors = W.principal_components(matrix, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
    assert values == pytest.approx(expected, rel=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max(initial=0) < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-12
