"""Clusters and whitened vectors against plain numpy versions, on the given tables and on small odd ones."""

import hashlib
import math
import os

import numpy as np
import pytest

from meridian.llm import centroids, whitening


def whole(vectors):
    return [(i, v) for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)]


def plain_clusters(vectors, k=16, dims=64):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in whole(vectors) if len(v) == dims]
    ids, x = [i for i, _ in kept], np.array([v for _, v in kept])
    drawn = sorted(range(len(ids)), key=lambda j: hashlib.sha256(f"1:{ids[j]}".encode()).hexdigest())[:k]
    points = x[drawn].copy()
    for last in (False, False, False, True):
        away = ((x[:, None] - points) ** 2).sum(axis=2)
        number = away.argmin(axis=1)
        for c in () if last else set(number.tolist()):
            points[c] = x[number == c].sum(axis=0) // (number == c).sum()
    distance = away.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]
    return sorted((i, int(c), int(d), int(distance[number == c].sum()), int(distance.sum()), digest[c]) for i, c, d in zip(ids, number, distance))


def table(spark, path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return str(path)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_equal_a_plain_version(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    vectors = [(r[0], r[1]) for r in spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, centroids.embedding_clusters(spark, base).collect())) == plain_clusters(vectors)


def test_clusters_with_ties_copies_and_unfit_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = [(rng.integers(-1, 2, 64) / 64).tolist() for _ in range(12)]
    rows = [(i, points[i % 12], 0) for i in range(90)]
    rows += [(90, None, 0), (91, [], 0), (92, [1.0] * 63, 0), (93, [None] + [1.0] * 63, 0), (94, [math.nan] + [0.0] * 63, 0), (95, [math.inf] * 64, 0)]
    got = centroids.embedding_clusters(spark, table(spark, tmp_path, rows)).collect()
    assert sorted(map(tuple, got)) == plain_clusters([r[:2] for r in rows])


def test_tree_finds_the_nearest_of_many_points():
    rng = np.random.default_rng(2)
    points, x = rng.integers(-9, 10, (300, 5)), rng.integers(-12, 13, (2000, 5))
    points[50:60] = points[0]
    number, distance = centroids.VantageTree(points).nearest(x)
    away = ((x[:, None] - points) ** 2).sum(axis=2)
    assert number.tolist() == away.argmin(axis=1).tolist() and distance.tolist() == away.min(axis=1).tolist()


def test_empty_tables_and_taken_names(spark, tmp_path):
    base = table(spark, tmp_path / "none", [])
    assert centroids.embedding_clusters(spark, base).collect() == [] and whitening.whitened_embeddings(spark, base).collect() == []
    rows = spark.createDataFrame([(None, [1.0, 2.0], 7, 8), (2, [1.5, 2.5], 7, 8), (3, None, 7, 8)], "vec_id long, embedding array<double>, v int, cluster int")
    got, _ = centroids.with_clusters(rows, k=1, dims=2)
    assert [(r.vec_id, r.v, r.cluster and r.cluster.number) for r in got.collect()] == [(None, 7, 0), (2, 7, 0), (3, 7, None)]
    got, found = whitening.with_whitened(rows, name="v")
    assert [(r.vec_id, r.cluster, r.v is None) for r in got.collect()] == [(None, 8, False), (2, 8, False), (3, 8, True)] and found["n"] == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whitened_vectors_equal_a_plain_version(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    vectors = sorted(whole([(r[0], r[1]) for r in spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding").collect()]))
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in vectors])
    y = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(y.T @ y / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    want = y @ axes[:, :8] / np.sqrt(values[:8])
    rows = sorted(whitening.whitened_embeddings(spark, base).collect(), key=lambda r: (r.vec_id, r.component))
    assert [(r.vec_id, r.component, r.n) for r in rows] == [(i, c, len(x)) for i, _ in vectors for c in range(1, 9)]
    assert [r.deviation for r in rows[::8]] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    got = np.array([r.whitened for r in rows]).reshape(-1, 8)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose([r.explained for r in rows[:8]], values[:8] / values.sum(), rtol=1e-9) and max(r.identity_error for r in rows) < 1e-9


def test_equal_vectors_have_no_whitened_values(spark, tmp_path):
    rows = whitening.whitened_embeddings(spark, table(spark, tmp_path, [(i, [0.5, -0.25], 0) for i in range(5)])).collect()
    assert {(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows} == {(c, 5, 0, None, 0.0, 0.0) for c in (1, 2)}


def test_axes_of_equal_and_nearly_equal_eigenvalues():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    want = np.array([5, 5, 5, 3 * (1 + 1e-9), 3 * (1 + 1e-12), 3, 2, *[1.0] * 5, *np.linspace(0.9, 0.1, 8)])
    a = (turn * want) @ turn.T
    a = (a + a.T) / 2
    values, axes = whitening.main_axes(a)
    assert np.allclose(values.astype(float), want, atol=1e-14)
    assert np.abs(a @ axes - axes * values).max() < 1e-14 and np.abs(axes.T @ axes - np.eye(20)).max() < 1e-15
