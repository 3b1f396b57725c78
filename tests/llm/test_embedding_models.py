"""Clustering and whitening of vectors against NumPy on whole matrices."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ratingkit.llm.sharded_kmeans import cluster_vectors, embedding_clusters
from ratingkit.llm.whitening import fit_whitening, identity_error, whiten, whole_vectors, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>, cluster string, id string, n string"
ODD = [(None, [0.5] * 8), (901, None), (902, [0.1] * 3), (903, [0.1] * 7 + [None]), (904, [float("nan")] * 8),
       (905, [float("inf")] * 8), (906, []), (907, [0.25] * 8), (907, [0.25] * 8)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Three clouds of vectors, one holding most rows, and rows that are odd in some way."""
    random = np.random.default_rng(3)
    centers = random.normal(size=(3, 8))
    near = [centers[(i % 9) // 7] + 0.2 * random.normal(size=8) for i in range(300)]
    rows = [(i, list(map(float, v))) for i, v in enumerate(near)] + ODD
    return spark.createDataFrame([(i, v, "own", "own", "own") for i, v in rows], SCHEMA).repartition(5)


def _whole(vectors):
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    return [(i, v) for i, v in rows if v and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v)]


def _lloyd(rows, clusters, rounds):
    values = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64)
    place = [("~" if i is None else hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in rows]
    centroids = values[sorted(range(len(rows)), key=place.__getitem__)[:clusters]].copy()
    for left in range(rounds, -1, -1):
        distances = np.stack([((values - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        nearest = distances.argmin(axis=1)
        for c in range(len(centroids)) if left else ():
            if (nearest == c).any():
                centroids[c] = values[nearest == c].sum(axis=0) // (nearest == c).sum()
    return sorted((str(i), int(c), int(d)) for (i, _), c, d in zip(rows, nearest, distances.min(axis=1))), centroids


@pytest.mark.parametrize("columns,chunk_rows", [(3, 7), (8, None)])
def test_clusters_equal_lloyd_on_the_whole_matrix(vectors, columns, chunk_rows):
    found, centroids = cluster_vectors(vectors, clusters=5, rounds=3, dims=8, columns=columns, chunk_rows=chunk_rows)
    expected, expected_centroids = _lloyd(_whole(vectors), 5, 3)
    assert (centroids == expected_centroids).all()
    assert sorted((str(i), c, d) for i, c, d in found.collect()) == expected


def test_clusters_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1e30, -1e30])], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(few, dims=2)
    assert len(centroids) == 2 and [row["distance"] for row in found.collect()] == [0, 0]
    found, centroids = cluster_vectors(few.where("vec_id > 5"), dims=2)
    assert len(centroids) == 0 and found.collect() == []


def test_embedding_clusters_sum_up(spark, small_dir):
    rows = embedding_clusters(spark, small_dir).collect()
    total = sum(r["distance"] for r in rows)
    assert len({r["vec_id"] for r in rows}) == len(rows) > 0 and {r["inertia"] for r in rows} == {total}
    for cluster in {r["cluster"] for r in rows}:
        own = [r for r in rows if r["cluster"] == cluster]
        assert {r["cluster_inertia"] for r in own} == {sum(r["distance"] for r in own)}
        assert len({r["centroid_sha256"] for r in own}) == 1


def test_whitening_equals_the_eigenvectors_of_the_covariance(vectors):
    rows, dims = whole_vectors(vectors)
    model = fit_whitening(rows, dims, components=5)
    kept = _whole(vectors)
    values = np.floor(64 * np.array([v for _, v in kept]))
    gaps = values - values.mean(axis=0)
    variances, axes = np.linalg.eigh(gaps.T @ gaps / len(gaps))
    variances, axes = variances[::-1], axes[:, ::-1]
    assert dims == 8 and model.n == len(kept)
    assert np.allclose(model.explained, (variances / variances.sum())[:5], rtol=1e-12)
    unit = model.projection * np.sqrt(variances[:5])
    assert np.allclose(np.abs((unit * axes[:, :5]).sum(axis=0)), 1, atol=1e-12)
    assert identity_error(rows, model) < 1e-12
    exact = {str(i): round(((len(gaps) * gap) ** 2).sum()) for (i, _), gap in zip(kept, gaps)}
    assert all(exact[str(r["id"])] == r["deviation"] for r in whiten(rows, model).collect())


def test_whitening_of_almost_dependent_columns(spark):
    """Columns that differ by one unit in 2**24: the covariance loses them, the triangular factor doesn't."""
    random = np.random.default_rng(5)
    shared = random.integers(-2**23, 2**23, 400)
    table = np.stack([shared, shared + random.integers(0, 2, 400), random.integers(-9, 9, 400)], axis=1) / 64
    given = spark.createDataFrame(list(enumerate(table.tolist())), "vec_id long, embedding array<double>")
    rows, dims = whole_vectors(given)
    model = fit_whitening(rows, dims)
    assert model.projection.shape[1] == 3 and identity_error(rows, model) < 1e-6


@pytest.mark.parametrize("data,components", [([], 0), ([(1, [1.0, 2.0])], 0), ([(1, [1.0, 2.0])] * 4, 0),
                                             ([(1, [1.0, 2.0]), (2, [3.0, 5.0]), (3, [1.0])], 1)])
def test_whitening_without_or_with_few_directions(spark, data, components):
    rows, dims = whole_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"))
    model = fit_whitening(rows, dims)
    assert model.projection.shape[1] == components and whiten(rows, model).count() == model.n
    assert identity_error(rows, model) < 1e-9


def test_whitened_embeddings_have_every_component(spark, small_dir):
    table = whitened_embeddings(spark, small_dir).toPandas()
    assert sorted(table["component"].unique()) == list(range(1, 33)) and table["identity_error"].max() < 1e-9
    first = table.drop_duplicates("component").sort_values("component")
    assert first["explained"].is_monotonic_decreasing and len(table) == 32 * table["vec_id"].nunique()
