"""Cross-validation against a brute-force refit per fold, and what factor predictions promise."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ratingkit.operators import neighbours
from ratingkit.operators.factors import dense_numbers
from ratingkit.operators.neighbours import centred_ratings, nearest_items, neighbour_residuals
from ratingkit.plans import modeling, recommending
from ratingkit.plans.common import snapshot_model_rows

KEYS = ["movieId", "userId", "year", "genres"]


def _fit_and_score(train, held, lam):
    """Squared errors of the four-effect model, fitted row by row in pandas."""
    train, held = train.copy(), held.copy()
    mu = train["rating"].mean()
    train["left"], held["left"] = train["rating"] - mu, held["rating"] - mu
    for key in KEYS:
        groups = train.groupby(key, dropna=False)["left"]
        effect = (groups.sum() / (groups.size() + lam)).to_dict()
        for rows in (train, held):
            rows["left"] -= rows[key].map(effect)
    return held["left"] ** 2


def test_cross_validation_equals_refits_in_pandas(spark, small_dir):
    rows = snapshot_model_rows(spark, small_dir)
    train, validation = rows.train.toPandas(), rows.validation.toPandas()
    for frame in (train, validation):
        frame["year"] = frame["year"].fillna(-1)
        frame["genres"] = frame["genres"].fillna("none")
    fold = (train["userId"] + train["movieId"] + train["timestamp"]) % 5
    errors = {lam: [] for lam in range(11)}
    for number in range(5):
        others = train[fold != number]
        unseen = pd.concat([~train[key].isin(others[key]) for key in KEYS], axis=1).any(axis=1)
        held = (fold == number) & ~unseen
        for lam, found in errors.items():
            found.append(_fit_and_score(train[~held], train[held], lam))
    expected = {lam: pd.concat(found).mean() ** 0.5 for lam, found in errors.items()}
    got = {r["lambda"]: r for r in modeling.cross_validated_lambda(spark, small_dir).collect()}
    assert {lam: r["cv_rmse"] for lam, r in got.items()} == pytest.approx(expected)
    best = min(expected, key=lambda lam: (expected[lam], lam))
    assert [lam for lam, r in got.items() if r["chosen"]] == [best]
    holdout = _fit_and_score(train, validation, best).mean() ** 0.5
    assert got[best]["holdout_rmse"] == (None if pd.isna(holdout) else pytest.approx(holdout))
    assert all(r["holdout_rmse"] is None for lam, r in got.items() if lam != best)


def test_factor_predictions_beat_the_movie_mean(spark, medium_dir):
    rows = snapshot_model_rows(spark, medium_dir)
    validation, means = rows.validation.toPandas(), rows.train.toPandas().groupby("movieId")["rating"].mean()
    baseline = ((validation["rating"] - validation["movieId"].map(means)) ** 2).mean()
    got = recommending.latent_factor_model(spark, medium_dir).toPandas()
    columns = ["userId", "movieId", "timestamp", "rating"]
    assert Counter(map(tuple, got[columns].values)) == Counter(map(tuple, validation[columns].values))
    assert got["prediction"].notna().all()
    assert ((got["rating"] - got["prediction"]) ** 2).mean() < baseline
    assert got.groupby(["userId", "movieId"])["prediction"].nunique().max() == 1


def test_dense_numbers_have_no_gaps(spark):
    rows = spark.range(0, 5000, 7, 6).selectExpr("id * 10000000000 AS id").union(spark.sql("SELECT CAST(NULL AS long)"))
    got = dense_numbers(rows.union(rows), "id", "number").collect()
    assert sorted(r["number"] for r in got) == list(range(rows.count()))


def test_neighbours_of_a_very_active_user(spark):
    # One user rated 1,201 movies; a second shares two of them.
    many = spark.range(1201).selectExpr("1L AS userId", "id AS movieId", "CAST(id % 2 AS double) AS rating")
    two = spark.createDataFrame([(2, 0, 1.0), (2, 2, 5.0), (2, 2, 3.0), (3, 5, None)], many.schema)
    near = nearest_items(centred_ratings(many.union(two)), k=1201, lam=5.0)
    assert near.count() == 1201 * 1200
    row = near.filter("movieId = 0 AND neighbourId = 2").first()
    mean = 600 / 1201
    top = mean * mean - 1.5 * 1.5
    assert row["n"] == 2 and row["similarity"] == pytest.approx(top / (mean * mean + 1.5 * 1.5 + 5))


def test_only_wanted_neighbours_leave_a_block(spark):
    # Two users rated the same 300 movies: 44,850 pairs, of which three per movie are asked for.
    ratings = spark.range(600).selectExpr("id % 2 AS userId", "id div 2 AS movieId", "CAST(id % 7 AS double) AS rating")
    dealt = neighbours._deal(centred_ratings(ratings))
    sums = neighbours._pair_sums(dealt, lambda sums: neighbours._best(neighbours._likeness(sums, 5.0), 3))
    assert sums.count() == 300 * 3


def _some_ratings(spark):
    return spark.range(3000).selectExpr("xxhash64(id) % 60 AS userId", "abs(xxhash64(id, 1)) % 40 AS movieId",
                                        "CAST(abs(xxhash64(id, 2)) % 10 AS double) / 2 AS rating")


@pytest.mark.parametrize("block_ratings", [700, 2000, 2**23])
def test_split_movies_have_the_same_neighbours(spark, block_ratings):
    centred = centred_ratings(_some_ratings(spark)).localCheckpoint()
    table = centred.toPandas()
    pairs = table.merge(table, on="userId").query("movieId_x != movieId_y")
    pairs = pairs.assign(s=pairs.d_x * pairs.d_y, aa=pairs.d_x ** 2, bb=pairs.d_y ** 2)
    sums = pairs.groupby(["movieId_x", "movieId_y"])[["s", "aa", "bb"]].sum()
    likeness = sums.s / ((sums.aa * sums.bb) ** 0.5 + 5)
    got = nearest_items(centred, k=5, block_ratings=block_ratings).toPandas()
    best = likeness.groupby("movieId_x").nlargest(5)
    assert got.sort_values(["movieId", "rank"]).similarity.tolist() == pytest.approx(best.tolist())

    wanted = centred.filter("(userId + movieId) % 3 = 0").select("userId", "movieId")
    near = neighbour_residuals(wanted, centred, block_ratings=block_ratings).toPandas()
    liked = likeness[likeness > 1e-9].rename("like").reset_index()
    told = wanted.toPandas().merge(table, on="userId", suffixes=("_x", "_y")).merge(liked, on=["movieId_x", "movieId_y"])
    told = told.assign(top=told.like * told.d).groupby(["userId", "movieId_x"])[["top", "like"]].sum()
    expected = (told.top / (told.like + 5)).to_dict()
    assert near.set_index(["userId", "movieId"]).near.to_dict() == pytest.approx(expected)


def _active_users(spark):
    # Three users rated most of 2,000 movies, forty others some twenty each.
    many = spark.range(6000).filter("xxhash64(id) % 4 <> 0").selectExpr(
        "id % 3 AS userId", "id div 3 AS movieId", "CAST(abs(xxhash64(id, 1)) % 4 + 1 AS double) AS rating")
    return many.union(spark.range(800).selectExpr(
        "3 + id % 40", "abs(xxhash64(id, 2)) % 2000", "CAST(abs(xxhash64(id, 3)) % 10 + 1 AS double) / 2"))


def _likeness_of_all(table):
    """Similarity of every two movies numbered from 0, minus infinity without a common user, and the common users."""
    s, aa, n = np.zeros((3, 2000, 2000))
    for _, rows in table.groupby("userId"):
        d, rated = np.zeros((2, 2000))
        d[rows.movieId], rated[rows.movieId] = rows.d, 1
        s, aa, n = s + np.outer(d, d), aa + np.outer(d * d, rated), n + np.outer(rated, rated)
    np.fill_diagonal(n, 0)
    return np.where(n > 0, s / (np.sqrt(aa * aa.T) + 5), -np.inf), n


def test_neighbours_by_very_active_users(spark):
    centred = centred_ratings(_active_users(spark)).localCheckpoint()
    likeness, n = _likeness_of_all(centred.toPandas())
    best = np.argsort(-np.round(likeness, 9), axis=1, kind="stable")[:, :5]
    got = nearest_items(centred, k=5).toPandas().sort_values(["movieId", "rank"])
    movies = got.movieId.unique()
    assert len(got) == 5 * len(movies) and len(movies) == np.count_nonzero(n.any(axis=1))
    assert got.neighbourId.tolist() == best[movies].ravel().tolist()
    assert got.n.tolist() == np.take_along_axis(n, best, 1)[movies].ravel().tolist()
    assert got.similarity.tolist() == pytest.approx(np.take_along_axis(likeness, best, 1)[movies].ravel().tolist())


def test_wanted_pairs_beside_very_active_users(spark):
    centred = centred_ratings(_active_users(spark)).localCheckpoint()
    table = centred.toPandas()
    likeness = np.maximum(_likeness_of_all(table)[0], 0)
    wanted = centred.filter("userId > 0 AND movieId % 9 = 0").select("userId", "movieId")
    expected = {}
    lists = dict(list(table.groupby("userId")))
    for user, movie in wanted.toPandas().itertuples(index=False):
        like = likeness[movie, lists[user].movieId]
        if like.sum() > 0:
            expected[user, movie] = (like * lists[user].d).sum() / (like.sum() + 5)
    near = neighbour_residuals(wanted, centred).toPandas()
    assert near.set_index(["userId", "movieId"]).near.to_dict() == pytest.approx(expected)


@pytest.mark.parametrize("among", [False, True])
def test_pairs_of_very_active_users_are_not_added_one_by_one(spark, monkeypatch, among):
    dealt = neighbours._deal(centred_ratings(_active_users(spark)))
    block, added = neighbours._Block(dealt.users.toArrow(), len(dealt.first)), []
    monkeypatch.setattr(block, "_added", lambda at, own: added.append(len(at)) or neighbours._Block._added(block, at, own))
    groups = block.groups()
    for item, places in neighbours._by_item(block.item, np.arange(len(block.item))):
        if among:
            block.sums(item, places, np.arange(10))
        else:
            block.best(item, places, groups, lambda sums: neighbours._best(neighbours._likeness(sums, 5.0), 5), 5)
    assert sum(added) < 20 * len(block.item)  # of over 1,000 times as many pairs
