"""Joint effects, bootstrap intervals and exact quantiles against NumPy on small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from ratingkit.operators.bootstrap import bag_sums, interval, redrawn_means
from ratingkit.operators.quantiles import values_at
from ratingkit.plans import modeling

RATED = "userId long, movieId long, year int, genres string, rating double"


def _rated(seed=1, n=160):
    """Made-up ratings: one movie and one user with many rows, NULL keys and repeats."""
    random = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        movie = int(random.choice([1, 1, 1, 2, 3, 4, 5]))
        user = int(random.choice([10, 10, 10, 11, 12, 13, 14, 15, 16]))
        rows.append((user, movie if movie < 5 else None, 1990 + movie % 2 if movie < 4 else None,
                     ["A", "A|B", None][movie % 3], float(random.integers(1, 11)) / 2))
    return rows + rows[:5]


def test_joint_model_scores_new_rows(spark, small_dir, scratch_dir):
    modeling.joint_effects_model(spark, small_dir, out_dir=scratch_dir)
    validation = modeling.snapshot_model_rows(spark, small_dir).validation
    scored = modeling.score_with_saved_model(spark, f"{scratch_dir}/model", validation)
    error, missing, spread = scored.selectExpr(
        "sqrt(avg(pow(rating - prediction, 2)))", "count_if(prediction IS NULL)", "stddev(rating)").first()
    assert missing == 0 and error < spread


@pytest.mark.parametrize("values", [[3.0], [2.0] * 9, [1.0, 4.0], [float(i * i % 101) for i in range(400)]])
def test_quantiles_equal_numpy(spark, values):
    given = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "x double").repartition(6)
    places = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]
    assert values_at(given, "x", places) == pytest.approx(np.quantile(values, places), rel=1e-12)
    assert values_at(given.filter("x IS NULL"), "x", places) == []


def test_intervals_agree_with_redrawn_rows(spark):
    """Made-up errors, a third of them one repeated row."""
    random = np.random.default_rng(2)
    errors = np.concatenate([random.exponential(1.0, 800), np.full(400, 0.5)])
    rows = [(i if i < 800 else 800, float(e), None) for i, e in enumerate(errors)]
    given = spark.createDataFrame(rows, "id long, e double, missing double")
    sums = bag_sums(given.repartition(7), ["id"], ["e", "missing"])
    assert sums[:, 0].sum() == pytest.approx(1200) and sums[:, 1].sum() == pytest.approx(errors.sum())
    assert np.isnan(sums[:, 2]).all()
    low, high = interval(redrawn_means(sums)[:, 0])
    expected = np.quantile([random.choice(errors, len(errors)).mean() for _ in range(4000)], [0.025, 0.975])
    assert (low, high) == pytest.approx(expected, abs=(expected[1] - expected[0]) / 10)
    assert np.allclose(sums, bag_sums(given.coalesce(1), ["id"], ["e", "missing"]), equal_nan=True)
