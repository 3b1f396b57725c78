"""The bias model on a tiny hand-computed fixture, and its NULL rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingkit.operators.effects import (
    FOUR_EFFECTS,
    MOVIE,
    USER,
    YEAR,
    best_lambda,
    fit_bias_model,
    predict,
    score_grid,
)
from ratingkit.plans.common import warm_model_rows
from ratingkit.plans.modeling import comparison_from_model

MOVIES = {1: ("Alpha (1990)", "Drama"), 2: ("Beta (1990)", "Comedy|Drama"),
          3: ("Gamma (2000)", "Comedy|Drama")}
TRAIN = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 3, 2.0), (3, 2, 3.0), (3, 3, 1.0)]
VALID = [(1, 3, 2.0), (2, 2, 3.5), (3, 1, 4.0)]
SCHEMA = "userId long, movieId long, rating double, timestamp long, title string, genres string"


def _rows(spark, triples, movies=MOVIES):
    data = [(u, m, r, 1000 + i, *movies[m]) for i, (u, m, r) in enumerate(triples)]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture
def model_rows(spark):
    return warm_model_rows(_rows(spark, TRAIN), _rows(spark, VALID), checkpoint=False)


def _effect_values(model, key, lam):
    table = model.effect_table(key, lam)
    return {r[0]: r[2] for r in table.collect()}


def test_effects_match_hand_computation(model_rows):
    model = fit_bias_model(model_rows.train, FOUR_EFFECTS, [0.0, 1.0, 2.0])
    assert model.mu == pytest.approx(3.0)
    assert _effect_values(model, MOVIE, 0.0) == pytest.approx({1: 1.5, 2: 0.0, 3: -1.5})
    assert _effect_values(model, USER, 0.0) == pytest.approx({1: 0.25, 2: 0.0, 3: -0.25})
    assert _effect_values(model, YEAR, 0.0) == pytest.approx({1990: -0.0625, 2000: 0.125})
    assert _effect_values(model, MOVIE, 1.0) == pytest.approx({1: 1.0, 2: 0.0, 3: -1.0})
    assert _effect_values(model, USER, 1.0) == pytest.approx({1: 1 / 3, 2: 0.0, 3: -1 / 3})
    assert _effect_values(model, YEAR, 1.0) == pytest.approx({1990: 0.133333, 2000: -0.222222}, abs=1e-6)
    genres = _effect_values(model, "genres", 1.0)
    assert genres == pytest.approx({"Drama": 0.133333, "Comedy|Drama": -0.097778}, abs=1e-6)


def test_rmse_table_matches_hand_computation(model_rows):
    model = fit_bias_model(model_rows.train, FOUR_EFFECTS, [0.0, 1.0, 2.0])
    scores = {(r["n_effects"], r["lambda"]): r["rmse"]
              for r in score_grid(model, model_rows.validation).collect()}
    expected = {
        0.0: [0.866025, 0.5, 0.353553, 0.349851, 0.319709],
        1.0: [0.866025, 0.288675, 0.396746, 0.249526, 0.271005],
        2.0: [0.866025, 0.353553, 0.542467, 0.313439, 0.292130],
    }
    for lam, row in expected.items():
        for k, value in enumerate(row):
            assert scores[(k, lam)] == pytest.approx(value, abs=1e-6)
    best = best_lambda(score_grid(model, model_rows.validation, n_effects=[4])).first()
    assert best["lambda"] == 1.0
    assert best["rmse"] == pytest.approx(0.271005, abs=1e-6)


def test_three_effects_at_lambda_one(model_rows):
    model = fit_bias_model(model_rows.train, (MOVIE, USER, YEAR), [1.0])
    row = score_grid(model, model_rows.validation, n_effects=[3]).first()
    assert row["rmse"] == pytest.approx(0.249526, abs=1e-6)


def test_grid_fit_equals_separate_fits(model_rows):
    grid = fit_bias_model(model_rows.train, FOUR_EFFECTS, [0.0, 1.0, 2.0], checkpoint=False)
    curve = {r["lambda"]: r["rmse"] for r in score_grid(grid, model_rows.validation, n_effects=[4]).collect()}
    for lam in (0.0, 1.0, 2.0):
        single = fit_bias_model(model_rows.train, FOUR_EFFECTS, [lam], checkpoint=False)
        alone = score_grid(single, model_rows.validation, n_effects=[4]).first()["rmse"]
        assert curve[lam] == pytest.approx(alone, abs=1e-12)


def test_null_year_is_its_own_group(spark):
    movies = dict(MOVIES)
    movies[3] = ("Gamma", "Comedy|Drama")
    rows = warm_model_rows(_rows(spark, TRAIN, movies), _rows(spark, VALID, movies), checkpoint=False)
    model = fit_bias_model(rows.train, FOUR_EFFECTS, [0.0])
    years = _effect_values(model, YEAR, 0.0)
    assert None in years
    preds = predict(model, rows.validation).filter(F.col("prediction").isNull()).count()
    assert preds == 0


def test_unseen_user_makes_rmse_null(spark):
    train = _rows(spark, TRAIN)
    validation = _rows(spark, VALID + [(9, 1, 4.0)])
    model = fit_bias_model(train.withColumn("year", F.lit(1990)), (MOVIE, USER), [0.0], checkpoint=False)
    scores = {r["n_effects"]: r["rmse"] for r in score_grid(model, validation).collect()}
    assert scores[1] is not None
    assert scores[2] is None


def test_missing_label_makes_everything_null(spark):
    train = spark.createDataFrame([(1, 1, 5.0), (2, 1, None)], "userId long, movieId long, rating double")
    model = fit_bias_model(train, (MOVIE,), [0.0], checkpoint=False)
    assert model.mu is None
    assert _effect_values(model, MOVIE, 0.0) == {1: None}


def test_negative_lambda_is_rejected(model_rows):
    with pytest.raises(ValueError):
        fit_bias_model(model_rows.train, FOUR_EFFECTS, [-1.0])


def test_best_lambda_skips_missing_and_prefers_smaller(spark):
    curve = spark.createDataFrame([(0.0, None), (1.0, 0.5), (2.0, 0.5), (3.0, float("nan"))],
                                  "lambda double, rmse double")
    assert best_lambda(curve).first()["lambda"] == 1.0
    empty = spark.createDataFrame([(0.0, None)], "lambda double, rmse double")
    assert best_lambda(empty).count() == 0


def test_comparison_labels_and_order(model_rows):
    model = fit_bias_model(model_rows.train, FOUR_EFFECTS, [0.0, 1.0, 2.0])
    rows = comparison_from_model(model, model_rows.validation).orderBy("step").collect()
    assert [r["model"] for r in rows] == ["Mean", "movies", "movies users", "movies users years",
                                         "movies users years genres",
                                         "movies users years genres regular"]
    assert rows[-1]["rmse"] == pytest.approx(0.271005, abs=1e-6)


def test_project_columns_residual(spark, small_dir):
    from ratingkit.plans.profiling import project_columns
    from ratingkit.sources.tables import load_table

    ratings = [r["rating"] for r in load_table(spark, small_dir, "train_snapshot").collect()]
    mu = sum(ratings) / len(ratings)
    rows = project_columns(spark, small_dir).collect()
    assert len(rows) == len(ratings)
    assert all(abs(r["residual"] - (r["rating"] - mu)) < 1e-9 for r in rows)


def test_effect_stability_matches_pandas(spark, small_dir):
    import pandas as pd

    from ratingkit.operators.effects import MAIN_GRID
    from ratingkit.operators.split import stratified_holdout
    from ratingkit.plans.common import snapshot_model_rows
    from ratingkit.plans.modeling import effect_stability

    rows = snapshot_model_rows(spark, small_dir)
    halves = stratified_holdout(rows.train.drop("year"), "rating", 0.5, 1, flag="second")
    frame = pd.DataFrame([r.asDict() for r in halves.select("userId", "movieId", "rating", "second").collect()])

    def fit(part, lam):
        mu = part["rating"].mean()
        movie = part.groupby("movieId")["rating"].agg(lambda r: (r - mu).sum() / (len(r) + lam))
        resid = part["rating"] - mu - part["movieId"].map(movie)
        user = resid.groupby(part["userId"]).agg(lambda r: r.sum() / (len(r) + lam))
        return {"movie": movie, "user": user}

    got = {(r["effect"], r["lambda"]): r for r in effect_stability(spark, small_dir).collect()}
    for lam in MAIN_GRID:
        a, b = fit(frame[~frame.second], lam), fit(frame[frame.second], lam)
        for name in ("movie", "user"):
            both = pd.concat([a[name], b[name]], axis=1, join="inner")
            flips = int(((both.iloc[:, 0] * both.iloc[:, 1]) < 0).sum())
            row = got[(name, lam)]
            assert row["n_keys"] == len(both) and row["sign_flips"] == flips
            assert abs(row["mean_abs_diff"] - (both.iloc[:, 0] - both.iloc[:, 1]).abs().mean()) < 1e-9


def test_effect_rank_agreement_matches_pandas(spark, small_dir):
    import pandas as pd

    from ratingkit.operators.effects import MAIN_GRID
    from ratingkit.operators.split import stratified_holdout
    from ratingkit.plans.common import snapshot_model_rows
    from ratingkit.plans.modeling import effect_rank_agreement

    rows = snapshot_model_rows(spark, small_dir)
    halves = stratified_holdout(rows.train.drop("year"), "rating", 0.5, 1, flag="second")
    frame = pd.DataFrame([r.asDict() for r in halves.select("movieId", "rating", "second").collect()])
    got = {r["lambda"]: r for r in effect_rank_agreement(spark, small_dir).collect()}
    for lam in MAIN_GRID:
        effects = []
        for part in (frame[~frame.second], frame[frame.second]):
            mu = part["rating"].mean()
            grouped = part.groupby("movieId")["rating"]
            effects.append(pd.DataFrame({"n": grouped.size(),
                                         "e": grouped.agg(lambda r: (r - mu).sum() / (len(r) + lam))}))
        both = effects[0].join(effects[1], lsuffix="_a", rsuffix="_b", how="inner")
        expected = both["e_a"].round(10).rank().corr(both["e_b"].round(10).rank())
        assert got[lam]["n_movies"] == len(both)
        assert abs(got[lam]["spearman"] - expected) < 1e-9


def test_saved_model_scores_like_the_fit(spark, small_dir, scratch_dir):
    import os

    from ratingkit.operators.effects import MAIN_GRID, predict
    from ratingkit.plans.common import snapshot_model_rows
    from ratingkit.plans.modeling import best_lambda_of_sweep, final_model_effects, score_with_saved_model

    final_model_effects(spark, small_dir, out_dir=scratch_dir).count()
    lam = best_lambda_of_sweep(spark, small_dir).first()["lambda"]
    rows = snapshot_model_rows(spark, small_dir)
    fitted = fit_bias_model(rows.train, FOUR_EFFECTS, MAIN_GRID)
    expected = {(r["userId"], r["movieId"], r["timestamp"]): r["prediction"]
                for r in predict(fitted, rows.validation, lam).collect()}
    saved = score_with_saved_model(spark, os.path.join(scratch_dir, "model"), rows.validation)
    got = {(r["userId"], r["movieId"], r["timestamp"]): r["prediction"] for r in saved.collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
