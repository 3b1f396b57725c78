"""Physical plans: column pruning reaches the scans and nothing pairs all rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ratingkit.operators import effects, joins
from ratingkit.operators.as_of import predict_from_earlier_days
from ratingkit.plans import ingestion, modeling, preparation, profiling
from ratingkit.sources.tables import load_table


def _formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("job, columns", [
    (profiling.rating_range, {"rating"}),
    (profiling.ratings_per_user, {"userId"}),
])
def test_scans_read_only_needed_columns(spark, small_dir, job, columns):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", _formatted(job(spark, small_dir)))
    assert schemas
    for schema in schemas:
        names = {field.split(":")[0] for field in schema.split(",")}
        assert names <= columns


def test_grid_fit_scans_skip_unused_columns(spark, small_dir):
    plan = _formatted(modeling.lambda_sweep(spark, small_dir))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "timestamp" not in schema


@pytest.mark.parametrize("job", [
    modeling.lambda_sweep, modeling.recommend_for_users, modeling.effect_genres,
    preparation.split_train_validation, preparation.anti_join_removed, preparation.enrich_ratings,
    ingestion.ingest_movie_catalogue, profiling.genre_stats, profiling.effect_histograms,
])
def test_no_cartesian_products(spark, small_dir, job):
    plan = _formatted(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_predictions_from_the_past_shuffle_the_ratings_once_by_user(spark, small_dir):
    plan = _formatted(predict_from_earlier_days(load_table(spark, small_dir, "ratings").dropna()))
    assert len(re.findall(r"Arguments: hashpartitioning\(userId", plan)) == 1


def test_user_effects_shuffle_ratings_instead_of_a_sum_per_lambda(spark, small_dir):
    train = load_table(spark, small_dir, "train_snapshot")
    model = effects.fit_bias_model(train, (effects.MOVIE, effects.USER), effects.MAIN_GRID, checkpoint=False)
    plan = _formatted(model.tables[1])
    shuffled = re.findall(r"Exchange\nInput \[(\d+)\]: \[[^\]]*\]\nArguments: hashpartitioning\(userId", plan)
    assert shuffled == ["3"]


def test_a_split_by_time_is_decided_without_the_catalogue(spark, small_dir, monkeypatch):
    seen, split = [], joins.warm_split
    monkeypatch.setattr(joins, "warm_split", lambda train, held: seen.append(train.columns) or split(train, held))
    preparation.temporal_holdout_comparison(spark, small_dir)
    assert seen == [["userId", "movieId", "rating", "timestamp"]]
