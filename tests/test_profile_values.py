"""Profile jobs on a few hand-made rows, with the expected rows written out."""

from __future__ import annotations

import os
import re

import pytest

from ratingkit.plans import profiling
from ratingkit.sources.tables import ENRICHED_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA

TRAIN = [
    (1, 10, 4.0, 100, "Heat (1995)", "Action|Crime"),
    (1, 10, 4.0, 100, "Heat (1995)", "Action|Crime"),  # the same row twice
    (1, 11, 2.0, 200, "Up", "Drama"),
    (2, 10, 1.0, 50, "Heat (1995)", "Action|Crime"),
    (2, 12, 5.0, 300, None, None),
    (3, 11, 3.0, 400, "Up", ""),
]
RATINGS = [(1, 10, 4.0, 100), (1, None, 0.5, 200), (2, 10, None, 300), (3, 11, 10.0, None), (3, 11, float("nan"), 5)]
MOVIES = [(10, "Heat (1995)", "Action|Crime"), (11, "Up", None)]

EXPECTED = {
    "global_mean": [(19 / 6, 6)],
    "ratings_per_user": [(1, 3), (2, 2), (3, 1)],
    "ratings_per_movie": [(10, 3), (11, 2), (12, 1)],
    "user_mean": [(1, 10 / 3), (2, 3.0), (3, 3.0)],
    "movie_mean": [(10, 3.0), (11, 2.5), (12, 5.0)],
    "year_mean": [(None, 10 / 3, 3), (1995, 3.0, 3)],
    "distinct_genre_sets": [(None,), ("",), ("Action|Crime",), ("Drama",)],
    "genre_vocabulary": [("Action",), ("Crime",), ("Drama",)],
    "genre_stats": [("Action", 3, 3.0), ("Crime", 3, 3.0), ("Drama", 1, 2.0)],
    "filter_genre": [(1, 11, 2.0, 200, "Up", "Drama")],
    "release_year_of_movies": [(10, "Heat (1995)", 1995), (11, "Up", None)],
    "rating_histogram": [(0.75, 1.25, 1.0, 1), (1.25, 1.75, 1.5, 0), (1.75, 2.25, 2.0, 1), (2.25, 2.75, 2.5, 0),
                         (2.75, 3.25, 3.0, 1), (3.25, 3.75, 3.5, 0), (3.75, 4.25, 4.0, 2), (4.25, 4.75, 4.5, 0),
                         (4.75, 5.25, 5.0, 1)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("profile"))
    for name, rows, schema in (("train_snapshot", TRAIN, ENRICHED_SCHEMA), ("holdout_snapshot", TRAIN[:2], ENRICHED_SCHEMA),
                               ("ratings", RATINGS, RATINGS_SCHEMA), ("movies", MOVIES, MOVIES_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def _sorted(rows):
    return sorted((tuple(row) for row in rows), key=lambda row: [(value is not None, value) for value in row])


@pytest.mark.parametrize("job", sorted(EXPECTED))
def test_profile_values(spark, folder, job):
    found = _sorted(getattr(profiling, job)(spark, folder).collect())
    expected = _sorted(EXPECTED[job])
    assert len(found) == len(expected)
    for row, wanted in zip(found, expected):
        assert [v if isinstance(v, str) or v is None else pytest.approx(v) for v in wanted] == list(row)


def test_missing_values_and_range(spark, folder):
    missing = profiling.null_profile(spark, folder).first().asDict()
    assert missing == {"userId": False, "movieId": True, "rating": True, "timestamp": True}
    found = profiling.rating_range(spark, folder).first()
    assert list(found)[:2] == [0.5, 10.0] and list(found)[-1] == 5


def test_histograms_scan_their_columns_once(spark, folder, monkeypatch):
    from ratingkit.operators import histogram

    scans = []
    written = histogram.materialize

    def counted(df, name):
        scans.append(re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString()))
        return written(df, name)

    monkeypatch.setattr(histogram, "materialize", counted)
    for job, columns in ((profiling.rating_histogram, {"rating"}), (profiling.genre_histograms, {"rating", "genres"})):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        (schema,) = scans.pop()
        assert {field.split(":")[0] for field in schema.split(",")} == columns and "train_snapshot" not in plan
