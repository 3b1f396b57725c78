"""Streaming jobs survive stops and restarts without losing or repeating rows."""

from __future__ import annotations

import os

import pytest
from ratingkit.sources.ingest import valid_rating_lines
from ratingkit.streaming import  stats

LINES = "source string, line_no long, line string"
RATINGS = "userId long, movieId long, rating double, timestamp long"


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _rating_files():
    # Made-up deliveries: one damaged line, one late line, one line delivered again.
    return {
        "r-000.dat": [("r-000.dat", 1, "1::10::4::100"), ("r-000.dat", 2, "2::10::3.5::110"),
                      ("r-000.dat", 3, "oops")],
        "r-001.dat": [("r-001.dat", 1, "1::11::5::200"), ("r-001.dat", 2, "3::10::2::50"),
                      ("r-001.dat", 3, "1::10::4::100")],
        "r-002.dat": [("r-002.dat", 1, "2::11::1::300"), ("r-002.dat", 2, "2::11::9::301")],
    }


def _rating_chunks():
    # Made-up typed ratings arriving out of time order, with dirty rows.
    return [
        [(1, 10, 4.0, 500), (2, 10, 3.0, 600), (3, 11, None, 700)],
        [(1, 11, 5.0, 100), (2, 10, 3.0, 600), (4, 12, 5.5, 800)],
        [(5, 10, 1.0, 50), (6, None, 2.0, 60), (7, 12, 0.5, None)],
    ]


def test_movie_stats_and_star_counts_across_restarts(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    chunks = _rating_chunks()
    _land(spark, landing, "c0", chunks[0], RATINGS)
    stats.movie_stats_stream(spark, os.path.join(landing, "*"), os.path.join(scratch_dir, "stats"),
                             os.path.join(scratch_dir, "ck1"))
    stats.rating_counts_stream(spark, os.path.join(landing, "*"), os.path.join(scratch_dir, "counts"),
                               os.path.join(scratch_dir, "ck2"))
    for i, chunk in enumerate(chunks[1:], start=1):
        _land(spark, landing, f"c{i}", chunk, RATINGS)
    stats.movie_stats_stream(spark, os.path.join(landing, "*"), os.path.join(scratch_dir, "stats"),
                             os.path.join(scratch_dir, "ck1"))
    stats.rating_counts_stream(spark, os.path.join(landing, "*"), os.path.join(scratch_dir, "counts"),
                               os.path.join(scratch_dir, "ck2"))
    movie = {r["movieId"]: (r["n"], r["mean_rating"])
             for r in stats.current_movie_stats(spark, os.path.join(scratch_dir, "stats")).collect()}
    assert movie == {10: (4, pytest.approx(11 / 4)), 11: (1, 5.0)}
    counts = {r["rating"]: r["n"] for r in
              stats.current_rating_counts(spark, os.path.join(scratch_dir, "counts")).collect()}
    assert len(counts) == 10
    assert counts[3.0] == 2 and counts[0.5] == 1 and counts[4.0] == 1 and counts[2.5] == 0
