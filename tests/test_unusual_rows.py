"""Rows that are rare but valid, or only look valid."""

from __future__ import annotations

import pytest
from helpers import rows_of

from ratingkit.functions import columns
from ratingkit.operators.histogram import binned_histogram
from ratingkit.operators.split import stratified_holdout
from ratingkit.plans import preparation, profiling


@pytest.mark.parametrize("end", ["\r", "\n", " ", "\u0085", "\r\n", " "])
def test_a_line_terminator_is_no_part_of_a_number(spark, end):
    rows = spark.createDataFrame([(f"1{end}",), (f"4.5{end}",)], "t string")
    parsers = (columns.unsigned_bigint, columns.signed_bigint, columns.unsigned_decimal, columns.signed_decimal)
    assert {tuple(r) for r in rows.select(*(parse("t") for parse in parsers)).collect()} == {(None,) * 4}


@pytest.fixture
def odd_ratings(spark, scratch_dir):
    """Made-up ratings: one time in microseconds, and every user and movie rated once."""
    ratings = [(i, i, 4.0, 1_000_000_000) for i in range(1, 30)] + [(30, 30, 4.0, 9_000_000_000_000_000)]
    spark.createDataFrame(ratings, "userId long, movieId long, rating double, timestamp long") \
        .write.parquet(f"{scratch_dir}/ratings.parquet")
    spark.createDataFrame([(i, f"T {i} (1999)", "Drama") for i in range(1, 31)],
                          "movieId long, title string, genres string").write.parquet(f"{scratch_dir}/movies.parquet")
    return scratch_dir


def test_a_far_off_time_has_no_year(spark, odd_ratings):
    assert {(r.year, r.n) for r in profiling.ratings_by_rating_year(spark, odd_ratings).collect()} == {(2001, 29), (None, 1)}
    assert sum(r.n for r in profiling.cold_start_by_rating_year(spark, odd_ratings).collect()) == 30


def test_a_hold_out_of_cold_rows_only_leaves_validation_empty(spark, odd_ratings):
    split = preparation.split_train_validation(spark, odd_ratings)
    assert {(r.split, r["count"]) for r in split.groupBy("split").count().collect()} == {("train", 30)}


def test_few_and_many_series_keep_the_one_without_a_label(spark):
    for n in (2, 1500):
        values = [(None, 1.0), (None, 2.0), (None, None)] + [(f"s{i}", 1.0) for i in range(n)]
        found = binned_histogram(spark.createDataFrame(values, "s string, v double"), "v", series="s", width=1.0)
        rows = rows_of(found.select("s", "k", "n"))
        assert len(rows) == n + 2
        assert {(k, c) for s, k, c in rows if s is None} == {(1, 1), (2, 1)}


def test_quota_is_exact(spark):
    rows = spark.range(100).selectExpr("id AS userId", "id AS movieId", "4.0D AS rating", "id AS timestamp")
    assert stratified_holdout(rows, "rating", 0.07).where("held_out").count() == 7
