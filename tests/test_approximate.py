"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

from ratingkit.plans import approximate
from ratingkit.sources.tables import load_table


def test_distinct_counts_within_two_percent(spark, medium_dir):
    row = approximate.approx_distinct_counts(spark, medium_dir).first()
    exact = load_table(spark, medium_dir, "ratings").selectExpr(
        "count(distinct userId) u", "count(distinct movieId) m").first()
    assert abs(row["n_users"] - exact["u"]) <= 0.02 * exact["u"]
    assert abs(row["n_movies"] - exact["m"]) <= 0.02 * exact["m"]


def _rank_ok(values, p, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - p * n) <= tol * n for r in ranks)


def test_rating_quartiles_rank_error(spark, medium_dir):
    ratings = [r[0] for r in load_table(spark, medium_dir, "train_snapshot").select("rating").collect()]
    rows = approximate.approx_rating_quartiles(spark, medium_dir).collect()
    assert [r["p"] for r in rows] == [0.0, 0.25, 0.5, 0.75, 1.0]
    assert rows[0]["rating"] == min(ratings) and rows[-1]["rating"] == max(ratings)
    for r in rows[1:-1]:
        assert _rank_ok(ratings, r["p"], r["rating"])


def test_activity_quantiles_rank_error(spark, medium_dir):
    counts = [r[1] for r in load_table(spark, medium_dir, "ratings").groupBy("userId").count().collect()]
    for r in approximate.approx_activity_quantiles(spark, medium_dir).collect():
        assert _rank_ok(counts, r["p"], r["ratings_per_user"])
