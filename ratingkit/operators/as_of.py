"""Predictions from the past alone: what a model refreshed every night would have said.

For a rating of day ``d``, the mean, the movie effect and the user effect come
from the ratings of earlier days only::

    mu(d)     = mean of all earlier ratings
    b_i(m, d) = sum(rating - mu(d))                              / (n + lambda)
    b_u(u, d) = sum(rating - its own day's mu and movie effect)  / (n + lambda)

No day is fitted by itself.  Ratings are first summed per day and per movie and
day; running totals over those sums give every day's mean and movie effects at
once, with at most one row per day, however often a movie was rated.  A user's
running total goes over the user's own ratings, so the ratings with their movie
effects are shuffled once and neither summed per day nor joined again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.operators.effects import check_lambdas

SECONDS_PER_DAY = 86_400


def _earlier(value: str, *keys: str) -> Column:
    """Running total of a column over the earlier days of the same key."""
    window = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return F.sum(value).over(window)


def predict_from_earlier_days(ratings: DataFrame, lam: float = 5.0) -> DataFrame:
    """``(userId, movieId, timestamp, rating, prediction)`` of every row.

    The rows need all four values.  The prediction is NULL on the first day; an
    effect without earlier ratings is 0.  Repeated rows count each time.
    """
    (lam,) = check_lambdas([lam])
    columns = ["userId", "movieId", "timestamp", "rating"]
    rows = ratings.select(*columns, F.floor(F.col("timestamp") / SECONDS_PER_DAY).alias("day"))
    counted = [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")]
    # One row per day, so a single task is enough for its running total.
    means = rows.groupBy("day").agg(*counted).select("day", (_earlier("s") / _earlier("n")).alias("mu"))
    movies = rows.groupBy("movieId", "day").agg(*counted).select(
        "movieId", "day", _earlier("n", "movieId").alias("n"), _earlier("s", "movieId").alias("s"))
    movies = movies.join(means, "day").select(
        "movieId", "day", (F.col("mu") + F.coalesce(
            (F.col("s") - F.col("n") * F.col("mu")) / (F.col("n") + lam), F.lit(0.0))).alias("known"))
    scored = rows.join(movies, ["movieId", "day"])
    left = F.col("rating") - F.col("known")
    earlier = Window.partitionBy("userId").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    b_u = F.coalesce(F.sum(left).over(earlier) / (F.count(left).over(earlier) + lam), F.lit(0.0))
    return scored.select(*columns, (F.col("known") + b_u).alias("prediction"))
