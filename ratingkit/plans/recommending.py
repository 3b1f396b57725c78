"""Recommendation jobs: matrix factorization, similar movies and the quality of top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.operators.effects import MOVIE, USER, fit_bias_model, predict, with_effect_values
from ratingkit.operators.factors import fit_factors, with_inner_product
from ratingkit.operators.neighbours import centred_ratings, nearest_items, neighbour_residuals
from ratingkit.operators.recommend import rank_candidates, top_unrated
from ratingkit.plans.common import snapshot_model_rows
from ratingkit.plans.modeling import top_picks
from ratingkit.session import materialize
from ratingkit.sources.tables import load_table


def latent_factor_model(spark: SparkSession, data_dir: str, rank: int = 10, lam: float = 5.0,
                        penalty: float = 0.1) -> DataFrame:
    """Predict every validation rating from effects plus user and movie factors.

    The mean and the shrunken movie and user effects are fitted first; the
    factors explain their residuals.  Rows without a rating teach nothing, and
    a user or movie known only from such rows is predicted without its part.
    """
    rows = snapshot_model_rows(spark, data_dir)
    rated = rows.train.filter(F.col("rating").isNotNull() & ~F.isnan("rating")).select("userId", "movieId", "rating")
    model = fit_bias_model(rated, (MOVIE, USER), [lam])
    given = rows.validation.select("userId", "movieId", "timestamp", "rating")
    if model.mu is None:  # no training rating, so no validation row is warm either
        return given.withColumn("prediction", F.lit(None).cast("double"))
    additive = F.lit(model.mu) + F.coalesce("b_i", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0))
    residuals = with_effect_values(model, rated).select("userId", "movieId", (F.col("rating") - additive).alias("left"))
    users, movies = fit_factors(residuals, "left", rank=rank, penalty=penalty)
    scored = with_inner_product(with_effect_values(model, given), users, movies, "_factors")
    return scored.select(*given.columns, (additive + F.col("_factors")).alias("prediction"))


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 5.0) -> DataFrame:
    """For every movie, the ``k`` movies that the same users rate most alike."""
    centred = materialize(centred_ratings(load_table(spark, data_dir, "train_snapshot")), "centred-ratings")
    return nearest_items(centred, k, lam)


def neighbourhood_model(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Predict every validation rating from the user's ratings of neighbouring movies.

    The mean and the shrunken movie and user effects give a baseline.  What they
    leave of the user's ratings of similar movies is added, weighted by similarity.
    """
    rows = snapshot_model_rows(spark, data_dir)
    model = fit_bias_model(rows.train, (MOVIE, USER), [lam])
    left = (predict(model, rows.train).groupBy("userId", "movieId")
            .agg(F.avg(F.col("rating") - F.col("prediction")).alias("d"))
            .withColumn("n_items", F.count(F.lit(1)).over(Window.partitionBy("userId"))))
    near = neighbour_residuals(rows.validation, materialize(left, "left-by-effects"), lam)
    given = predict(model, rows.validation.select("userId", "movieId", "timestamp", "rating"), output="baseline")
    return given.join(near, ["userId", "movieId"], "left").select(
        "userId", "movieId", "timestamp", "rating",
        (F.col("baseline") + F.coalesce("near", F.lit(0.0))).alias("prediction"))


def recommendation_quality(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 5.0,
                           liked: float = 4.0) -> DataFrame:
    """How often top-``k`` lists hit movies that users rate highly in the held-out ratings.

    Compares the lists of the four-effect model with the most-rated movies a
    user has not rated.  Only users with a relevant movie (held out, rated
    ``liked`` or more, never rated in training) count.  Returns ``model, users,
    hit_rate, precision, recall``.
    """
    rows = snapshot_model_rows(spark, data_dir)
    movies = load_table(spark, data_dir, "movies")
    pairs = ["userId", "movieId"]
    relevant = materialize(rows.validation.filter(F.col("rating") >= liked).select(*pairs).distinct()
                           .join(rows.train.select(*pairs), pairs, "left_anti"), "relevant")
    users = relevant.select("userId").distinct()
    counts = rows.train.groupBy("movieId").agg(F.count(F.lit(1)).cast("double").alias("score"))
    popular = rank_candidates(counts.join(movies.select("movieId").distinct(), "movieId"))
    lists = {"effects": top_picks(rows, movies, lam, k, users),
             "popular": top_unrated(users, rows.train.join(users, "userId", "left_semi"), popular, k=k)}
    scores = []
    for name, picks in lists.items():
        hits = relevant.join(picks.select(*pairs, F.lit(1).alias("hit")).distinct(), pairs, "left")
        per_user = hits.groupBy("userId").agg(F.count("hit").alias("hits"), F.count(F.lit(1)).alias("n"))
        scores.append(per_user.agg(
            F.lit(name).alias("model"), F.count(F.lit(1)).alias("users"),
            F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
            F.avg(F.col("hits") / k).alias("precision"), F.avg(F.col("hits") / F.col("n")).alias("recall")))
    return scores[0].unionByName(scores[1])
