"""Preparation jobs: enrichment, validation, hold-outs, warm splits and the full analysis.

Jobs that write tables take an optional ``out_dir``; by default they write into
a fresh folder below the session's shared work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.columns import year_of_epoch
from ratingkit.operators import joins
from ratingkit.operators.effects import FOUR_EFFECTS, MAIN_GRID, fit_bias_model
from ratingkit.operators.split import stratified_holdout as flag_holdout
from ratingkit.plans.modeling import comparison_from_model
from ratingkit.session import new_work_dir
from ratingkit.sources import ingest
from ratingkit.sources.tables import load_table

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def _snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (load_table(spark, data_dir, "train_snapshot"),
            load_table(spark, data_dir, "holdout_snapshot"))


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating as given, with the catalogue title and genres (NULL when unmatched)."""
    return joins.enrich_ratings(load_table(spark, data_dir, "ratings"),
                                load_table(spark, data_dir, "movies"))


def unify_double_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings with one id per film where the catalogue lists a film under several ids.

    Writes the catalogue with one unchanged row per film, and the ratings with
    the id they were given as ``listedId``.  No rating is lost or merged, and a
    second run on both tables changes nothing.
    """
    movies = load_table(spark, data_dir, "movies")
    films = joins.film_ids(movies)
    target = out_dir or new_work_dir(spark, "unified")
    catalogue, ratings = ingest.output_paths(target, "movies.parquet", "ratings.parquet")
    movies.join(films.filter("film = movieId").select("movieId"), "movieId", "left_semi") \
        .write.mode("overwrite").parquet(catalogue)
    # Only the few ids that change are looked up.
    moved = films.filter("film <> movieId").withColumnRenamed("movieId", "listedId")
    given = load_table(spark, data_dir, "ratings").withColumnRenamed("movieId", "listedId")
    given.join(moved, "listedId", "left").select(
        "userId", F.coalesce("film", "listedId").alias("movieId"), "rating", "timestamp", "listedId") \
        .write.mode("overwrite").parquet(ratings)
    return spark.read.parquet(ratings)


def semi_join_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings whose movie and whose user both occur in the training table."""
    train, held = _snapshots(spark, data_dir)
    return joins.semi_join_known(held, train)


def anti_join_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings removed by the warm filter: no equal row among the kept ones."""
    train, held = _snapshots(spark, data_dir)
    kept = joins.semi_join_known(held, train)
    return joins.anti_join_all_columns(held, kept)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows followed by the held-out rows, duplicates kept."""
    train, held = _snapshots(spark, data_dir)
    return joins.append_rows(train, held)


def warm_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved row labelled train or validation, with no cold-start validation row."""
    train, held = _snapshots(spark, data_dir)
    return joins.warm_split(train, held)


def stratified_holdout(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                       seed: int = 1) -> DataFrame:
    """``train_snapshot`` with ``held_out``: exactly 10% of each rating stratum, seeded."""
    train = load_table(spark, data_dir, "train_snapshot")
    return flag_holdout(train, "rating", fraction, seed)


def quarantine_invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings rows that cannot enter the models."""
    return ingest.invalid_ratings(load_table(spark, data_dir, "ratings"))


def build_enriched_ratings(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Quarantine invalid ratings and write the enriched valid ratings; return them."""
    base = out_dir or new_work_dir(spark, "enriched")
    table, quarantine = ingest.output_paths(base, "enriched_ratings", "rating_quarantine")
    return ingest.build_enriched_ratings(load_table(spark, data_dir, "ratings"),
                                         load_table(spark, data_dir, "movies"), table, quarantine)


def split_rows(rows: DataFrame, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Seeded stratified hold-out, then warm split; one row per input row with ``split``."""
    flagged = flag_holdout(rows, "rating", fraction, seed, materialize_keys=True)
    rest = flagged.filter(~F.col("held_out")).drop("held_out")
    held = flagged.filter(F.col("held_out")).drop("held_out")
    return joins.warm_split(rest, held)


def enriched_split(valid: DataFrame, movies: DataFrame, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Split valid ratings on their four columns, then attach titles, genres and years."""
    return split_with_catalogue(split_rows(valid.select(*RATING_COLUMNS), fraction, seed), movies)


def split_with_catalogue(split: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach titles, genres and years to split ratings; ``split`` stays the last column."""
    wide = ingest.with_catalogue(split, movies)
    return wide.select(*[c for c in wide.columns if c != "split"], "split")


def write_split(split: DataFrame, base: str) -> DataFrame:
    """Write the train and validation tables in one pass and return both, told apart by ``split``.

    The rows are written once, partitioned by ``split``, so the hold-out and the
    warm split run a single time.  A part without rows has no folder, so the
    parent folder is read with the known schema.
    """
    split.write.mode("overwrite").partitionBy("split").parquet(base)
    return split.sparkSession.read.schema(split.schema).parquet(base)


def parts_of(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The train and validation rows of a split."""
    return tuple(split.filter(F.col("split") == part).drop("split") for part in ("train", "validation"))


def split_train_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Validate and enrich ratings, split them and write the train and validation tables.

    Invalid ratings go to the quarantine.  The split is decided on the four
    rating columns; titles, genres and years are attached as the result is written.
    """
    base = out_dir or new_work_dir(spark, "split")
    ratings = load_table(spark, data_dir, "ratings")
    ingest.invalid_ratings(ratings).write.mode("overwrite").parquet(os.path.join(base, "rating_quarantine"))
    split = enriched_split(ingest.valid_ratings(ratings), load_table(spark, data_dir, "movies"), fraction, seed)
    return write_split(split, os.path.join(base, "split"))


def ratings_to_model_comparison(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """The whole analysis from typed ratings and catalogue to the six-model comparison.

    Validates and enriches the ratings, writes the split, fits the four effects
    over the lambda grid on the written train table, scores the written
    validation table and writes the comparison table.
    """
    base = out_dir or new_work_dir(spark, "analysis")
    enriched = build_enriched_ratings(spark, data_dir, base)
    split = enriched_split(enriched, load_table(spark, data_dir, "movies"))
    train, validation = parts_of(write_split(split, os.path.join(base, "split")))
    model = fit_bias_model(train, FOUR_EFFECTS, MAIN_GRID)
    path = os.path.join(base, "model_comparison")
    comparison_from_model(model, validation).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("step")


def snapshot_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the train and hold-out tables as a snapshot, then read the snapshot back."""
    from ratingkit.sources.snapshot import read_snapshot, write_snapshot

    train, held = _snapshots(spark, data_dir)
    store = out_dir or new_work_dir(spark, "snapshot")
    write_snapshot({"train": train, "holdout": held}, store)
    return read_snapshot(spark, store, ("train", "holdout"))


def temporal_holdout_comparison(spark: SparkSession, data_dir: str, first_held_year: int | None = None) -> DataFrame:
    """The six-model comparison on a split by time: the last rating year is held out.

    Valid ratings from ``first_held_year`` on (by default the latest
    calendar year, UTC) are the hold-out; a rating too far off for a date stays in training;
    held-out rows whose user or movie never occurs earlier move to training, as
    in the random split.  Forecasting the future is harder than filling random
    gaps, so these scores show how the random split's scores carry over.
    Titles, genres and years are attached once, as the split is written.
    """
    movies = load_table(spark, data_dir, "movies")
    valid = ingest.valid_ratings(load_table(spark, data_dir, "ratings")).select(*RATING_COLUMNS)
    rating_year = year_of_epoch("timestamp")
    if first_held_year is None:
        first_held_year = valid.agg(F.max(rating_year)).first()[0]
    is_last = F.coalesce(rating_year >= F.lit(first_held_year), F.lit(False))
    split = split_with_catalogue(joins.warm_split(valid.filter(~is_last), valid.filter(is_last)), movies)
    split = split.drop("title", "timestamp")  # the models use neither
    train, validation = parts_of(write_split(split, new_work_dir(spark, "temporal-split")))
    model = fit_bias_model(train, FOUR_EFFECTS, MAIN_GRID)
    return comparison_from_model(model, validation)
