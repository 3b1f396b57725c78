"""Ingestion of rating and catalogue deliveries into typed tables with a quarantine.

Every job writes its outputs (the typed table and the rejected lines) and
returns what it wrote, read back.  Valid rows and quarantined lines partition
the input: each delivered line lands in exactly one of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.columns import is_valid_rating_row, release_year
from ratingkit.operators.joins import enrich_ratings
from ratingkit.sources.lines import latest_per_key, parse_movie_lines, parse_rating_lines

TYPED_RATING_COLUMNS = ("source", "line_no", "userId", "movieId", "rating", "timestamp")
LINE_COLUMNS = ("source", "line_no", "line")
CATALOGUE_COLUMNS = ("movieId", "title", "genres")


def valid_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid rating lines: source, line_no and the four values."""
    return parse_rating_lines(lines).filter("valid").select(*TYPED_RATING_COLUMNS)


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """The rating lines that fail validation, exactly as delivered."""
    return parse_rating_lines(lines).filter(~F.col("valid")).select(*LINE_COLUMNS)


def ingest_rating_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed ratings of the valid lines and quarantine the rest.

    Returns the typed table read back.  Re-running replaces both outputs.
    """
    valid_rating_lines(lines).write.mode("overwrite").parquet(table_path)
    rejected_rating_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(table_path)


def valid_movie_lines(lines: DataFrame) -> DataFrame:
    return parse_movie_lines(lines).filter("valid").select(
        "source", "line_no", *CATALOGUE_COLUMNS)


def rejected_movie_lines(lines: DataFrame) -> DataFrame:
    return parse_movie_lines(lines).filter(~F.col("valid")).select(*LINE_COLUMNS)


def latest_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Per movieId, the valid line with the greatest source name, then line_no."""
    return latest_per_key(valid_movie_lines(lines), "movieId", ["source", "line_no"],
                          ["title", "genres"])


def merge_catalogue(catalogue: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert delivery lines into a catalogue by movieId.

    Movies with a valid line take the latest line's title and genres (new ids
    are added); the others keep their row unchanged.  Merging the same lines
    again gives the same catalogue.
    """
    latest = latest_catalogue_lines(lines).select(
        F.col("movieId").alias("_id"), F.col("title").alias("_title"),
        F.col("genres").alias("_genres"), F.lit(True).alias("_hit"))
    merged = catalogue.join(latest, catalogue["movieId"] == latest["_id"], "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return merged.select(
        F.coalesce(F.col("_id"), F.col("movieId")).alias("movieId"),
        F.when(hit, F.col("_title")).otherwise(F.col("title")).alias("title"),
        F.when(hit, F.col("_genres")).otherwise(F.col("genres")).alias("genres"))


def ingest_movie_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Build the current catalogue (latest valid line per movie) and quarantine the rest."""
    latest_catalogue_lines(lines).select(*CATALOGUE_COLUMNS).write.mode("overwrite") \
        .parquet(table_path)
    rejected_movie_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(table_path)


def upsert_catalogue(catalogue: DataFrame, lines: DataFrame, table_path: str,
                     quarantine_path: str) -> DataFrame:
    """Merge delivery lines into ``catalogue``, write the result and the rejects."""
    merge_catalogue(catalogue, lines).write.mode("overwrite").parquet(table_path)
    rejected_movie_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(table_path)


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Typed rating rows that cannot enter the models (missing ids/time, off-scale rating)."""
    return ratings.filter(~is_valid_rating_row())


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Typed rating rows that can enter the models."""
    return ratings.filter(is_valid_rating_row())


def with_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows with catalogue title, genres and release year attached."""
    return enrich_ratings(ratings, movies).withColumn("year", release_year("title"))


def enriched_valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid rating rows with catalogue title, genres and release year attached."""
    return with_catalogue(valid_ratings(ratings), movies)


def build_enriched_ratings(ratings: DataFrame, movies: DataFrame, table_path: str,
                           quarantine_path: str) -> DataFrame:
    """Quarantine invalid ratings, write the enriched valid ratings, return them read back."""
    invalid_ratings(ratings).write.mode("overwrite").parquet(quarantine_path)
    enriched_valid_ratings(ratings, movies).write.mode("overwrite").parquet(table_path)
    return ratings.sparkSession.read.parquet(table_path)


def merge_ratings(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """One current rating per user and movie, from typed ratings and delivery lines.

    The record with the greatest timestamp wins, then the greatest rating, so
    neither the order nor the repetition of deliveries matters.
    """
    columns = ("userId", "movieId", "rating", "timestamp")
    records = ratings.filter(is_valid_rating_row()).select(*columns).unionByName(
        valid_rating_lines(lines).select(*columns))
    latest = records.groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating")).alias("_last"))
    return latest.select("userId", "movieId", "_last.rating", "_last.timestamp")


def output_paths(base: str, *names: str) -> list[str]:
    return [os.path.join(base, name) for name in names]
