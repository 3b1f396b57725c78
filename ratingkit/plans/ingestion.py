"""Jobs over raw delivery lines: lenient readers, validation, quarantine, catalogue upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators.shape import name_and_cast
from ratingkit.session import new_work_dir
from ratingkit.sources import ingest
from ratingkit.sources.lines import FIELD_SEP, read_movie_fields, read_rating_fields
from ratingkit.sources.tables import load_table


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines read leniently into four typed columns by position."""
    return read_rating_fields(load_table(spark, data_dir, "rating_lines"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines split into exactly three fields, the last keeping the remainder."""
    return read_movie_fields(load_table(spark, data_dir, "movie_lines"))


def quarantine_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that fail validation, as delivered."""
    return ingest.rejected_rating_lines(load_table(spark, data_dir, "rating_lines"))


def quarantine_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines that fail validation, as delivered."""
    return ingest.rejected_movie_lines(load_table(spark, data_dir, "movie_lines"))


def ingest_rating_drops(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse and validate rating lines, write typed ratings and the quarantine."""
    base = out_dir or new_work_dir(spark, "rating-drops")
    table, quarantine = ingest.output_paths(base, "ratings", "quarantine")
    return ingest.ingest_rating_lines(load_table(spark, data_dir, "rating_lines"), table, quarantine)


def ingest_movie_catalogue(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Build the current catalogue from delivery lines (latest valid line per movie)."""
    base = out_dir or new_work_dir(spark, "catalogue")
    table, quarantine = ingest.output_paths(base, "movies", "quarantine")
    return ingest.ingest_movie_lines(load_table(spark, data_dir, "movie_lines"), table, quarantine)


def upsert_movie_catalogue(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Merge catalogue delivery lines into the typed catalogue by movieId."""
    base = out_dir or new_work_dir(spark, "catalogue-upsert")
    table, quarantine = ingest.output_paths(base, "movies", "quarantine")
    return ingest.upsert_catalogue(load_table(spark, data_dir, "movies"),
                                   load_table(spark, data_dir, "movie_lines"), table, quarantine)


def merge_rating_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge delivered lines into the ratings: one current rating per user and movie.

    Writes the merged table, the invalid typed ratings and the rejected lines.
    """
    base = out_dir or new_work_dir(spark, "merged-ratings")
    table, invalid, rejected = ingest.output_paths(base, "ratings", "rating_quarantine", "line_quarantine")
    ratings, lines = (load_table(spark, data_dir, name) for name in ("ratings", "rating_lines"))
    ingest.invalid_ratings(ratings).write.mode("overwrite").parquet(invalid)
    ingest.rejected_rating_lines(lines).write.mode("overwrite").parquet(rejected)
    ingest.merge_ratings(ratings, lines).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines cut into three text fields, then named by position and typed.

    The first field is cast to a bigint with Spark's cast rules (outer spaces
    are ignored), so ids with a letter, a byte-order mark or a decimal point
    become NULL; title and genres stay text.
    """
    lines = load_table(spark, data_dir, "movie_lines")
    parts = F.split(F.col("line"), FIELD_SEP, 3)
    raw = lines.select("source", "line_no",
                       *[F.coalesce(F.get(parts, i), F.lit("")).alias(f"V{i + 1}") for i in range(3)])
    return name_and_cast(raw, ["movieId", "title", "genres"], ["bigint", "string", "string"],
                         keep=("source", "line_no"))
