"""Declared schemas and readers for the rating tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

RATINGS_SCHEMA = StructType([
    StructField("userId", LongType()),
    StructField("movieId", LongType()),
    StructField("rating", DoubleType()),
    StructField("timestamp", LongType()),
])

MOVIES_SCHEMA = StructType([
    StructField("movieId", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
])

LINES_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

ENRICHED_SCHEMA = StructType(RATINGS_SCHEMA.fields + [
    StructField("title", StringType()),
    StructField("genres", StringType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "train_snapshot": ENRICHED_SCHEMA,
    "holdout_snapshot": ENRICHED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
