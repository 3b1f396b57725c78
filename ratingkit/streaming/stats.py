"""Live aggregates over a stream of typed ratings.

Ratings land as Parquet files with the ratings schema.  The running totals
live in Spark's checkpointed state store: a restart resumes from the last
committed batch without counting any row twice.  No watermark is set, so a
late row (older than rows already seen) counts like any other; the state is
one small record per movie or per star value.

Each micro-batch publishes the complete result as a new version of the output
table (``version=<batch id>``), written in overwrite mode so a replayed batch
replaces its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingkit.functions.columns import HALF_STAR_SCALE, is_valid_rating_row
from ratingkit.sources.tables import RATINGS_SCHEMA
from ratingkit.streaming.deliveries import VersionWriter, latest_version, run_available


def rating_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(RATINGS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def _publish_versions(table: str):
    return VersionWriter(table).write


def movie_stats_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Keep ``(movieId, n, sum)`` of the valid ratings current, one version per batch."""
    valid = rating_stream(spark, landing, files_per_batch).filter(is_valid_rating_row())
    totals = valid.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"),
                                          F.sum("rating").alias("rating_sum"))
    writer = totals.writeStream.outputMode("complete").foreachBatch(_publish_versions(table))
    return run_available(writer, checkpoint)


def current_movie_stats(spark: SparkSession, table: str) -> DataFrame:
    stats = latest_version(spark, table)
    return stats.select("movieId", F.col("n").cast("bigint").alias("n"),
                        (F.col("rating_sum") / F.col("n")).alias("mean_rating"))


def rating_counts_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_batch: int = 1) -> StreamingQuery:
    """Keep the count of ratings per star value current; off-scale and missing are skipped."""
    ratings = rating_stream(spark, landing, files_per_batch)
    on_scale = ratings.filter(F.col("rating").isin(*HALF_STAR_SCALE))
    counts = on_scale.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publish_versions(table))
    return run_available(writer, checkpoint)


def current_rating_counts(spark: SparkSession, table: str) -> DataFrame:
    """One row per star value 0.5 .. 5 with its count, zero when none arrived."""
    counts = latest_version(spark, table)
    scale = spark.createDataFrame([(v,) for v in HALF_STAR_SCALE], "rating double")
    return (scale.join(counts, "rating", "left")
            .select("rating", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
