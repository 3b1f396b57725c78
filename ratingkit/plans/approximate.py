"""Approximate statistics with bounded error, cheap at any table size.

* Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``) with
  2^16 buckets: a relative standard error of about 0.4 % in a sketch of a few
  tens of kilobytes, merged map-side, so the 2 % bound holds with a wide
  margin.  The sketches can be kept per delivery and unioned later.
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) with
  accuracy 10,000, a rank error of at most ``n / 10000``.  The extreme
  quantiles 0 and 1 are reported exactly with ``min`` and ``max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators.profile import count_per_key
from ratingkit.sources.tables import load_table

# log2 of the number of HLL buckets.
DISTINCT_LG_K = 16
QUANTILE_ACCURACY = 10_000

# Cut points of the stratified hold-out and the activity summary.
QUARTILE_PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 1.0)
ACTIVITY_PROBABILITIES = (0.5, 0.9, 0.99)


def approx_distinct(df: DataFrame, columns: dict[str, str], lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One row: an approximate distinct count (NULLs ignored) per ``{output: column}``."""
    return df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double").alias(out)
                    for out, col in columns.items()])


def approx_quantiles(df: DataFrame, value: str, probabilities, output: str,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(p, output)`` rows; p = 0 and p = 1 are the exact minimum and maximum."""
    probs = [float(p) for p in probabilities]
    stats = df.agg(F.percentile_approx(F.col(value), probs, accuracy).alias("_q"),
                   F.min(value).alias("_min"), F.max(value).alias("_max"))
    cells = []
    for i, p in enumerate(probs):
        v = F.col("_min") if p == 0.0 else F.col("_max") if p == 1.0 else F.col("_q")[i]
        cells.append(F.struct(F.lit(p).alias("p"), v.cast("double").alias(output)))
    return stats.select(F.inline(F.array(*cells)))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users and movies of the full ratings table."""
    return approx_distinct(load_table(spark, data_dir, "ratings"),
                           {"n_users": "userId", "n_movies": "movieId"})


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartile cut points of the training ratings."""
    return approx_quantiles(load_table(spark, data_dir, "train_snapshot"), "rating",
                            QUARTILE_PROBABILITIES, "rating")


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ratings per user."""
    per_user = count_per_key(load_table(spark, data_dir, "ratings"), "userId", "c")
    return approx_quantiles(per_user, "c", ACTIVITY_PROBABILITIES, "ratings_per_user")
