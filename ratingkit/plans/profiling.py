"""Exploration jobs: missing values, shapes, ranges, per-key statistics, distributions.

Each job takes ``(spark, data_dir)`` and reads the tables it names from
``data_dir``.  The distribution jobs return the table a plot is drawn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.columns import release_year
from ratingkit.operators import profile as prof
from ratingkit.operators.effects import FOUR_EFFECTS, fit_bias_model
from ratingkit.operators.histogram import binned_histogram, labelled_union, log10_histogram
from ratingkit.operators.shape import with_columns
from ratingkit.operators.smooth import loess
from ratingkit.plans.common import snapshot_model_rows, train_with_year
from ratingkit.sources.tables import load_table, table_path

# Genres whose rating distributions are compared side by side.
PANEL_GENRES = ("Drama", "Comedy", "Thriller", "Romance")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "train_snapshot")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of ``ratings``: whether any value is missing (NULL, or NaN for ratings)."""
    return prof.null_profile(load_table(spark, data_dir, "ratings"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, and each column's name, position and type per table."""
    names = ("ratings", "movies", "train_snapshot", "holdout_snapshot")
    return prof.table_profile({name: spark.read.parquet(table_path(data_dir, name))
                               for name in names})


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating ``mu`` and the training row count."""
    return prof.mean_and_count(_train(spark, data_dir))


def rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest rating, missing ratings and all rows of ``ratings``."""
    return prof.value_range(load_table(spark, data_dir, "ratings"), "rating")


def distinct_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole genre strings of the training rows."""
    return prof.distinct_values(_train(spark, data_dir), "genres")


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct single genre names of the training genre strings."""
    return prof.genre_vocabulary(_train(spark, data_dir))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean rating per single genre name."""
    return prof.genre_stats(_train(spark, data_dir))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per user, repeats counted."""
    return prof.count_per_key(_train(spark, data_dir), "userId")


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per movie, uncatalogued movies included."""
    return prof.count_per_key(_train(spark, data_dir), "movieId")


def user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating of each user."""
    return prof.mean_per_key(_train(spark, data_dir), "userId", output="user_mean")


def movie_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating of each movie."""
    return prof.mean_per_key(_train(spark, data_dir), "movieId", output="movie_mean")


def year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rows per release year, over ratings; NULL year is one group."""
    return prof.mean_per_key(train_with_year(spark, data_dir), "year", output="avg_rating",
                             with_count=True)


def head_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """First training rows by userId, movieId, timestamp and rating, with the year."""
    return prof.head_rows(train_with_year(spark, data_dir),
                          ("userId", "movieId", "timestamp", "rating"), n)


def release_year_of_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue movie with the release year read from its title."""
    movies = load_table(spark, data_dir, "movies")
    return movies.select("movieId", "title", release_year("title").alias("year"))


def filter_genre(spark: SparkSession, data_dir: str, pattern: str = "Drama") -> DataFrame:
    """Training rows whose genre string matches ``pattern`` (case-sensitive, anywhere)."""
    return prof.filter_pattern(_train(spark, data_dir), pattern)


def rating_histogram(spark: SparkSession, data_dir: str, width: float = 0.5) -> DataFrame:
    """Fixed-width histogram of the training ratings."""
    hist = binned_histogram(_train(spark, data_dir), "rating", width=width)
    return hist.select("bin_lo", "bin_hi", "bin_center", "n")


def genre_histograms(spark: SparkSession, data_dir: str, genres=PANEL_GENRES,
                     width: float = 0.5) -> DataFrame:
    """Rating histograms per genre label; a row counts in every label its string contains."""
    counts = _train(spark, data_dir).groupBy("genres", "rating").agg(F.count(F.lit(1)).alias("rows"))
    hist = labelled_histogram(counts, genres, width)
    return hist.select("genre", "bin_lo", "bin_hi", "bin_center", "n")


def labelled_histogram(counts: DataFrame, genres=PANEL_GENRES, width: float = 0.5) -> DataFrame:
    """Rating histogram per genre label from ``(genres, rating, rows)`` counts.

    Only the few distinct genre strings are matched, never the single ratings.
    """
    matched = F.filter(F.array(*[F.lit(g) for g in genres]),
                       lambda g: F.coalesce(F.col("genres").contains(g), F.lit(False)))
    labelled = counts.select(F.explode(matched).alias("genre"), "rating", "rows")
    return binned_histogram(labelled, "rating", series="genre", width=width, weight="rows")


def mean_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """30-bin histograms of per-user and per-movie mean ratings."""
    train = _train(spark, data_dir)
    values = labelled_union([
        ("user_mean", prof.mean_per_key(train, "userId", output="m")),
        ("movie_mean", prof.mean_per_key(train, "movieId", output="m")),
    ], "m")
    hist = binned_histogram(values, "value", series="series", bins=bins)
    return hist.select("series", "bin_lo", "bin_hi", "bin_center", "n")


def activity_log_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """30-bin histograms of log10(ratings per user) and log10(ratings per movie)."""
    train = _train(spark, data_dir)
    values = labelled_union([
        ("per_user", prof.count_per_key(train, "userId")),
        ("per_movie", prof.count_per_key(train, "movieId")),
    ], "n")
    hist = log10_histogram(values, "value", series="series", bins=bins)
    return hist.select("series", "bin_lo", "bin_hi", "bin_center", "n")


def effect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the fitted effects: movie (10 bins), user per rating, year, genres."""
    rows = snapshot_model_rows(spark, data_dir)
    model = fit_bias_model(rows.train, FOUR_EFFECTS, [0.0])
    parts = []
    for spec, bins, weighted in (("b_i", 10, False), ("b_u", 30, True),
                                 ("b_y", 30, False), ("b_g", 30, False)):
        table = model.effect_table(spec)
        weight = F.col("n") if weighted else F.lit(1)
        parts.append(table.select(F.lit(spec).alias("series"), F.col(spec).alias("value"),
                                  weight.cast("bigint").alias("weight"),
                                  F.lit(bins).alias("bins")))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    hist = binned_histogram(values, "value", series="series", bins="bins", weight="weight")
    return hist.select("series", "bin_lo", "bin_hi", "bin_center", "n")


def year_trend_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curve through the mean rating of each release year, years weighted equally."""
    points = (train_with_year(spark, data_dir).filter(F.col("year").isNotNull())
              .groupBy("year").agg(F.avg("rating").alias("y")))
    return loess(points, x="year", y="y")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with computed columns: the release year and the residual after mu.

    ``mu`` is the training mean; the residual is ``rating - mu`` per row, the
    column the movie effect averages.  Nothing is collected but ``mu``.
    """
    train = train_with_year(spark, data_dir)
    mu = prof.mean_and_count(train).first()["mu"]
    return with_columns(train, {"residual": F.col("rating") - F.lit(mu).cast("double")}).select(
        "userId", "movieId", "rating", "year", "residual")


def ratings_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per calendar year of the rating (UTC): count, mean and half-star share.

    Shows how the rating scale changed over time (half stars appear only in later
    years) and how the mean moves with it.  The year comes from the epoch seconds
    by day arithmetic, so it does not depend on the session time zone.
    """
    from ratingkit.functions.columns import is_valid_rating_row, year_of_epoch

    ratings = load_table(spark, data_dir, "ratings").filter(is_valid_rating_row())
    year = year_of_epoch("timestamp")
    half = F.when(F.col("rating") * 2 % 2 == 1, 1.0).otherwise(0.0)
    return (ratings.select(year.alias("year"), "rating", half.alias("_half"))
            .groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
                                 F.avg("_half").alias("half_star_share")))


def cold_start_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year of the rating, how many ratings come from a new user or a new movie.

    A user (movie) is new in the year of its first valid rating.  The shares
    show how many validation rows a time-ordered split would have to send back
    to training as cold starts, which the random stratified split avoids.
    Returns ``year, n, new_user_share, new_movie_share, cold_share``.
    """
    from ratingkit.functions.columns import is_valid_rating_row, year_of_epoch

    year = year_of_epoch("timestamp")
    ratings = (load_table(spark, data_dir, "ratings").filter(is_valid_rating_row())
               .select("userId", "movieId", year.alias("year")))
    first_user = ratings.groupBy("userId").agg(F.min("year").alias("_user_first"))
    first_movie = ratings.groupBy("movieId").agg(F.min("year").alias("_movie_first"))
    flagged = (ratings.join(first_user, "userId").join(first_movie, "movieId")
               .select("year", (F.col("_user_first") == F.col("year")).alias("_new_user"),
                       (F.col("_movie_first") == F.col("year")).alias("_new_movie")))
    def share(flag):
        return F.avg(F.when(flag, 1.0).otherwise(0.0))

    return flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), share(F.col("_new_user")).alias("new_user_share"),
        share(F.col("_new_movie")).alias("new_movie_share"),
        share(F.col("_new_user") | F.col("_new_movie")).alias("cold_share"))
