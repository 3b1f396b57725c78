"""The data exploration of the analysis as one long table.

Each section of the exploration (missing values, shapes, rating histogram,
genre panels, activity and mean distributions, yearly means and their smooth
trend) becomes rows of ``(section, series, x, x_lo, x_hi, value, note)``, ready
to be plotted or printed.  The sections are independent plans unioned into one
DataFrame, so Spark runs them together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.columns import mean_or_null, release_year
from ratingkit.operators import profile as prof
from ratingkit.operators.histogram import binned_histogram, labelled_union, log10_histogram
from ratingkit.operators.smooth import loess
from ratingkit.plans.profiling import labelled_histogram
from ratingkit.session import materialize
from ratingkit.sources.tables import load_table

REPORT_COLUMNS = ("section", "series", "x", "x_lo", "x_hi", "value", "note")


def _rows(df: DataFrame, section: str, series: Column, x: Column | None, lo: Column | None,
          hi: Column | None, value: Column, note: Column | None = None) -> DataFrame:
    def num(c):
        return (c if c is not None else F.lit(None)).cast("double")
    return df.select(F.lit(section).alias("section"), series.cast("string").alias("series"),
                     num(x).alias("x"), num(lo).alias("x_lo"), num(hi).alias("x_hi"),
                     value.cast("double").alias("value"),
                     (note if note is not None else F.lit(None)).cast("string").alias("note"))


def _hist_rows(hist: DataFrame, section: str, series: Column) -> DataFrame:
    return _rows(hist, section, series, F.col("bin_center"), F.col("bin_lo"), F.col("bin_hi"),
                 F.col("n"))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exploration tables of the saved split in one ``REPORT_COLUMNS`` table."""
    train = load_table(spark, data_dir, "train_snapshot")
    held = load_table(spark, data_dir, "holdout_snapshot")
    parts = []
    for name, df in (("train_snapshot", train), ("holdout_snapshot", held)):
        nulls = prof.null_profile(df)
        stacked = nulls.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in df.columns])))
        parts.append(_rows(stacked, "missing_values", F.lit(name), None, None, None,
                           F.col("missing").cast("int"), F.col("column")))
    shapes = prof.table_profile({"train_snapshot": train, "holdout_snapshot": held})
    parts.append(_rows(shapes, "shape", F.col("table_name"), F.col("position"), None, None,
                       F.col("n_rows"), F.concat_ws(" ", "column_name", "data_type")))
    # Every other section follows from four small tables, each made in one scan.
    rows = F.count(F.lit(1)).alias("rows")
    rated = materialize(train.groupBy("genres", "rating").agg(rows), "report-ratings")
    titled = materialize(train.groupBy("title").agg(rows, F.sum("rating").alias("stars")), "report-titles")
    keyed = {key: materialize(train.groupBy(key).agg(rows, mean_or_null("rating").alias("mean")), "report-keys")
             for key in ("userId", "movieId")}
    parts.append(_hist_rows(binned_histogram(rated, "rating", width=0.5, weight="rows"), "rating_histogram",
                            F.lit("rating")))
    parts.append(_hist_rows(labelled_histogram(rated), "genre_histograms", F.col("genre")))
    activity = labelled_union([("per_user", keyed["userId"]), ("per_movie", keyed["movieId"])], "rows")
    parts.append(_hist_rows(log10_histogram(activity, "value", series="series"),
                            "activity_log_histograms", F.col("series")))
    means = labelled_union([("user_mean", keyed["userId"]), ("movie_mean", keyed["movieId"])], "mean")
    parts.append(_hist_rows(binned_histogram(means, "value", series="series", bins=30),
                            "mean_histograms", F.col("series")))
    yearly = (titled.withColumn("year", release_year("title")).filter(F.col("year").isNotNull())
              .groupBy("year").agg((F.sum("stars") / F.sum("rows")).alias("y"), F.sum("rows").alias("n")))
    parts.append(_rows(yearly, "year_mean", F.lit("points"), F.col("year"), None, None,
                       F.col("y"), F.col("n").cast("string")))
    parts.append(_rows(loess(yearly, x="year", y="y"), "year_mean", F.lit("smooth"),
                       F.col("x"), None, None, F.col("fit")))
    return reduce(DataFrame.unionByName, parts)


def render_sections(report: DataFrame) -> DataFrame:
    """One Markdown table per ``(section, series)`` of an exploration report.

    Rows are gathered per section and series (a few dozen bins or columns each)
    and formatted on the executors; the result has one row per table:
    ``section, series, markdown``.
    """
    cell = F.concat_ws(" | ",
                       F.coalesce(F.format_number("x", 4), F.lit("")),
                       F.coalesce(F.format_number("x_lo", 4), F.lit("")),
                       F.coalesce(F.format_number("x_hi", 4), F.lit("")),
                       F.coalesce(F.format_number("value", 6), F.lit("")),
                       F.coalesce(F.col("note"), F.lit("")))
    rows = report.select("section", "series", F.struct(
        F.coalesce(F.col("x"), F.lit(0.0)).alias("x"), F.coalesce(F.col("note"), F.lit("")).alias("note"),
        F.concat(F.lit("| "), cell, F.lit(" |")).alias("line")).alias("row"))
    grouped = rows.groupBy("section", "series").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    header = "| x | from | to | value | note |\n| --- | --- | --- | --- | --- |\n"
    body = F.array_join(F.transform("rows", lambda r: r["line"]), "\n")
    title = F.concat(F.lit("## "), F.col("section"), F.lit(" - "), F.coalesce(F.col("series"), F.lit("")))
    return grouped.select("section", "series",
                          F.concat_ws("\n\n", title, F.concat(F.lit(header), body)).alias("markdown"))


def write_report(report: DataFrame, path: str) -> None:
    """Write the rendered tables as text, one Markdown table per record."""
    render_sections(report).select("markdown").write.mode("overwrite").text(path)
