"""Histograms as tables: the data a histogram plot is drawn from.

Bins have width ``w`` and bin ``k`` covers ``((k - 0.5) w, (k + 0.5) w]``; the
first bin (that of the series minimum ``m``) is also closed on the left:
``k = max(ceil(x/w - 0.5 - 1e-8), floor(m/w + 0.5))``.  Given a bin count ``B``
instead of a width, ``w = (M - m) / (B - 1)``, or 0.1 when ``M = m``.  Empty
bins between the first and the last are kept with ``n = 0``.

The rows are counted once per series and distinct value.  The range of each
series and the bins both follow from those counts.  A NULL series label is a
series of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.columns import histogram_bin
from ratingkit.session import materialize


def binned_histogram(values: DataFrame, value: str, series: str | None = None,
                     width: float | None = None, bins: int | str | None = None,
                     weight: str | None = None) -> DataFrame:
    """Histogram of ``value`` per ``series`` label with a fixed width or a bin count.

    ``bins`` may name a column holding each series' bin count.  ``weight`` names
    a column whose sum is reported as ``n`` instead of the row count.  NULL and
    NaN values are left out.  Returns ``[series,] k, bin_lo, bin_hi, bin_center, n``.
    """
    if (width is None) == (bins is None):
        raise ValueError("give exactly one of width and bins")
    x = F.col(value)
    keys = [series] if series else []
    label = F.col(series) if series else F.lit(0)
    count = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    bin_count = F.max(bins) if isinstance(bins, str) else F.lit(bins)
    counted = (values.filter(x.isNotNull() & ~F.isnan(x)).groupBy(label.alias("_label"), x.alias("_x"))
               .agg(count.alias("_n"), bin_count.alias("_B")))
    counted = materialize(counted, "histogram-values")  # a small table, read for the ranges and for the bins
    low, high = F.col("_lo"), F.col("_hi")
    fitted = F.when(high > low, (high - low) / (F.col("_B") - 1)).otherwise(F.lit(0.1))
    stats = (counted.groupBy("_label").agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.max("_B").alias("_B"))
             .select(F.col("_label").alias("_of"), "_lo", "_hi",
                     (F.lit(float(width)) if width is not None else fitted).cast("double").alias("_w")))
    counts = (counted.join(stats, F.col("_label").eqNullSafe(F.col("_of")))
              .groupBy("_label", histogram_bin("_x", F.col("_w"), low).alias("_k")).agg(F.sum("_n").alias("n")))
    grid = stats.select(F.col("_of").alias(series or "_series"), "_w", F.explode(F.sequence(
        histogram_bin("_lo", F.col("_w"), low), histogram_bin("_hi", F.col("_w"), low))).alias("k"))
    out = grid.join(counts, F.col(series or "_series").eqNullSafe(F.col("_label")) & (F.col("k") == F.col("_k")), "left")
    k = F.col("k")
    return out.select(
        *keys, k,
        ((k - 0.5) * F.col("_w")).alias("bin_lo"),
        ((k + 0.5) * F.col("_w")).alias("bin_hi"),
        (k * F.col("_w")).alias("bin_center"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def log10_histogram(values: DataFrame, value: str, series: str | None = None,
                    bins: int = 30) -> DataFrame:
    """Histogram of ``log10(value)`` with the bin edges mapped back to the value scale."""
    logged = values.withColumn("_log", F.log10(F.col(value)))
    hist = binned_histogram(logged, "_log", series=series, bins=bins)
    return hist.select(
        *([series] if series else []), "k",
        F.pow(F.lit(10.0), F.col("bin_lo")).alias("bin_lo"),
        F.pow(F.lit(10.0), F.col("bin_hi")).alias("bin_hi"),
        F.pow(F.lit(10.0), F.col("bin_center")).alias("bin_center"), "n")


def labelled_union(parts: Sequence[tuple[str, DataFrame]], value: str, label: str = "series",
                   extra: Sequence[str] = ()) -> DataFrame:
    """Stack several one-value tables into ``(label, value, *extra)`` rows."""
    out = None
    for name, df in parts:
        part = df.select(F.lit(name).alias(label), F.col(value).cast("double").alias("value"),
                         *extra)
        out = part if out is None else out.unionByName(part)
    return out
