"""Local quadratic regression (LOESS) through aggregated points.

For each evaluation point ``x`` let ``h`` be the distance to the ``q``-th
nearest point, ``q = floor(span * n)``, ``u = (x_i - x) / h`` and the tricube
weight ``(1 - |u|^3)^3`` for ``|u| < 1``.  The fit is the intercept of the
weighted least-squares quadratic in ``u``, solved in closed form (Cramer's
rule) from the weighted moment sums.  It is NULL where fewer than three points
carry weight or the system is singular.

The smoother runs on aggregated points (one per distinct ``x``, such as one per
release year), not on raw rows.  The points of a series travel as one array, at
most 10,000 long for release years whatever the number of ratings.  Each of the
80 evaluation points finds its ``q``-th nearest distance by position in a sorted
array, so no join is needed.  Many series are smoothed in one job by passing a
``series`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def loess(points: DataFrame, x: str = "x", y: str = "y", series: str | None = None,
          span: float = 0.75, n_points: int = 80) -> DataFrame:
    """Degree-2 LOESS of ``y`` on ``x``; returns ``[series,] x, fit``.

    The curve is evaluated at ``n_points`` evenly spaced values from the smallest
    to the largest ``x``, both included.
    """
    keys = [series] if series else []
    usable = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    packed = usable.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        F.col(x).cast("double").alias("_px"), F.col(y).cast("double").alias("_py")))).alias("_points"))
    low, high = F.get("_points", F.lit(0))["_px"], F.get("_points", F.size("_points") - 1)["_px"]
    last = n_points - 1
    at = F.when(F.col("_i") == last, high).otherwise(low + F.col("_i") * ((high - low) / F.lit(last)))
    grid = packed.filter(F.size("_points") > 0).select(
        *keys, "_points", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("_i")).withColumn("x0", at)
    distances = F.array_sort(F.transform("_points", lambda p: F.abs(p["_px"] - F.col("x0"))))
    nearest = F.floor(F.size("_points") * F.lit(span)).cast("int") - 1
    pairs = grid.select(*keys, "x0", F.get(distances, nearest).alias("_h"), F.inline("_points"))
    by_x = [*keys, "x0"]
    u = F.try_divide(F.col("_px") - F.col("x0"), F.col("_h"))
    tri = F.pow(1 - F.pow(F.abs(u), 3), 3)
    wt = F.when(F.abs(u) < 1, tri).otherwise(F.lit(0.0))
    pairs = pairs.select(*by_x, F.coalesce(wt, F.lit(0.0)).alias("_w"),
                         F.coalesce(u, F.lit(0.0)).alias("_u"), "_py")
    w, uu, yy = F.col("_w"), F.col("_u"), F.col("_py")
    sums = pairs.groupBy(*by_x).agg(
        *[F.sum(w * F.pow(uu, k)).alias(f"_s{k}") for k in range(5)],
        *[F.sum(w * yy * F.pow(uu, k)).alias(f"_t{k}") for k in range(3)],
        F.sum(F.when(w > 0, 1).otherwise(0)).alias("_nw"))
    s = [F.col(f"_s{k}") for k in range(5)]
    t = [F.col(f"_t{k}") for k in range(3)]
    det = (s[0] * (s[2] * s[4] - s[3] * s[3]) - s[1] * (s[1] * s[4] - s[3] * s[2])
           + s[2] * (s[1] * s[3] - s[2] * s[2]))
    det0 = (t[0] * (s[2] * s[4] - s[3] * s[3]) - s[1] * (t[1] * s[4] - s[3] * t[2])
            + s[2] * (t[1] * s[3] - s[2] * t[2]))
    fit = F.when((F.col("_nw") >= 3) & (det != 0), det0 / det)
    return sums.select(*keys, F.col("x0").alias("x"), fit.alias("fit"))
