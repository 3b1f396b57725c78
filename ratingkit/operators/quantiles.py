"""Exact quantiles of columns with any number of distinct values.

Spark's ``percentile`` keeps a counter per distinct value in one task.  Here the
distinct values are sorted across tasks; the sizes of the sorted ranges tell
which range holds a wanted position, and only those ranges are counted through.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.session import materialize


def values_at(values: DataFrame, column: str, places: Sequence[float]) -> list[float]:
    """Quantiles at the ``places`` (0 to 1), interpolated linearly between neighbouring values.

    NULL and NaN are left out; without other values the result is empty.
    """
    x = F.col(column).cast("double")
    counted = values.filter(x.isNotNull() & ~F.isnan(x)).groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("n"))
    ordered = materialize(counted.orderBy("x").withColumn("range", F.spark_partition_id()), "ordered-values")
    ranges = ordered.groupBy("range").agg(F.sum("n").alias("n"), F.min("x").alias("first")).orderBy("first").collect()
    total = sum(row["n"] for row in ranges)
    if not total:
        return []
    wanted = {min(total - 1, math.floor(place * (total - 1)) + step) for place in places for step in (0, 1)}
    located, before = [], 0
    for row in ranges:  # one per task of the sort
        located += [(row["range"], position - before, position) for position in wanted
                    if before <= position < before + row["n"]]
        before += row["n"]
    targets = values.sparkSession.createDataFrame(located, "range int, offset long, position long")
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("x"))
    running = ordered.join(F.broadcast(targets.select("range").distinct()), "range").withColumn("upto", upto)
    found = running.join(F.broadcast(targets), "range").filter("offset < upto AND offset >= upto - n")
    at = {row["position"]: row["x"] for row in found.select("position", "x").collect()}

    def interpolated(place: float) -> float:
        exact = place * (total - 1)
        low = math.floor(exact)
        return at[low] + (exact - low) * (at[min(total - 1, low + 1)] - at[low])

    return [interpolated(place) for place in places]
