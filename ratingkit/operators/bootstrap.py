"""Bootstrap intervals from one pass over the rows.

Redrawing the rows themselves thousands of times would cost as many passes.
Instead the rows are dealt at random to a fixed number of bags, each bag is
summed once, and the bags are redrawn.  The sums of random bags vary as the rows
do, so the intervals agree with those of redrawn rows; with fewer rows than bags
nearly every row has a bag to itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAGS = 20_000
REDRAWS = 2_000


def bag_sums(rows: DataFrame, identity: Sequence[str], values: Sequence[str], seed: int = 1,
             bags: int = BAGS) -> np.ndarray:
    """One line per bag: its number of rows, then the sum of each value; a value with a NULL gives NaN throughout.

    The ``identity`` columns and the seed decide a row's bag, so partitioning
    does not matter.  Copies of a row are spread over different bags.
    """
    copies = rows.groupBy(*identity, *values).agg(F.count(F.lit(1)).alias("_copies"))
    spread = F.least("_copies", F.lit(bags))
    single = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), spread))).withColumn(
        "_weight", F.col("_copies") / spread)
    bag = F.pmod(F.xxhash64(F.lit(seed), *identity, "_copy"), F.lit(bags))
    sums = single.groupBy(bag.alias("bag")).agg(
        F.sum("_weight").alias("n"),
        *[F.when(F.count(v) == F.count(F.lit(1)), F.sum(F.col(v) * F.col("_weight"))).alias(f"sum_{i}")
          for i, v in enumerate(values)])
    table = sums.toPandas().sort_values("bag").drop(columns="bag")  # at most ``bags`` rows
    return table.to_numpy(np.float64)


def redrawn_means(sums: np.ndarray, redraws: int = REDRAWS, seed: int = 1) -> np.ndarray:
    """Mean of every value in each redraw of the bags: ``redraws`` lines."""
    random = np.random.default_rng(seed)
    drawn = np.array([sums[random.integers(0, len(sums), len(sums))].sum(axis=0) for _ in range(redraws)])
    return drawn[:, 1:] / drawn[:, :1]


def interval(redrawn: np.ndarray, share: float = 0.95) -> tuple[float, float]:
    """The central ``share`` of the redrawn numbers."""
    low, high = np.quantile(redrawn, [(1 - share) / 2, (1 + share) / 2])
    return float(low), float(high)
