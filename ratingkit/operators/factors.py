"""Matrix factorization of users and movies on top of the additive effects.

Alternating least squares explains what the mean, movie and user effects leave
over.  Spark's ALS wants 32-bit ids, so each side gets dense numbers first,
counted per partition and offset by the partitions before it.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.session import materialize


def dense_numbers(rows: DataFrame, column: str, output: str) -> DataFrame:
    """``(column, output int)``: the distinct values, NULL included, numbered from 0 without gaps."""
    marked = materialize(rows.select(column).distinct().withColumn("_mark", F.monotonically_increasing_id()),
                         f"numbers-{column}")
    # The mark holds the partition in its upper bits and the place within it in the lower 33.
    part = F.shiftright("_mark", 33)
    sizes = marked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_mark").bitwiseAND(F.lit((1 << 33) - 1))
    return marked.withColumn("_part", part).join(offsets, "_part").select(
        column, (F.col("_offset") + place).cast("int").alias(output))


def fit_factors(rows: DataFrame, value: str, rank: int = 10, penalty: float = 0.1, rounds: int = 10,
                seed: int = 1, user: str = "userId", item: str = "movieId") -> tuple[DataFrame, DataFrame]:
    """Vectors per user and per item whose inner product approximates ``value``.

    Returns two written tables ``(user, vector)`` and ``(item, vector)``, keyed
    by the original ids.
    """
    users = materialize(dense_numbers(rows, user, "_user"), "user-numbers")
    items = materialize(dense_numbers(rows, item, "_item"), "item-numbers")
    keyed = rows.select(user, item, value)
    for table, key in ((users, user), (items, item)):
        right = table.withColumnRenamed(key, "_k")
        keyed = keyed.join(right, keyed[key].eqNullSafe(right["_k"])).drop("_k")
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    als = ALS(rank=rank, maxIter=rounds, regParam=penalty, seed=seed, userCol="_user", itemCol="_item",
              ratingCol=value, numUserBlocks=blocks, numItemBlocks=blocks)
    model = als.fit(materialize(keyed.select("_user", "_item", value), "factor-input"))
    return tuple(
        materialize(table.join(found, table[number] == found["id"]).select(key, F.col("features").alias("vector")),
                    f"factors-{key}")
        for table, number, key, found in ((users, "_user", user, model.userFactors),
                                          (items, "_item", item, model.itemFactors)))


def with_inner_product(rows: DataFrame, users: DataFrame, items: DataFrame, output: str,
                       user: str = "userId", item: str = "movieId") -> DataFrame:
    """Add the inner product of each row's user and item vector; 0 where either is unknown."""
    out = rows
    for table, key, name in ((users, user, "_u"), (items, item, "_v")):
        right = table.select(F.col(key).alias("_k"), F.col("vector").alias(name))
        out = out.join(right, out[key].eqNullSafe(right["_k"]), "left").drop("_k")
    products = F.zip_with("_u", "_v", lambda a, b: a.cast("double") * b)
    total = F.aggregate(products, F.lit(0.0), lambda sum_, x: sum_ + x)
    return out.withColumn(output, F.coalesce(total, F.lit(0.0))).drop("_u", "_v")
