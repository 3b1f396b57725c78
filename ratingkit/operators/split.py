"""Reproducible stratified hold-outs.

The label is cut at its distinct quartiles (0, 25, 50, 75 and 100 %, linear
interpolation) into at most four right-closed strata, the lowest also closed on
the left.  From each stratum of ``n`` rows exactly ``ceil(p n)`` rows are held
out: those first in the order of a seeded MD5 hash of the row's content, then
of the row itself.  The flags depend only on the seed and the rows, never on
partitioning, file order or the engine.

A global ``row_number`` per stratum would put each stratum in one task.
Instead:

1. count rows per ``(stratum, hash bucket)``, the bucket being the hash's first
   hex digits (they order like the hash itself); the number of digits grows
   with the table, up to five (2^20 buckets), so a bucket holds a few thousand
   rows at most scales (partial aggregation, small result),
2. take running totals over that small table to find, per stratum, the bucket
   where the quota is reached,
3. flag every row below that bucket and none above it, with a plain filter, and
4. rank only the rows of the boundary bucket.  Exact copies of a row are
   collapsed to one row with a count there and expanded again in bounded
   chunks, so a row repeated millions of times is never ranked or emitted by a
   single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.operators.quantiles import values_at
from ratingkit.session import materialize

# Most hash bits used for buckets, and the rows a bucket should hold at most.
HASH_BUCKET_BITS = 20
ROWS_PER_BUCKET = 4096
# Copies of one row expanded per task when a boundary row repeats.
COPY_CHUNK = 100_000


def default_hash_parts(label: str = "rating") -> list[Column]:
    """Row content hashed for the order: integer columns only, as text is engine-neutral."""
    return [F.col("userId"), F.col("movieId"),
            F.round(F.col(label) * 2).cast("bigint"), F.col("timestamp")]


def label_summary(df: DataFrame, label: str,
                  probabilities: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
                  few_values: bool = True) -> tuple[list[float], int]:
    """Distinct quantiles of ``label`` (ascending, linear interpolation) and the row count.

    Spark's ``percentile`` keeps one counter per distinct value, so it is cheap
    for a label such as a star rating.  For a continuous label pass
    ``few_values=False``: the same quantiles are then found in the sorted values
    (:mod:`ratingkit.operators.quantiles`).
    """
    if not few_values:
        return sorted(set(values_at(df, label, probabilities))), df.count()
    probs = ", ".join(repr(float(p)) for p in probabilities)
    quantiles = F.expr(f"percentile({label}, array({probs}))")
    row = df.agg(quantiles.alias("q"), F.count(F.lit(1)).alias("n")).first()
    values = row["q"] or []
    return sorted(set(float(v) for v in values if v is not None)), int(row["n"])


def quantile_cuts(df: DataFrame, label: str,
                  probabilities: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0)) -> list[float]:
    return label_summary(df, label, probabilities)[0]


def bucket_digits(n_rows: int, max_bits: int | None = None) -> int:
    """Hex digits of the hash used as bucket: about ``ROWS_PER_BUCKET`` rows per bucket."""
    cap = max(1, (HASH_BUCKET_BITS if max_bits is None else max_bits) // 4)
    digits = 1
    while digits < cap and n_rows / (16 ** digits) > ROWS_PER_BUCKET:
        digits += 1
    return digits


def stratum_of(label: str, cuts: Sequence[float]) -> Column:
    """Index of the right-closed stratum holding the label (the lowest closed on the left)."""
    idx = F.lit(0)
    for cut in cuts[1:-1]:
        idx = idx + F.when(F.col(label) > F.lit(cut), 1).otherwise(0)
    return idx.cast("int")


def _literal_lookup(key: Column, mapping: dict, default=None) -> Column:
    """Look ``key`` up in a small literal map (one entry per stratum); ``default`` if absent."""
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.create_map(*pairs)[key], F.lit(default))


def stratified_holdout(df: DataFrame, label: str = "rating", fraction: float = 0.1,
                       seed: int = 1, hash_parts: Sequence[Column] | None = None,
                       flag: str = "held_out", materialize_keys: bool = False,
                       few_values: bool = True) -> DataFrame:
    """Add boolean ``flag``: exactly ``ceil(fraction * n)`` rows per stratum are true.

    With ``materialize_keys`` the rows are written once with their stratum and
    hash bucket, so every later use of the result reads that table instead of
    hashing again; only the rows of boundary buckets need their whole hash.
    ``few_values=False`` suits labels with many distinct values; the result is the same.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    columns = df.columns
    parts = list(hash_parts) if hash_parts is not None else default_hash_parts(label)
    cuts, n_rows = label_summary(df, label, few_values=few_values)
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]))
    keyed = df.select("*", stratum_of(label, cuts).alias("_stratum"),
                      F.substring(digest, 1, bucket_digits(n_rows)).alias("_b"))
    if materialize_keys:
        keyed = materialize(keyed, "holdout-keys")
    counts = keyed.groupBy("_stratum", "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("_stratum").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("_stratum")
    cum = counts.select(
        "_stratum", "_b", "_c",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"))
    # Exact decimals: in floating point 0.07 of 100 rows would round up to 8.
    quota = F.ceil(F.lit(Decimal(str(fraction))) * F.col("_n")).cast("bigint")
    edges = (cum.withColumn("_quota", quota)
             .filter((F.col("_cum") - F.col("_c") < F.col("_quota")) & (F.col("_cum") >= F.col("_quota")))
             .select("_stratum", "_b", (F.col("_cum") - F.col("_c")).alias("_before"), "_quota")
             .collect())
    # One boundary bucket per stratum at most: a handful of rows.
    edge_bucket = {r["_stratum"]: r["_b"] for r in edges}
    edge_before = {r["_stratum"]: r["_before"] for r in edges}
    edge_quota = {r["_stratum"]: r["_quota"] for r in edges}
    stratum = F.col("_stratum")
    # Strata whose quota is zero have no boundary: nothing is held there.
    boundary = _literal_lookup(stratum, edge_bucket, "")
    is_edge = F.col("_b") == boundary
    rest = keyed.filter(~is_edge).select(
        *columns, (F.col("_b") < boundary).alias(flag))
    edge_rows = keyed.filter(is_edge).withColumn("_h", digest)
    copies = edge_rows.groupBy("_stratum", "_h", *columns).agg(F.count(F.lit(1)).alias("_copies"))
    order = Window.partitionBy("_stratum").orderBy("_h", *columns).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    copies = copies.withColumn("_upto", F.sum("_copies").over(order))
    room = (_literal_lookup(stratum, edge_quota, 0) - _literal_lookup(stratum, edge_before, 0)).cast("bigint")
    # Copies of this row held: those whose position among the boundary rows is within the quota.
    held_n = F.least(F.col("_copies"),
                     F.greatest(F.lit(0), room - (F.col("_upto") - F.col("_copies"))))
    copies = copies.withColumn("_held", held_n)
    chunks = copies.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                         F.floor((F.col("_copies") - 1) / COPY_CHUNK).cast("bigint"))))
    chunks = chunks.repartition("_h", "_chunk")
    first = (F.col("_chunk") * COPY_CHUNK + 1).cast("bigint")
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * COPY_CHUNK).cast("bigint")
    expanded = chunks.withColumn("_i", F.explode(F.sequence(first, last)))
    edge = expanded.select(*columns, (F.col("_i") <= F.col("_held")).alias(flag))
    return rest.unionByName(edge)
