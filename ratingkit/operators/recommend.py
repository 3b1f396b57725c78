"""Top-k lists from a fitted bias model.

With an additive model the user's own effect shifts every candidate equally,
so all users share one ranking of candidates by ``item effects``.  A user's
top ``k`` are the first ``k`` ranks that the user has not rated.  With the
user's rated ranks ``r_1 < r_2 < ...`` and ``g_j = r_j - j`` (unrated ranks
before ``r_j``), the ``p``-th unrated rank is ``p + #{j : g_j < p}``.  So the
job never pairs users with candidates: it joins each user's distinct rated
movies (at most the catalogue size per user) to the shared ranking, counts,
and looks the answer ranks up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.session import materialize


def rank_candidates(candidates: DataFrame, score: str = "score", key: str = "movieId",
                    buckets: int = 64) -> DataFrame:
    """Add ``cand_rank`` (1 = best): higher score first, the smaller key on a tie.

    The candidates are cut into score ranges at approximate quantiles (equal
    scores always share a range), the ranges are counted, and each range is
    ranked on its own and offset by the counts of the better ranges.  So the
    ranking runs in up to ``buckets`` tasks instead of one.
    """
    probs = [i / buckets for i in range(1, buckets)]
    row = candidates.agg(F.percentile_approx(score, probs, 10_000).alias("q")).first()
    cuts = sorted(set(v for v in (row["q"] or []) if v is not None))
    above = F.lit(0)
    for cut in cuts:
        above = above + F.when(F.col(score) > F.lit(cut), 1).otherwise(0)
    # Range 0 holds the highest scores.
    keyed = candidates.withColumn("_range", (F.lit(len(cuts)) - above).cast("int"))
    sizes = {r["_range"]: r["n"] for r in keyed.groupBy("_range").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = {}, 0
    for rng in sorted(sizes):
        offsets[rng] = total
        total += sizes[rng]
    pairs = []
    for rng, off in offsets.items():
        pairs += [F.lit(rng), F.lit(off).cast("long")]
    offset = F.create_map(*pairs)[F.col("_range")] if pairs else F.lit(0).cast("long")
    order = Window.partitionBy("_range").orderBy(F.col(score).desc(), F.col(key).asc())
    return keyed.withColumn("cand_rank", (offset + F.row_number().over(order)).cast("long")) \
        .drop("_range")


def top_unrated(users: DataFrame, rated: DataFrame, ranked: DataFrame, k: int = 10,
                user: str = "userId", key: str = "movieId") -> DataFrame:
    """For each user of ``users``, the ``k`` best-ranked candidates it has not rated.

    ``users`` has one row per user; ``rated`` holds ``(user, key)`` pairs (repeats
    allowed); ``ranked`` holds ``(key, cand_rank, ...)`` with ranks ``1..M``.
    Returns ``users`` columns plus ``rank`` (1..k) and the candidate columns;
    fewer than ``k`` rows when fewer candidates remain.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    pairs = rated.select(user, key).distinct()
    rated_ranks = pairs.join(ranked.select(key, "cand_rank"), key)
    per_user = Window.partitionBy(user).orderBy("cand_rank")
    gaps = (rated_ranks.withColumn("_gap", F.col("cand_rank") - F.row_number().over(per_user))
            .filter(F.col("_gap") < k))
    counts = materialize(gaps.groupBy(user).agg(*[
        F.sum(F.when(F.col("_gap") < p, 1).otherwise(0)).alias(f"_c{p}") for p in range(1, k + 1)
    ]), "rated-ranks")
    # All lists end within the first ranks; only these are looked up, few enough to be broadcast.
    last = k + (counts.agg(F.max(f"_c{k}")).first()[0] or 0)
    slots = users.join(counts, user, "left").select(
        *users.columns,
        F.inline(F.array(*[
            F.struct(F.lit(p).cast("int").alias("rank"),
                     (F.lit(p) + F.coalesce(F.col(f"_c{p}"), F.lit(0))).cast("long").alias("cand_rank"))
            for p in range(1, k + 1)
        ])))
    # Slots past the last candidate find no rank and drop out of the inner join.
    return slots.join(ranked.filter(F.col("cand_rank") <= last), "cand_rank").drop("cand_rank")
