"""Joins of the analysis: catalogue enrichment, warm hold-outs and row appends.

All are equi-joins.  Key sets are reduced with ``distinct`` before they are
joined, so partial aggregation absorbs hot keys, and no join hint is forced:
adaptive execution broadcasts a side only after measuring it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.columns import strip_outer_whitespace


def enrich_ratings(ratings: DataFrame, movies: DataFrame, key: str = "movieId",
                   attributes: Sequence[str] = ("title", "genres")) -> DataFrame:
    """Attach catalogue attributes to every rating; unmatched ratings keep NULLs.

    A NULL ``movieId`` matches nothing.  The catalogue must hold one row per key
    (as a catalogue does), so no rating is repeated.
    """
    right = movies.select(F.col(key).alias("_k"), *attributes)
    return (ratings.join(right, ratings[key] == right["_k"], "left")
            .select(*ratings.columns, *attributes))


def _key_flag(rows: DataFrame, reference: DataFrame, key: str, flag: str) -> DataFrame:
    keys = reference.select(F.col(key).alias("_k")).distinct().withColumn(flag, F.lit(True))
    joined = rows.join(keys, rows[key].eqNullSafe(keys["_k"]), "left").drop("_k")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_known_keys(rows: DataFrame, reference: DataFrame,
                    keys: Sequence[str] = ("movieId", "userId"), flag: str = "warm") -> DataFrame:
    """Add ``flag``: true when every key value of the row occurs in ``reference``.

    Each key is tested on its own (not as a combination) against the reference
    as given; NULL counts as a value.  One pass over ``rows``.
    """
    out = rows
    parts = []
    for i, key in enumerate(keys):
        out = _key_flag(out, reference, key, f"_known{i}")
        parts.append(F.col(f"_known{i}"))
    cond = reduce(lambda a, b: a & b, parts)
    return out.withColumn(flag, cond).drop(*[f"_known{i}" for i in range(len(keys))])


def semi_join_known(rows: DataFrame, reference: DataFrame,
                    keys: Sequence[str] = ("movieId", "userId")) -> DataFrame:
    """Rows whose every key value occurs somewhere in ``reference`` (one semi join per key)."""
    out = rows
    for key in keys:
        ref = reference.select(F.col(key).alias("_k")).distinct()
        out = out.join(ref, out[key].eqNullSafe(ref["_k"]), "left_semi")
    return out


def anti_join_all_columns(rows: DataFrame, other: DataFrame,
                          columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``rows`` with no row of ``other`` equal on every shared column.

    NULL equals NULL and repeats in ``rows`` are kept.  ``other`` is reduced to
    its distinct key combinations first.
    """
    shared = list(columns) if columns else [c for c in rows.columns if c in other.columns]
    right = other.select(*shared).distinct()
    right = right.select(*[F.col(c).alias(f"_r_{c}") for c in shared])
    cond = reduce(lambda a, b: a & b,
                  [rows[c].eqNullSafe(right[f"_r_{c}"]) for c in shared])
    return rows.join(right, cond, "left_anti")


def append_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of both tables, columns matched by name, duplicates kept."""
    return first.unionByName(second)


def warm_split(train: DataFrame, held_out: DataFrame,
               keys: Sequence[str] = ("movieId", "userId"),
               split_col: str = "split") -> DataFrame:
    """Label every row ``train`` or ``validation`` so validation has no cold-start keys.

    A held-out row goes to validation when each of its key values occurs in
    ``train`` as given (tested once, before anything moves); every other
    held-out row and every train row goes to train.  Nothing is lost.
    """
    flagged = flag_known_keys(held_out, train, keys, "_warm")
    held = flagged.withColumn(
        split_col, F.when(F.col("_warm"), F.lit("validation")).otherwise(F.lit("train"))
    ).drop("_warm")
    return train.withColumn(split_col, F.lit("train")).unionByName(held)


def film_ids(movies: DataFrame) -> DataFrame:
    """``(movieId, film)``: the smallest id that lists the same title, for every catalogue row.

    Titles are compared without outer white space and otherwise exactly; an
    empty or missing title is a film of its own.
    """
    title = F.nullif(strip_outer_whitespace("title"), F.lit(""))
    firsts = movies.groupBy(title.alias("_title")).agg(F.min("movieId").alias("_first"))
    return movies.select("movieId", title.alias("_of")).join(
        firsts, F.col("_of") == F.col("_title"), "left").select(
        "movieId", F.coalesce("_first", "movieId").alias("film"))
