"""Stratified hold-out and warm split: exact counts, seeds, partitioning, lost rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratingkit.operators import split as split_mod
from ratingkit.operators.joins import warm_split
from ratingkit.operators.split import stratified_holdout

SCHEMA = "userId long, movieId long, rating double, timestamp long, title string, genres string"


def _ratings(n: int, copies_of_first: int = 0):
    # Made-up ratings for the test; the first row is repeated to form a hot group of copies.
    rows = [(i % 37, i % 11, (i % 10 + 1) / 2, 1_000_000 + i, f"T{i % 11} (1999)", "Drama")
            for i in range(n)]
    rows += [rows[0]] * copies_of_first
    rows.append((99, 5, 3.0, 7, None, None))
    return rows


def _brute_force(rows, fraction=0.1, seed=1):
    frame = pd.DataFrame(rows, columns=["userId", "movieId", "rating", "timestamp", "title", "genres"])
    cuts = sorted(set(frame["rating"].quantile([0, 0.25, 0.5, 0.75, 1.0], interpolation="linear")))
    frame["stratum"] = sum((frame["rating"] > c).astype(int) for c in cuts[1:-1])
    frame["h"] = [hashlib.md5(f"{seed}:{u}:{m}:{round(r * 2)}:{t}".encode()).hexdigest()
                  for u, m, r, t in zip(frame.userId, frame.movieId, frame.rating, frame.timestamp)]
    held = []
    for _, part in frame.groupby("stratum"):
        part = part.sort_values(["h", "userId", "movieId", "rating", "timestamp"])
        quota = math.ceil(fraction * len(part))
        held += [tuple(x) for x in part.head(quota)[["userId", "movieId", "rating", "timestamp"]].values]
    return Counter(held)


def _held(df):
    return Counter(tuple(r) for r in df.filter("held_out").select(
        "userId", "movieId", "rating", "timestamp").collect())


@pytest.mark.parametrize("rows_per_bucket", [4096, 8])
def test_holdout_matches_brute_force(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(split_mod, "ROWS_PER_BUCKET", rows_per_bucket)
    rows = _ratings(3000)
    df = spark.createDataFrame(rows, SCHEMA)
    assert _held(stratified_holdout(df)) == _brute_force(rows)


def test_holdout_is_independent_of_partitioning(spark):
    rows = _ratings(2000)
    one = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    many = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert _held(stratified_holdout(one)) == _held(stratified_holdout(many))
    assert _held(stratified_holdout(one, seed=2)) != _held(stratified_holdout(one, seed=1))


def test_holdout_keeps_every_row_and_exact_quota(spark):
    rows = _ratings(1500, copies_of_first=400)
    df = spark.createDataFrame(rows, SCHEMA)
    flagged = stratified_holdout(df)
    assert flagged.count() == len(rows)
    back = Counter(tuple(r) for r in flagged.drop("held_out").collect())
    assert back == Counter(rows)
    assert _held(flagged) == _brute_force(rows)


def test_hot_copies_at_the_boundary_expand_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(split_mod, "COPY_CHUNK", 7)
    monkeypatch.setattr(split_mod, "HASH_BUCKET_BITS", 4)
    monkeypatch.setattr(split_mod, "ROWS_PER_BUCKET", 1)
    rows = _ratings(300, copies_of_first=250)
    df = spark.createDataFrame(rows, SCHEMA)
    flagged = split_mod.stratified_holdout(df)
    assert flagged.count() == len(rows)
    assert _held(flagged) == _brute_force(rows)


def test_warm_split_moves_cold_rows_back(spark):
    train = spark.createDataFrame(
        [(1, 1, 5.0, 1, "A (1990)", "Drama"), (1, 2, 3.0, 2, "B (1990)", "Drama"),
         (2, 1, 4.0, 3, "A (1990)", "Drama"), (2, 3, 2.0, 4, "C (2000)", "Drama"),
         (3, 2, 3.0, 5, "B (1990)", "Drama"), (3, 3, 1.0, 6, "C (2000)", "Drama")], SCHEMA)
    held = spark.createDataFrame(
        [(1, 3, 2.0, 7, "C (2000)", "Drama"), (9, 1, 4.0, 8, "A (1990)", "Drama"),
         (9, 2, 3.0, 9, "B (1990)", "Drama"), (1, 7, 3.0, 10, None, None)], SCHEMA)
    out = warm_split(train, held)
    assert out.count() == 10
    validation = [tuple(r)[:3] for r in out.filter(F.col("split") == "validation").collect()]
    assert validation == [(1, 3, 2.0)]


def test_fraction_is_checked(spark):
    df = spark.createDataFrame(_ratings(10), SCHEMA)
    with pytest.raises(ValueError):
        stratified_holdout(df, fraction=1.5)


def test_snapshot_rewrite_replaces(spark, scratch_dir):
    from ratingkit.sources.snapshot import read_snapshot, write_snapshot

    train = spark.createDataFrame(_ratings(20), SCHEMA)
    held = spark.createDataFrame(_ratings(5), SCHEMA)
    write_snapshot({"train": train, "holdout": held}, scratch_dir)
    write_snapshot({"train": train, "holdout": held}, scratch_dir)
    back = read_snapshot(spark, scratch_dir, ("train", "holdout"))
    assert back.filter("split = 'train'").count() == 21
    assert back.filter("split = 'holdout'").count() == 6
    assert Counter(tuple(r) for r in back.filter("split = 'train'").drop("split").collect()) == \
        Counter(_ratings(20))
    assert back.drop("split").schema == train.schema


def test_strata_of_a_continuous_label(spark):
    import random

    rng = random.Random(5)
    # Made-up continuous scores for the test.
    rows = [(i, i % 17, rng.random() * 100, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "userId long, movieId long, score double, timestamp long")
    parts = [F.col("userId"), F.col("movieId"), F.col("timestamp")]
    flagged = stratified_holdout(df, "score", 0.1, 1, hash_parts=parts, few_values=False)
    assert flagged.count() == 4000
    cuts, _ = split_mod.label_summary(df, "score", few_values=False)
    assert cuts == pytest.approx(split_mod.label_summary(df, "score")[0], rel=1e-12) and len(cuts) == 5
    per = (flagged.withColumn("s", split_mod.stratum_of("score", cuts)).groupBy("s")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("held_out").cast("int")).alias("h"))
           .collect())
    assert len(per) == len(cuts) - 1
    assert all(r["h"] == math.ceil(0.1 * r["n"]) for r in per)


def test_written_keys_hold_a_short_bucket_instead_of_the_hash(spark, monkeypatch):
    written = []
    monkeypatch.setattr(split_mod, "materialize", lambda df, name: written.append(df) or df)
    rows = spark.createDataFrame([(i, i % 7, 1.0 + i % 5, i) for i in range(200)],
                                 "userId long, movieId long, rating double, timestamp long")
    flagged = stratified_holdout(rows, materialize_keys=True)
    assert flagged.count() == 200
    assert written[0].columns == [*rows.columns, "_stratum", "_b"]
    assert {len(r["_b"]) for r in written[0].collect()} == {1}
