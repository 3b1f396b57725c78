"""Top-k unrated recommendations against a brute-force ranking."""

from __future__ import annotations

import random

from ratingkit.operators.recommend import rank_candidates, top_unrated


def test_top_unrated_matches_brute_force(spark):
    rng = random.Random(7)
    movies = list(range(1, 41))
    scores = {m: round(rng.uniform(-1, 1), 1) for m in movies}  # rounded to create ties
    users = list(range(1, 30))
    rated = [(u, m) for u in users for m in movies if rng.random() < (0.9 if u == 1 else 0.3)]
    rated += rated[:20]  # repeated ratings of the same pair
    cand = spark.createDataFrame([(m, s) for m, s in scores.items()], "movieId long, score double")
    ranked = rank_candidates(cand)
    picks = top_unrated(spark.createDataFrame([(u,) for u in users], "userId long"),
                        spark.createDataFrame(rated, "userId long, movieId long"), ranked, k=10)
    got = {}
    for r in picks.collect():
        got.setdefault(r["userId"], []).append((r["rank"], r["movieId"]))
    order = sorted(movies, key=lambda m: (-scores[m], m))
    seen = {}
    for u, m in rated:
        seen.setdefault(u, set()).add(m)
    for u in users:
        expected = [m for m in order if m not in seen.get(u, set())][:10]
        assert [m for _, m in sorted(got.get(u, []))] == expected
        assert [p for p, _ in sorted(got.get(u, []))] == list(range(1, len(expected) + 1))


def test_user_who_rated_almost_everything_gets_fewer(spark):
    cand = rank_candidates(spark.createDataFrame([(m, float(m)) for m in range(1, 6)],
                                                 "movieId long, score double"))
    rated = spark.createDataFrame([(1, m) for m in range(1, 5)], "userId long, movieId long")
    users = spark.createDataFrame([(1,), (2,)], "userId long")
    rows = top_unrated(users, rated, cand, k=3).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["userId"], []).append(r["movieId"])
    assert by_user[1] == [5]
    assert sorted(by_user[2], reverse=True) == [5, 4, 3]


def test_rank_candidates_across_score_ranges(spark):
    rng = random.Random(3)
    scores = [(m, float(rng.randint(-30, 30)) / 10) for m in range(1, 501)]
    ranked = rank_candidates(spark.createDataFrame(scores, "movieId long, score double"), buckets=8)
    got = sorted((r["cand_rank"], r["movieId"]) for r in ranked.collect())
    expected = sorted(scores, key=lambda t: (-t[1], t[0]))
    assert [m for _, m in got] == [m for m, _ in expected]
    assert [p for p, _ in got] == list(range(1, 501))
