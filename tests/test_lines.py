"""Delivery line parsing: lenient readers, strict validation, catalogue merges."""

from __future__ import annotations

from ratingkit.functions.columns import release_year
from ratingkit.sources.ingest import latest_catalogue_lines, merge_catalogue

LINES = "source string, line_no long, line string"


def _lines(spark, texts):
    return spark.createDataFrame([("f.dat", i + 1, t) for i, t in enumerate(texts)], LINES)


def test_latest_line_wins_and_merge_is_idempotent(spark):
    lines = spark.createDataFrame([
        ("m-000.dat", 1, "1::Old::Drama"), ("m-001.dat", 5, "1::New::Comedy"),
        ("m-001.dat", 2, "1::Mid::Drama"), ("m-001.dat", 3, "9::Fresh::"),
        ("m-001.dat", 4, "bad line")], LINES)
    latest = {r["movieId"]: r["title"] for r in latest_catalogue_lines(lines).collect()}
    assert latest == {1: "New", 9: "Fresh"}
    catalogue = spark.createDataFrame([(1, "Start", "X"), (2, "Keep", None)],
                                      "movieId long, title string, genres string")
    once = merge_catalogue(catalogue, lines)
    twice = merge_catalogue(once, lines)
    expected = {(1, "New", "Comedy"), (2, "Keep", None), (9, "Fresh", "")}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def test_release_year_rule(spark):
    df = spark.createDataFrame([("A (1995)",), ("A (1995) ",), ("Up",), ("1995",), ("X",), (None,),
                                ("東京物語 (1953)",)], "title string")
    assert [r[0] for r in df.select(release_year("title")).collect()] == [
        1995, None, None, 199, None, None, 1953]


def test_cast_columns_by_position(spark):
    from ratingkit.operators.shape import name_and_cast

    raw = spark.createDataFrame([("f", 1, "12", "A", "B"), ("f", 2, "x1", "C", ""),
                                 ("f", 3, "1.5", "D", "E"), ("f", 4, " 7 ", "F", "G")],
                                "source string, line_no long, V1 string, V2 string, V3 string")
    out = name_and_cast(raw, ["movieId", "title", "genres"], ["bigint", "string", "string"],
                        keep=("source", "line_no"))
    assert out.columns == ["source", "line_no", "movieId", "title", "genres"]
    assert [r["movieId"] for r in out.orderBy("line_no").collect()] == [12, None, None, 7]


def test_stepped_range_matches_the_grids(spark):
    from ratingkit.functions.columns import stepped_range
    from ratingkit.operators.effects import FINE_GRID, MAIN_GRID

    row = spark.range(1).select(stepped_range(0, 10, 1).alias("a"),
                                stepped_range(0, 10, 0.25).alias("b")).first()
    assert tuple(row["a"]) == MAIN_GRID
    assert tuple(row["b"]) == FINE_GRID


def test_rmse_aggregate_is_null_with_a_missing_prediction(spark):
    from ratingkit.functions.columns import rmse_agg

    df = spark.createDataFrame([(3.0, 2.0), (4.0, 4.0)], "y double, p double")
    assert abs(df.agg(rmse_agg("y", "p")).first()[0] - (0.5 ** 0.5)) < 1e-12
    missing = spark.createDataFrame([(3.0, 2.0), (4.0, None)], "y double, p double")
    assert missing.agg(rmse_agg("y", "p")).first()[0] is None
