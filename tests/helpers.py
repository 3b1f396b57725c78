"""Test helpers: DuckDB over a data folder, and row multisets compared with a float tolerance."""

from __future__ import annotations

import math

import duckdb

TABLES = ("ratings", "movies", "rating_lines", "movie_lines", "train_snapshot", "holdout_snapshot")


def duckdb_over(folder: str):
    """A DuckDB connection with every table of the folder as a view under its name."""
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), "" if v is None else v) for v in row)


def same_rows(expected, actual, tol: float = 2e-6) -> tuple[bool, str]:
    """Compare two collections of row tuples as multisets, floats within ``tol``."""
    exp = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    got = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    if len(exp) != len(got):
        return False, f"{len(exp)} expected rows, {len(got)} returned"
    for a, b in zip(exp, got):
        if len(a) != len(b):
            return False, f"width differs: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if abs(float(x) - float(y)) > tol * max(1.0, abs(float(x))):
                    return False, f"{a} vs {b}"
            elif x != y:
                return False, f"{a} vs {b}"
    return True, ""


def rows_of(df):
    return [tuple(r) for r in df.collect()]
