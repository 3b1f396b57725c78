"""Property checks of line validation against a plain-Python statement of the rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ratingkit.sources.ingest import rejected_rating_lines, valid_rating_lines

HALF_STARS = {i / 2 for i in range(1, 11)}
INT64_MAX = 2 ** 63 - 1


def expected_rating(line: str):
    """The validation rule, written directly: the typed row or None for a reject."""
    text = re.sub(r"^[ \t\r\n]+|[ \t\r\n]+$", "", line)
    fields = text.split("::")
    if len(fields) != 4:
        return None
    user, movie, rating, stamp = fields
    ints = []
    for field in (user, movie, stamp):
        if not re.fullmatch(r"[0-9]+", field) or int(field) > INT64_MAX:
            return None
        ints.append(int(field))
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", rating) or float(rating) not in HALF_STARS:
        return None
    return ints[0], ints[1], float(rating), ints[2]


# Made-up delivery lines: well-formed ones mixed with damaged variants.
field = st.one_of(st.integers(0, 10 ** 6).map(str), st.sampled_from(["", "x1", "-3", " 7", "9" * 20]))
star = st.one_of(st.sampled_from(["4", "4.0", "4.5", "0.5", "5", "0", "5.5", "2.25", "4,5", "3.50"]),
                 st.floats(-1, 11, allow_nan=False).map(lambda v: f"{v:.2f}"))
well_formed = st.tuples(field, field, star, field).map(lambda t: "::".join(t))
damage = st.sampled_from(["", " ", "\r", "\t", "::", ":", "::9"])
line = st.one_of(well_formed, st.tuples(damage, well_formed, damage).map("".join),
                 st.text(alphabet="0123456789:. \t\r", max_size=30))


@settings(max_examples=3, deadline=None)
@given(st.lists(line, min_size=50, max_size=200))
def test_rating_validation_matches_the_rule(spark, lines):
    rows = [("f.dat", i + 1, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "source string, line_no long, line string")
    valid = {(r["line_no"]): (r["userId"], r["movieId"], r["rating"], r["timestamp"])
             for r in valid_rating_lines(df).collect()}
    rejected = {r["line_no"] for r in rejected_rating_lines(df).collect()}
    for _, number, text in rows:
        want = expected_rating(text)
        if want is None:
            assert number in rejected and number not in valid, repr(text)
        else:
            assert valid.get(number) == want, repr(text)
    assert len(valid) + len(rejected) == len(rows)


def expected_movie(line: str):
    """The catalogue rule, written directly: ``(movieId, title, genres)`` or None."""
    text = line[1:] if line.startswith("\ufeff") else line
    text = re.sub(r"^[ \t\r\n]+|[ \t\r\n]+$", "", text)
    fields = text.split("::")
    if len(fields) != 3 or not re.fullmatch(r"[0-9]+", fields[0]) or int(fields[0]) > INT64_MAX:
        return None
    if fields[1] == "":
        return None
    return int(fields[0]), fields[1], fields[2]


# Made-up catalogue lines, including byte-order marks, quotes and extra fields.
title = st.one_of(st.sampled_from(["", "A (1990)", '"Q" (2001)', "Café, The (1975)", " x "]),
                  st.text(alphabet="ab :()|", max_size=12))
movie_line = st.tuples(st.sampled_from(["", "\ufeff", " ", "\t"]), field, title,
                       st.sampled_from(["Drama", "", "Comedy|Drama", "a::b"]),
                       st.sampled_from(["", "\r", " ", "::"])).map(
    lambda t: f"{t[0]}{t[1]}::{t[2]}::{t[3]}{t[4]}")
