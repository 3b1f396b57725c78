"""Zip member lines come back exactly, line endings aside."""

from __future__ import annotations

import io
import os
import zipfile

from ratingkit.sources.archives import text_lines, zip_member_lines


def test_line_endings():
    def lines(text):
        return list(text_lines(io.BytesIO(text.encode())))

    assert lines("a\nb\r\nc\rd\n") == ["a", "b", "c", "d"]
    assert lines("a\n\n") == ["a", ""]
    assert lines("") == []
    assert lines("x") == ["x"]
    assert lines("a\u2028b\x0cc\x85d") == ["a\u2028b\x0cc\x85d"]


def test_reads_members_of_many_archives(spark, scratch_dir):
    contents = {
        "ratings-000.dat": "1::2::3::4\n\ufeffheader\n\n5::6::7::8\r\n",
        "movies-000.dat": "1::Café (1990)::Drama\n2::東京 (1953)::Drama\n",
    }
    for name, text in contents.items():
        with zipfile.ZipFile(os.path.join(scratch_dir, name + ".zip"), "w") as archive:
            archive.writestr(name, text.encode("utf-8"))
    rows = zip_member_lines(spark, scratch_dir).collect()
    got = sorted((r["source"], r["line_no"], r["line"]) for r in rows)
    assert got == sorted([
        ("ratings-000.dat", 1, "1::2::3::4"), ("ratings-000.dat", 2, "\ufeffheader"),
        ("ratings-000.dat", 3, ""), ("ratings-000.dat", 4, "5::6::7::8"),
        ("movies-000.dat", 1, "1::Café (1990)::Drama"), ("movies-000.dat", 2, "2::東京 (1953)::Drama"),
    ])


def test_named_member(spark, scratch_dir):
    with zipfile.ZipFile(os.path.join(scratch_dir, "bundle.zip"), "w") as archive:
        archive.writestr("inner/ratings.dat", "1::2::3::4\n")
        archive.writestr("inner/movies.dat", "1::A::B\n")
    rows = zip_member_lines(spark, os.path.join(scratch_dir, "bundle.zip"), member="inner/movies.dat").collect()
    assert [(r["source"], r["line"]) for r in rows] == [("inner/movies.dat", "1::A::B")]
