"""Small document tables for the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, score string, row string, token string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with extra columns whose names the operators use themselves."""
    def make(texts, first_id=1):
        rows = [(i, text, "own score", "own row", "own token") for i, text in enumerate(texts, first_id)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def prose():
    """A function that makes up sentences of random words."""
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "ta") for c in ("", "s", "ing")]

    def write(seed, n_words):
        picker = random.Random(seed)
        return " ".join(picker.choice(words) for _ in range(n_words))
    return write
