"""Byte-pair encoding and token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from ratingkit.llm import bpe_codec, token_counts
from ratingkit.llm.byte_pairs import BytePairs, TextFold, split_words


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


ODD_TEXTS = [None, "", " ", "\n\n  x", "it's  2½ kg\t of <|endoftext|> é́ 😀\x1c\x1f", "a" * 5000, "don't" * 400,
             "word " * 3000, "word " * 3000, "՘࢏ <|endof"]


def test_ids_and_text_equal_the_library(make_docs, tokenizer_file, library):
    rows = bpe_codec.encode_and_decode(make_docs(ODD_TEXTS), tokenizer_file).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id - 1] or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.text == text


def test_counts_equal_the_library(make_docs, tokenizer_file, library):
    for row in token_counts.count_tokens(make_docs(ODD_TEXTS), tokenizer_file).collect():
        text = ODD_TEXTS[row.doc_id - 1] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())


def test_decoding_replaces_invalid_bytes_and_accepts_null(spark, tokenizer_file, library):
    half = library.encode("é", add_special_tokens=False).ids + library.encode("😀", add_special_tokens=False).ids[:1]
    rows = spark.createDataFrame([(1, half), (2, None), (3, [])], "doc_id long, ids array<int>")
    texts = {r.doc_id: r.text for r in bpe_codec.decode_ids(rows, tokenizer_file).collect()}
    assert texts == {1: library.decode(half, skip_special_tokens=False), 2: "", 3: ""}


def test_empty_table(make_docs, tokenizer_file):
    assert bpe_codec.encode_texts(make_docs([]), tokenizer_file).count() == 0
    assert token_counts.count_tokens(make_docs([]), tokenizer_file).count() == 0


def test_random_white_space_and_symbols_split_like_the_library(library):
    picker = random.Random(4)
    fold = TextFold(lambda word: [word], lambda parts: [w for part in parts for w in part], limit=50)
    for _ in range(3000):
        text = "".join(picker.choice("ab  \n\t's1_-.é²½Ⅷ一  ") for _ in range(picker.randint(0, 14)))
        expected = [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]
        assert split_words(text) == expected
        assert fold(text) == expected


def test_long_and_short_words_merge_alike(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        pairs = BytePairs(file.read())
    picker = random.Random(6)
    for _ in range(200):
        word = "".join(picker.choice("abcdeingth") for _ in range(picker.randint(1, 90))).encode()
        assert pairs.merge(word) == pairs._merge_long(word)


def test_remembered_pieces_stay_below_their_limit():
    import sys

    from ratingkit.llm.byte_pairs import ENTRY_BYTES, LONGEST_HELD, Memo

    memo = Memo(len, 50_000)
    for n in range(5_000):
        text = chr(0x4E00 + n) * (1 + n % 400)  # texts without spaces, some too long to keep
        assert memo[text] == memo[text] == len(text)
        held = [*memo, *memo._old]
        assert max(map(len, held), default=0) <= LONGEST_HELD
    assert sum(sys.getsizeof(text) + ENTRY_BYTES for text in held) <= 2 * 50_000
