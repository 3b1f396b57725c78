"""Byte-level byte-pair encoding: split pattern, merge tables and the merge loop.

A text is split at special tokens, then into words by the byte-level split
pattern; each word's UTF-8 bytes are merged pair by pair, lowest merge rank
first and leftmost on a tie.  A short word keeps two contiguous arrays, the
token id at each part boundary and the merge rank of each adjacent pair: the
loop scans for the minimum rank, deletes that boundary and refreshes the two
neighbouring ranks.  The scan is quadratic in the number of parts, so a word
longer than :data:`SHORT_WORD` bytes goes through a heap over a linked list,
which makes the same merges in ``n log n``.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any

import regex

SHORT_WORD = 96  # bytes; longer words merge through a heap
NO_RANK = 1 << 30  # rank of a pair that no merge joins
LONGEST_HELD = 200  # characters; longer texts are not remembered
ENTRY_BYTES = 150  # memory of a remembered text besides its characters

# Two white-space runs meet at a space: cutting the text there would split a run in two.
_RUN_ACROSS_SPACE = re.compile(r"[^\S ] (?:[^\S ]|\Z)|  ")


# Letters and numbers of Unicode 17, which the split pattern's tables (Unicode 16) take for symbols.
_NEWER = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    "\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2"
    "\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)


def _split_pattern(letter: str, number: str, other: str) -> regex.Pattern:
    """The byte-level split: contractions, letters, numbers, other symbols, white space."""
    return regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|\s+(?!\S)|\s+")


_HAS_NEWER = re.compile(f"[{_NEWER}]")
_ASCII_SPLIT = _split_pattern("[A-Za-z]", "[0-9]", r"[^\sA-Za-z0-9]")
_COMMON_SPLIT = _split_pattern(r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
_FULL_SPLIT = _split_pattern(rf"[\p{{L}}--[{_NEWER}]]", rf"[\p{{N}}--[{_NEWER}]]",
                             rf"(?:[^\s\p{{L}}\p{{N}}]|[{_NEWER}])")


def split_words(text: str) -> list[str]:
    """The words of a text, every character in exactly one of them."""
    if text.isascii():
        return _ASCII_SPLIT.findall(text)
    return (_FULL_SPLIT if _HAS_NEWER.search(text) else _COMMON_SPLIT).findall(text)


class Memo(dict):
    """Values of a function by text, computed on first use.

    When the texts held take ``limit`` bytes, the memo starts anew but keeps the
    old values aside until the next time, so texts still in use move over instead
    of being recomputed.  Texts over :data:`LONGEST_HELD` characters, which
    hardly recur, are computed each time.
    """

    def __init__(self, function: Callable[[str], Any], limit: int):
        super().__init__()
        self._function, self._limit, self._old, self._size = function, limit, {}, 0

    def __missing__(self, text: str) -> Any:
        value = self._old.get(text)
        if value is None:
            value = self._function(text)
        if len(text) > LONGEST_HELD:
            return value
        self._size += sys.getsizeof(text) + ENTRY_BYTES
        if self._size > self._limit:
            self._old = dict(self)
            self.clear()
            self._size = sys.getsizeof(text) + ENTRY_BYTES
        self[text] = value
        return value


class TextFold:
    """Combines a value of each word over a whole text, remembering repeated pieces.

    No word spans a single space except at its start, so a text can be cut at
    its spaces and most pieces met before.  ``combine`` joins the values of
    consecutive words or pieces (for example ``sum`` or ``b"".join``).
    """

    def __init__(self, word_value: Callable[[str], Any], combine: Callable[[Iterable], Any],
                 limit: int = 64_000_000):
        self._words, self._combine = Memo(word_value, limit), combine
        self._first = Memo(self._by_words, limit // 10)
        self._spaced = Memo(lambda piece: self._by_words(" " + piece), limit)

    def _by_words(self, text: str) -> Any:
        return self._combine(map(self._words.__getitem__, split_words(text)))

    def __call__(self, text: str) -> Any:
        if _RUN_ACROSS_SPACE.search(text):
            return self._by_words(text)
        first, *rest = text.split(" ")
        return self._combine([self._first[first], *map(self._spaced.__getitem__, rest)])


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairs:
    """Merge tables of one tokenizer file (JSON text of the ``tokenizers`` format)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec.get("normalizer") or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only plain byte-level tokenizer files are supported")
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        as_byte = {char: byte for byte, char in enumerate(byte_characters())}
        self.pieces = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, token_id in vocabulary.items():
            self.pieces[token_id] = bytes(as_byte[c] for c in token)
        self.byte_ids = [vocabulary[c] for c in byte_characters()]
        # Left id -> right id -> merge rank, and rank -> merged id.
        nothing: dict[int, int] = {}
        self.ranks = [nothing] * len(self.pieces)
        self.merged: list[int] = []
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if self.ranks[vocabulary[left]] is nothing:
                self.ranks[vocabulary[left]] = {}
            self.ranks[vocabulary[left]][vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, token_id in self.special.items():
            self.pieces[token_id] = token.encode()
        # The longest special token wins where one starts with another.
        names = sorted(self.special, key=len, reverse=True)
        self.special_split = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        if len(word) > SHORT_WORD:
            return self._merge_long(word)
        ids = [self.byte_ids[b] for b in word]
        table, merged = self.ranks, self.merged
        ranks = [table[a].get(b, NO_RANK) for a, b in zip(ids, ids[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_RANK:
                break
            i = ranks.index(lowest)
            ids[i] = new = merged[lowest]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = table[ids[i - 1]].get(new, NO_RANK)
            if i < len(ranks):
                ranks[i] = table[new].get(ids[i + 1], NO_RANK)
        return ids

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for a long word: a heap of pairs over a linked list of parts."""
        ids: list[int] = [self.byte_ids[b] for b in word]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        table = self.ranks
        heap = [(rank, i) for i in range(n - 1)
                if (rank := table[ids[i]].get(ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i] if ids[i] >= 0 else n
            if j >= n or table[ids[i]].get(ids[j]) != rank:
                continue  # one of the two parts has changed since
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < n:
                    new = table[ids[left]].get(ids[right])
                    if new is not None:
                        heapq.heappush(heap, (new, left))
        return [i for i in ids if i >= 0]

    def sections(self, text: str) -> list[str]:
        """The text cut at special tokens: ordinary text at even places, special tokens at odd."""
        return self.special_split.split(text) if self.special_split else [text]


@lru_cache(maxsize=2)
def load(definition: str) -> BytePairs:
    """The merge tables of a tokenizer definition, built once per process."""
    return BytePairs(definition)
