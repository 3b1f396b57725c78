"""Benchmark questions that leaked into documents, verbatim or with other parameters.

Every word becomes a template token: a number, a capitalised name or a unit of
measure turns into its typed placeholder, any other word into its lower-case
letters.  A question whose names and numbers were exchanged therefore keeps its
template.  In a second form names are ordinary words and letter case does not
count, so texts in capitals or all in lower case are found as well; an item is
reported when either form matches.  Windows of five template tokens of the documents are hash-joined
with those of the benchmark.  Aligned windows then vote on the slots: within one
alignment each benchmark value stands for the document value it meets at most
places (for none if two are equally frequent), and windows that contradict this
are left out.  Two benchmark values may stand for the same document value.  A
document contains an item when the remaining windows of all alignments cover at
least 0.8 of the item's windows.

The benchmark's window hashes are broadcast in blocks of at most
:data:`BLOCK_WINDOWS` hashes (16 MB), each block searched against all
documents; a benchmark of any size is covered.

Defined results: NULL, empty and short texts (fewer than five words, or windows
with fewer than two literal words) match nothing; repeated documents are each
reported; repeated benchmark items are reported under each id; an empty
benchmark or document table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.byte_pairs import Memo
from ratingkit.llm.tables import WorkTables, map_batches, texts_of

WINDOW = 5
MIN_SHARE = 0.8
MIN_LITERALS = 2
BLOCK_WINDOWS = 2_000_000
FILTER_BITS = 22

# Units of measure; single letters and "in" are left out, since they are ordinary words far more often.
UNITS = frozenset((
    "mm cm dm km ft yd mi mg kg oz lb ml cl dl gal sec min hr hrs ms hz khz mhz ghz "
    "kw kwh mwh kj cal kcal pa kpa bar kn mph kmh km/h m/s kb mb gb tb "
    "metre metres meter meters kilometre kilometres kilometer kilometers mile miles foot feet inch inches "
    "gram grams kilogram kilograms pound pounds litre litres liter liters second seconds minute minutes "
    "hour hours day days week weeks month months year years dollar dollars cent cents euro euros percent"
).split())
FORMS = np.array([0, 0xA0761D6478BD642F], np.uint64)  # keeps windows with typed names apart from those without
# Hashes of the typed placeholders; literal words never share them (their lowest bit is set).
NUMBER, NAME, UNIT = 2, 4, 6
_EDGES = re.compile(r"^[^\w$€£%+-]+|[^\w%$€£]+$")
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*[%$€£]?")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63], np.uint64)


def template_token(word: str) -> int:
    """Placeholder code of a number, name or unit, or the odd hash of a literal word."""
    if not (word.islower() and word.isalpha()):
        word = _EDGES.sub("", word)
        if _NUMBER.fullmatch(word):
            return NUMBER
        if word[:1].isupper():
            return NAME
    return caseless_token(word)


def caseless_token(word: str) -> int:
    """As :func:`template_token` for a word that is neither a number nor typed as a name."""
    word = _EDGES.sub("", word).casefold()
    return UNIT if word in UNITS else xxhash.xxh64_intdigest(word) | 1


def _windows(tokens: np.ndarray) -> np.ndarray:
    """Hash of each window of consecutive template tokens."""
    n = max(0, len(tokens) - WINDOW + 1)
    hashes = np.zeros(n, np.uint64)
    for i, factor in enumerate(_MIX):
        mixed = tokens[i:i + n] * factor
        hashes ^= mixed ^ (mixed >> np.uint64(29))
        hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def _found(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """``(doc_id, form, place, window, slots, n_windows)`` of the windows in ``wanted``, or of all."""
    codes, caseless = Memo(template_token, 80_000_000), Memo(caseless_token, 80_000_000)
    if wanted is not None:
        mask = np.uint64((1 << FILTER_BITS) - 1)
        possible = np.zeros(1 << FILTER_BITS, bool)
        possible[wanted & mask] = True
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            words = text.split()
            typed = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
            names = np.flatnonzero(typed == NAME)
            folded = typed.copy()
            folded[names] = np.fromiter((caseless[words[i]] for i in names.tolist()), np.uint64, len(names))
            for form, tokens in enumerate((typed, folded)):
                hashes = _windows(tokens) ^ FORMS[form]
                if wanted is None:
                    literal = np.convolve(tokens & np.uint64(1), np.ones(WINDOW, np.uint64), "valid") \
                        if len(hashes) else hashes
                    places = np.flatnonzero(literal >= MIN_LITERALS)
                else:
                    places = np.flatnonzero(possible[hashes & mask])
                    at = np.minimum(np.searchsorted(wanted, hashes[places]), len(wanted) - 1)
                    places = places[wanted[at] == hashes[places]]
                for place in places.tolist():
                    slots = [None if token & np.uint64(1) else _EDGES.sub("", w).lower() for w, token in
                             zip(words[place:place + WINDOW], tokens[place:place + WINDOW])]
                    rows.append((doc_id, form, place, int(hashes[place].view(np.int64)), slots, len(places)))
        columns = list(zip(*rows)) or [[]] * len(_FOUND_TYPES)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FOUND_TYPES.values())],
                                         names=list(_FOUND_TYPES))


_FOUND = "doc_id long, form int, place long, window long, slots array<string>, n_windows long"
_FOUND_TYPES = {"doc_id": pa.int64(), "form": pa.int32(), "place": pa.int64(), "window": pa.int64(),
                "slots": pa.list_(pa.string()), "n_windows": pa.int64()}


def agreeing_places(windows: list[dict]) -> list[int]:
    """Places of the windows of one alignment that agree with its most frequent mapping of the slots."""
    met = {(window["place"] + i, slot, value) for window in windows
           for i, (slot, value) in enumerate(zip(window["slots"], window["values"])) if slot is not None}
    votes: dict[str, Counter] = defaultdict(Counter)
    for _, slot, value in met:
        votes[slot][value] += 1
    stands_for = {}
    for slot, values in votes.items():
        (value, most), *others = values.most_common(2)
        if not others or others[0][1] < most:
            stands_for[slot] = value
    return [window["place"] for window in windows
            if all(slot is None or stands_for.get(slot) == value
                   for slot, value in zip(window["slots"], window["values"]))]


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [agreeing_places(windows) for windows in batch.column("windows").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(places, pa.list_(pa.int64()))],
                                         names=[*batch.schema.names[:-1], "places"])


def template_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, share)`` for every document that contains a benchmark item's template."""
    work = WorkTables(docs.sparkSession, "leaks")
    items = work.write(map_batches(texts_of(benchmark, item_col, item_text_col),
                                   lambda it: _found(it, None), _FOUND), "items")
    texts = texts_of(docs, id_col, text_col)
    sc = docs.sparkSession.sparkContext
    windows = items.select("window").distinct()
    blocks = -(-windows.count() // BLOCK_WINDOWS) or 1
    hits = None
    for block in range(blocks):
        part = windows.where(F.pmod("window", F.lit(blocks)) == block).toPandas()["window"].to_numpy(np.int64)
        if not len(part) and hits is not None:
            continue
        wanted = sc.broadcast(np.sort(part.view(np.uint64)) if len(part) else np.zeros(1, np.uint64))
        found = map_batches(texts, lambda it, wanted=wanted: _found(it, wanted.value), _FOUND)
        hits = found if hits is None else hits.union(found)
    aligned = hits.select("doc_id", "window", F.col("place").alias("at"), F.col("slots").alias("values")).join(
        items.withColumnRenamed("doc_id", "item_id"), "window").withColumn("shift", F.col("at") - F.col("place"))
    matched = aligned.groupBy("doc_id", "item_id", "form", "n_windows", "shift").agg(
        F.collect_set(F.struct("place", "slots", "values")).alias("windows"))  # bounded by the item's length
    agreeing = map_batches(matched.drop("shift"), _agreeing,
                           "doc_id long, item_id long, form int, n_windows long, places array<long>")
    covered = agreeing.groupBy("doc_id", "item_id", "form", "n_windows").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("covered"))
    share = F.col("covered") / F.col("n_windows")
    return covered.where(share >= MIN_SHARE).groupBy("doc_id", "item_id").agg(F.max(share).alias("share"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, told apart by their text: ids may be missing or repeated."""
    text_key = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    leaked = template_leaks(docs.select(text_key.alias("doc_id"), F.col(text_col).alias("text")), benchmark)
    return docs.join(leaked.select(F.col("doc_id").alias("__leaked_text")).distinct(),
                     text_key == F.col("__leaked_text"), "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items contained in each document, with the share of the item that was found."""
    return template_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
