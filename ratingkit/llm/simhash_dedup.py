"""SimHash near-duplicates found through Golay-code fuzzy hashing.

A text's fingerprint has a bit set where more than half of its word-shingle
hashes have it.  Two texts are linked when their 64-bit fingerprints differ in
at most three bits.

Finding the links: a fingerprint is cut into three segments of 22, 21 and 21
bits.  The perfect binary Golay code puts every 23-bit word within distance 3
of exactly one codeword, so a segment decodes to one 12-bit codeword index; the
segment together with its one-bit neighbours decodes to a few.  If two segments
differ in at most one bit, the single index of one is among the several of the
other.  Three differing bits over three segments leave either one segment equal
and another with at most one error, or exactly one error in each; each case has
its own keys of 33 to 36 bits, so buckets stay small at any corpus size.  Rows
that meet under a key are verified by counting the bits that differ.

Defined results: a text without words (NULL, empty or blank) has fingerprint
zero and is linked like any other; repeated texts share a fingerprint, so they
fall into one component; only distinct fingerprints are joined, so copies never
multiply; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.components import connected_components
from ratingkit.llm.tables import WorkTables, map_batches, utf8_texts_of

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
HASH_SEED = 42
HASH_BLOCK = 1 << 16  # shingles counted at a time, bounding memory for very long texts


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over its word shingles, with A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), HASH_BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + HASH_BLOCK], ends[at:at + HASH_BLOCK])], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()],
                          dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                         names=["doc_id", "print"])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, print)`` of every row, the fingerprint's 64 bits as a signed long."""
    return map_batches(utf8_texts_of(docs, id_col, text_col), lambda it: _fingerprints(it, shingle_words),
                       "doc_id long, print long")


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndrome of each 23-bit unit vector, and the error pattern of each of the 2,048 syndromes."""
    units = []
    for bit in range(23):
        rest = 1 << bit
        for shift in range(22, 10, -1):
            if rest >> shift & 1:
                rest ^= GOLAY_POLYNOMIAL << (shift - 11)
        units.append(rest)
    errors = np.zeros(2048, np.int64)
    for a in range(-1, 23):
        for b in range(a if a < 0 else a + 1, 23):
            for c in range(b if b < 0 else b + 1, 23):
                bits = [x for x in (a, b, c) if x >= 0]
                syndrome = 0
                for x in bits:
                    syndrome ^= units[x]
                errors[syndrome] = sum(1 << x for x in bits)
    return np.array(units, np.int64), errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    units, errors = _golay_tables()
    syndrome = np.zeros(words.shape, np.int64)
    for bit in range(23):
        syndrome ^= (words >> bit & 1) * units[bit]
    return (words ^ errors[syndrome]) >> 11


def near_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Indices of each word and its one-bit neighbours, one row per word; a repeated index is -1."""
    flips = np.array([0, *(1 << bit for bit in range(width))], np.int64)
    found = np.sort(codeword_index(words[:, None] ^ flips), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def _keys(prints: np.ndarray) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Join keys as ``(several, row, key)``: rows of the side with several keys, then with one."""
    bits = prints.view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    one = [codeword_index(part) for part in parts]
    many = [near_indices(part, width) for part, (_, width) in zip(parts, SEGMENTS)]
    every = np.arange(len(prints))
    for table, (same, near) in enumerate(permutations(range(3), 2)):
        base = (table << 40) + (parts[same] << 12)
        row, column = np.nonzero(many[near] >= 0)
        yield True, row, base[row] + many[near][row, column]
        yield False, every, base + one[near]
    # One error in each segment: two segments by the first side's neighbours, one by the other's.
    left, middle = np.nonzero(many[0] >= 0), many[1] >= 0
    row, second = np.nonzero(middle[left[0]])
    first = left[0][row]
    yield True, first, (6 << 40) + (many[0][first, left[1][row]] << 24) + (many[1][first, second] << 12) \
        + one[2][first]
    row, column = np.nonzero(many[2] >= 0)
    yield False, row, (6 << 40) + (one[0][row] << 24) + (one[1][row] << 12) + many[2][row, column]


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy()
        for several, row, key in _keys(prints):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(row), several)), pa.array(key), pa.array(prints[row])],
                names=["several", "key", "print"])


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most three bits, each once."""
    keyed = map_batches(prints.select("print"), _keyed, "several boolean, key long, print long")
    several = keyed.where("several").select("key", F.col("print").alias("a"))
    single = keyed.where("NOT several").select("key", F.col("print").alias("b"))
    close = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    return (several.join(single, "key").where(close)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """``(doc_id, print, component_id)``: the smallest id reachable through near-equal fingerprints."""
    work = WorkTables(docs.sparkSession, "simhash")
    printed = work.write(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = work.write(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct")
    components = connected_components(work.write(linked_fingerprints(distinct), "pairs"), work)
    grouped = distinct.join(components.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return printed.join(grouped.join(smallest, "component").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row of ``docs`` per near-duplicate component: that with the smallest id.

    Rows are told apart by a key of their own, so of a repeated row one copy
    stays.  A row without an id stays only where no row of its component has one.
    """
    work = WorkTables(docs.sparkSession, "one-per-group")
    # Written first: the key must be the same each time the rows are read.
    keyed = work.write(docs.withColumn("__row", F.monotonically_increasing_id()), "documents")
    groups = near_duplicate_components(keyed, shingle_words, "__row", text_col).select(
        F.col("doc_id").alias("__row"), "component_id")
    ranked = keyed.select("__row", F.col(id_col).cast("long").alias("id")).join(groups, "__row")
    first = ranked.groupBy("component_id").agg(F.min(F.struct(F.isnull("id"), "id", "__row")).alias("first"))
    return keyed.join(first.select("first.__row"), "__row", "left_semi").drop("__row")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         "component_id")
