"""Document fingerprints from content-defined chunks, and how much of a text another one holds.

A gear hash runs over the UTF-8 bytes: it depends on the last 16 bytes alone,
so a text inserted or removed somewhere moves only the chunk boundaries near
it.  Boundaries are normalised: a chunk shorter than usual needs a rarer hash to
end, a longer one a commoner hash, which keeps lengths near 40 bytes.  The
fingerprint is the set of the chunks' 64-bit digests, each with its length in
the text.  Containment is the share of a text's length whose chunks the other
text has too.

Texts are cut in pieces of 1 MiB, so the memory for hashes does not grow with
the text.  For the comparison with the next document, rows are dealt to ranges
of ids, sorted, and read as a stream; only the row at the border of two ranges
goes to both.

Defined results: a NULL text counts as the empty text, whose fingerprint is
empty; two empty texts contain each other, an empty and another one don't.
Rows without an id come last, repeated ids stand side by side ordered by
text, and a single row is its own next document.  An empty table gives an
empty table.  Columns besides id and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.tables import map_batches, texts_of

WINDOW = 16
SHORTEST, USUAL, LONGEST = 16, 32, 128
RARE, COMMON = np.uint32(0xFC000000), np.uint32(0xF0000000)  # zero in one of 64 and one of 16 hashes
PIECE = 2**20
GEAR = np.random.default_rng(12).integers(0, 2**32, 256, dtype=np.uint32)
NO_ID = -(2**63)


def gear_hashes(data: bytes) -> np.ndarray:
    """At each byte the gear hash of the 16 bytes that end there, doubling the window four times."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    width = 1
    while width < WINDOW:
        older = hashes[:-width] << np.uint32(width * 2)
        hashes[width:] += older
        width *= 2
    return hashes


def chunk_ends(data: bytes) -> Iterator[int]:
    """Where the chunks of a text end."""
    start = 0
    while start < len(data):
        piece, first = data[start:start + PIECE], start
        hashes = gear_hashes(piece)
        common = np.flatnonzero((hashes & COMMON) == 0)
        rare = (hashes[common] & RARE) == 0
        marks = iter(zip((common + 1).tolist(), rare.tolist()))
        last = first + len(piece) == len(data)
        at, (mark, is_rare) = 0, next(marks, (PIECE * 2, True))
        while len(piece) - at > (0 if last else LONGEST):
            while mark < at + SHORTEST or (not is_rare and mark < at + USUAL):
                mark, is_rare = next(marks, (PIECE * 2, True))
            at = min(mark, at + LONGEST, len(piece))
            yield first + at
        start = first + at


def chunk_lengths(text: str) -> dict[int, int]:
    """The fingerprint: each chunk digest with the bytes it covers in the text, in order of digest."""
    data = text.encode()
    covered: Counter[int] = Counter()
    start = 0
    for end in chunk_ends(data):
        covered[xxhash.xxh3_64_intdigest(data[start:end])] += end - start
        start = end
    return dict(sorted(covered.items()))


def containment(own: dict[int, int], other: dict[int, int]) -> float:
    """The share of the first text's length whose chunks the second text has too."""
    total = sum(own.values())
    if not total:
        return float(not other)
    return sum(length for digest, length in own.items() if digest in other) / total


def written(fingerprint: dict[int, int]) -> str:
    """A fingerprint as text: 16 hex digits per digest and the length behind it."""
    return " ".join([f"{digest:016x}:{length}" for digest, length in fingerprint.items()])


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, chunks array<struct<digest long, length long>>)`` of every row, to join on digests."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("digest", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            chunks = [[(digest - 2**63, length) for digest, length in chunk_lengths(text.as_py()).items()]
                      for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chunks, kind)],
                                             names=["doc_id", "chunks"])

    return map_batches(texts_of(docs, id_col, text_col), prints,
                       "doc_id long, chunks array<struct<digest:long,length:long>>")


def with_next_text(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Rows ``(doc_id, text, own)`` so dealt and sorted that each is followed by its next document.

    The next document has the next smaller id; the first one follows the last.
    A row with ``own`` false only closes its range and belongs to the next one.
    """
    spark = docs.sparkSession
    count = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("key", F.coalesce("doc_id", F.lit(NO_ID)))

    def range_of(tops: list[int]) -> Column:
        return F.size(F.filter(F.lit(np.array(tops, np.int64)), lambda top: top < F.col("key")))

    shares = [part / count for part in range(1, count)] or [1.0]
    about = keyed.agg(F.percentile_approx("key", shares, count * 100)).first()[0] or []
    largest = keyed.groupBy(range_of(about)).agg(F.max("key")).collect()  # one row per range
    borders = sorted(top for _, top in largest) or [NO_ID]
    part = range_of(borders)
    tops = F.lit(np.array(borders, np.int64))
    is_border = F.array_contains(tops, F.col("key"))
    above = F.pmod(part + 1, F.lit(len(borders)))  # the largest id closes the lowest range
    places = F.when(is_border, F.array(F.struct(part.alias("part"), F.lit(True).alias("own")),
                                       F.struct(above.alias("part"), F.lit(False).alias("own"))))
    places = F.coalesce(places, F.array(F.struct(part.alias("part"), F.lit(True).alias("own"))))
    placed = keyed.select("doc_id", "text", "key", F.explode(places).alias("place"))
    return (placed.select("doc_id", "text", "key", "place.part", "place.own")
            .repartitionById(len(borders), "part")
            .sortWithinPartitions("part", F.desc("own"), F.desc("key"), F.xxhash64("text"), "text")
            .select("doc_id", "text", "own"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text of a sorted range, its edited copy and its next text."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    held = None
    for batch in batches:
        rows = []
        for doc_id, text, own in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                     batch.column("own").to_pylist()):
            text = text.as_py()
            chunks = chunk_lengths(text)
            if held:
                held_id, before, before_chunks = held
                half = len(before) // 2
                edited = before[:len(before) - half] + text[:half]
                edited_chunks = chunk_lengths(edited)
                rows.append((held_id, len(before), hashlib.sha256(edited.encode()).hexdigest(),
                             written(before_chunks), written(edited_chunks),
                             containment(before_chunks, edited_chunks), containment(before_chunks, chunks)))
            held = (doc_id, text, chunks) if own else None
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       ranges: int | None = None) -> DataFrame:
    """Fingerprints of every text and of a copy whose second half the next document replaces."""
    return map_batches(with_next_text(texts_of(docs, id_col, text_col), ranges), _compared,
                       "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double")


def document_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document its half-replaced copy and the next document hold."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
