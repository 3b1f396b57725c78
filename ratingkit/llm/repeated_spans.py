"""Removes every byte that lies in a 200-byte string occurring more than once in a corpus.

The work of a suffix array, done on a sample of suffixes that loses nothing.
Each 200-byte window is represented by the 100-byte string in it with the lowest
hash, its anchor.  Equal windows have equal anchors at the same place, so only
windows whose anchor occurs again can repeat:

1. Every text lists its anchors, each with the stretch of windows it represents,
   and anchors that occur once are dropped.
2. One copy of each distinct stretch is cut out, with the number of its copies.
   The suffixes at the anchors are sorted by a distributed merge sort: tasks sort
   their suffixes, exchange them by range as front-coded runs, and merge the runs
   in a loser tree that never re-compares known prefixes
   (:mod:`ratingkit.llm.prefix_merge`).  Ranges end between anchors and hold about
   equal numbers of suffixes.
3. In sorted order, suffixes that share the right part of a window are
   neighbours; those that also share the left part hold the same window.
4. The windows found are joined back to the texts and cut out.

An anchor with more than :data:`HOT_STRETCHES` distinct stretches is too large
for one merge task; its windows are hashed and counted by a plain aggregation
instead, which gives the same answer.

Defined results: a NULL or empty text, or one under 200 bytes, stays whole;
repeated rows of 200 bytes or more lose their whole text, since each repeats the
other; rows are told apart by id and text together, so a repeated id does no
harm; an empty table gives an empty table.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.prefix_merge import front_code, merge_runs
from ratingkit.llm.tables import WorkTables, map_batches, utf8_texts_of

WINDOW = 200
ANCHOR = 100
REACH = WINDOW - ANCHOR  # the anchor starts at most this far into a window
BLOCK = 1 << 18  # windows handled at a time, bounding memory for very long texts
PLACE_BITS = np.uint64(19)  # enough for the places of a block
HOT_STRETCHES = 20_000
STRETCHES_PER_TASK = 40_000
ANCHORS_PER_TASK = 64  # sampled to set the ranges

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    values = np.full(BLOCK + 2 * WINDOW, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; the hash of any substring follows from two of its values."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _UP[:len(data)], out=sums[1:])
    return sums


def _substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = (sums[ends] - sums[starts]) * _DOWN[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _all_hashes(data: np.ndarray, length: int) -> np.ndarray:
    starts = np.arange(len(data) - length + 1)
    return _substring_hashes(_prefix_sums(data), starts, starts + length)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, stretch hash, first window, number of windows and the anchor's distance to the first.

    The lowest hash is found together with its place, so the leftmost anchor
    wins where a window holds it twice.
    """
    whole = np.frombuffer(text, np.uint8)
    for at in range(0, len(whole) - WINDOW + 1, BLOCK):
        data = whole[at:at + BLOCK + WINDOW - 1]
        sums = _prefix_sums(data)
        places = np.arange(len(data) - ANCHOR + 1)
        hashes = _substring_hashes(sums, places, places + ANCHOR)
        ranked = hashes >> PLACE_BITS << PLACE_BITS | places.astype(np.uint64)
        lowest = (_sliding_minimum(ranked, REACH + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
        count = np.diff(np.append(first, len(lowest)))
        stretch = _substring_hashes(sums, first, first + count + WINDOW - 1)
        yield hashes[lowest[first]], stretch, first + at, count, lowest[first] - first


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "stretch", "row", "first", "windows", "far"]
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
            for anchor, stretch, first, count, far in stretches(text):
                columns = [anchor.view(np.int64), stretch.view(np.int64), np.full(len(first), row), first,
                           count.astype(np.int32), far.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Join small batches into larger ones."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffix at each anchor, the bytes before it, and the windows it stands for."""
    for batch in batches:
        found: list[tuple] = []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            for item in wanted:
                place = item["first"] + item["far"]
                found.append((item["anchor"], item["stretch"], item["copies"], item["far"],
                              item["far"] - item["windows"] + 1, text[place:place + WINDOW],
                              text[item["first"]:place]))
        columns = list(zip(*found)) or [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SUFFIX_TYPES)],
                                         names=_SUFFIX_NAMES)


# far, near: distance of the stretch's first and last window to the anchor.
_SUFFIX = "anchor long, stretch long, copies long, far int, near int, suffix binary, before binary"
_SUFFIX_NAMES = [part.split()[0] for part in _SUFFIX.split(", ")]
_SUFFIX_TYPES = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[part.split()[1]]
                 for part in _SUFFIX.split(", ")]
_RUN = _SUFFIX.replace("suffix binary", "rest binary") + ", part int, run long, place int, shared int"


def _sorted_runs(batches: Iterator[pa.RecordBatch], splitters: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Sort suffixes and emit them as front-coded runs, one run for each range between splitters."""
    for batch in _gathered(batches):
        rows = sorted(batch.to_pylist(), key=lambda row: row["suffix"])
        # Suffixes of one anchor share their first bytes and stay in one range.
        run = int.from_bytes(np.random.bytes(7), "big")
        out = []
        for part, members in groupby(rows, key=lambda row: bisect_right(splitters, row["suffix"][:ANCHOR])):
            members = list(members)
            for place, (row, (shared, rest)) in enumerate(zip(members, front_code([r["suffix"] for r in members]))):
                del row["suffix"]
                out.append(row | {"rest": rest, "part": part, "run": run, "place": place, "shared": shared})
        yield pa.RecordBatch.from_pylist(out, schema=_run_schema())


def _run_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in _RUN.split(", "))])


def repeated_windows(shared: np.ndarray, far: np.ndarray, near: np.ndarray, copies: np.ndarray,
                     before: list[bytes]) -> np.ndarray:
    """Which windows repeat among suffixes in sorted order: a flag per suffix and distance to its anchor.

    ``shared`` is the prefix each suffix shares with the one before it.  The
    window that starts ``distance`` bytes before the anchor is made of that many
    bytes on its left and the rest on its right.
    """
    flags = np.zeros((len(shared), REACH + 1), bool)
    left = np.zeros((len(before), REACH), np.uint8)
    for i, data in enumerate(before):
        if data:
            left[i, :len(data)] = np.frombuffer(data, np.uint8)[::-1]
    hashes = np.zeros(len(before), np.uint64)
    for distance in range(REACH + 1):
        if distance:
            hashes = (hashes + _BYTES[left[:, distance - 1]]) * np.uint64(_BASE)
            hashes ^= hashes >> np.uint64(29)
        group = np.cumsum(shared < WINDOW - distance).astype(np.uint64)
        here = np.flatnonzero((near <= distance) & (distance <= far))
        keys = hashes[here] ^ (group[here] * np.uint64(0xC2B2AE3D27D4EB4F))
        _, inverse = np.unique(keys, return_inverse=True)
        flags[here, distance] = np.bincount(inverse, copies[here])[inverse] > 1 if len(here) else False
    return flags


_FOUND = "anchor long, stretch long, start long, stop long"


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each range and emit the repeated windows of every stretch."""
    def ranges() -> Iterator[list[dict]]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["part"] != row["part"]:
                    yield held
                    held = []
                held.append(row)
        if held:
            yield held

    for rows in ranges():
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row["run"])]
        places = [0] * len(runs)
        ordered, shared = [], []
        for run, prefix, _ in merge_runs([[(r["shared"], r["rest"]) for r in run] for run in runs]):
            ordered.append(runs[run][places[run]])
            shared.append(prefix)
            places[run] += 1
        far, near, copies = (np.array([r[name] for r in ordered], np.int64) for name in ("far", "near", "copies"))
        flags = repeated_windows(np.array(shared), far, near, copies, [r["before"] for r in ordered])
        edges = np.diff(np.pad(flags[:, ::-1], ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, start = np.nonzero(edges == 1)  # in text order: the farthest window comes first
        stop = np.nonzero(edges == -1)[1]
        shift = far[row] - REACH
        ids = [np.array([r[name] for r in ordered], np.int64)[row] for name in ("anchor", "stretch")]
        yield pa.RecordBatch.from_arrays([*map(pa.array, ids), pa.array(start + shift), pa.array(stop + shift)],
                                         names=["anchor", "stretch", "start", "stop"])


def _windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the suffixes by two hashes of its bytes."""
    for batch in batches:
        for row in batch.to_pylist():
            data = np.frombuffer(row["before"] + row["suffix"], np.uint8)
            hashes = _all_hashes(data, WINDOW)[:row["far"] - row["near"] + 1]
            other = _all_hashes(data[::-1], WINDOW)[::-1][:len(hashes)]
            columns = [np.full(len(hashes), row[name]) for name in ("anchor", "stretch", "copies")]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(hashes.view(np.int64)), pa.array(other.view(np.int64)),
                 pa.array(np.arange(len(hashes)))],
                names=["anchor", "stretch", "copies", "window", "other", "start"])


def _count_windows(suffixes: DataFrame) -> DataFrame:
    """Repeated windows of the anchors that are too frequent for one merge task."""
    windows = map_batches(suffixes, lambda it: _gathered(_windows_of(it)),
                          "anchor long, stretch long, copies long, window long, other long, start long")
    repeated = windows.groupBy("window", "other").agg(F.sum("copies").alias("n")).where("n > 1")
    return windows.join(repeated, ["window", "other"]).select(
        "anchor", "stretch", "start", (F.col("start") + 1).alias("stop"))


def range_ends(anchors: list[tuple[bytes, int]], parts: int) -> list[bytes]:
    """Where to cut sorted suffixes so that ranges hold about equal numbers, given some anchors and their numbers."""
    anchors = sorted(anchors)
    numbers = np.cumsum([number for _, number in anchors])
    wanted = numbers[-1] * np.arange(1, parts) / parts if anchors else []
    at = np.unique(np.searchsorted(numbers, wanted, side="right"))
    return [anchors[i][0] for i in at.tolist() if 0 < i < len(anchors)]


def _merge_sort(suffixes: DataFrame, anchors: DataFrame) -> DataFrame:
    """Repeated windows found by the distributed merge sort of the suffixes.

    ``anchors`` has the first bytes (``head``) and number ``n`` of each anchor's suffixes.
    """
    parts = max(1, -(-(anchors.agg(F.sum("n")).first()[0] or 0) // STRETCHES_PER_TASK))
    sample = anchors.orderBy(F.xxhash64("anchor")).limit(parts * ANCHORS_PER_TASK if parts > 1 else 0)
    splitters = range_ends([(bytes(head), number) for head, number in sample.select("head", "n").collect()], parts)
    runs = map_batches(suffixes, lambda it: _sorted_runs(it, splitters), _RUN)
    exchanged = runs.repartitionById(parts, "part").sortWithinPartitions("part", "run", "place")
    return map_batches(exchanged, _merged, _FOUND)


def _joined_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _removed(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text; as text, what is left of a character cut in half is dropped."""
    for batch in batches:
        kept, sizes, removed, counts = [], [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            spans = _joined_spans(spans)
            edges = [0, *(edge for span in spans for edge in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            counts.append(len(spans))
        left = pa.array([k.decode("utf-8", "ignore") for k in kept]) if as_text else pa.array(kept, pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("given"), left.cast(pa.string() if as_text else pa.binary()),
             *(pa.array(c, pa.int64()) for c in (sizes, removed, counts))],
            names=["given", "kept", "n_bytes", "n_removed", "n_spans"])


def _without_repeats(rows: DataFrame, as_text: bool) -> DataFrame:
    """``(given, kept, n_bytes, n_removed, n_spans)`` of rows ``(given struct, row long, text binary)``."""
    work = WorkTables(rows.sparkSession, "spans")
    anchors = work.write(map_batches(rows.select("row", "text"), lambda it: _gathered(_anchored(it)),
                                     "anchor long, stretch long, row long, first long, windows int, far int"), "anchors")
    # Written first: a join with a table can split a frequent anchor's rows between tasks.
    counted = work.write(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "counted")
    repeated = work.write(anchors.join(counted.select("anchor"), "anchor"), "repeated")
    work.drop("anchors")
    classes = repeated.groupBy("anchor", "stretch").agg(
        F.min(F.struct("row", "first", "windows", "far")).alias("one"), F.count("*").alias("copies"))
    wanted = classes.groupBy("one.row").agg(F.collect_list(F.struct(
        "anchor", "stretch", "copies", "one.first", "one.windows", "one.far")).alias("wanted"))  # bounded by the text's length
    suffixes = work.write(map_batches(rows.select("row", "text").join(wanted, "row").select("text", "wanted"),
                                      lambda it: _gathered(_cut_out(it)), _SUFFIX), "suffixes")
    sizes = work.write(suffixes.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min(F.substring("suffix", 1, ANCHOR)).alias("head")), "sizes")
    hot = sizes.where(F.col("n") > HOT_STRETCHES).select("anchor")
    edges = _merge_sort(suffixes.join(hot, "anchor", "left_anti"), sizes.where(F.col("n") <= HOT_STRETCHES)).union(
        _count_windows(suffixes.join(hot, "anchor", "left_semi")).select("anchor", "stretch", "start", "stop"))
    edges = work.write(edges, "edges")
    found = repeated.join(edges, ["anchor", "stretch"]).select(
        "row", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop")).alias("stop"))
    spans = found.groupBy("row").agg(F.collect_list(F.struct(
        "start", (F.col("stop") + WINDOW - 1).alias("stop"))).alias("spans"))  # bounded by the text's length
    given = rows.schema["given"].dataType.simpleString()
    return map_batches(rows.join(spans, "row", "left").select("given", "text", "spans"),
                       lambda it: _removed(it, as_text),
                       f"given {given}, kept {'string' if as_text else 'binary'}, "
                       "n_bytes long, n_removed long, n_spans long")


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, kept binary, n_bytes, n_removed, n_spans)`` of every row."""
    rows = utf8_texts_of(docs, id_col, text_col).select(
        F.struct("doc_id").alias("given"), F.xxhash64("doc_id", "text").alias("row"), "text")
    return _without_repeats(rows, as_text=False).select("given.doc_id", "kept", "n_bytes", "n_removed", "n_spans")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                length_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` with repeated strings cut out of their texts.

    ``length_col`` names a column with the text's number of characters, which is
    brought up to date.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.struct(*docs.drop(text_col).columns).alias("given"),
                       F.xxhash64(F.col(id_col), text).alias("row"), text.alias("text"))
    cut = _without_repeats(rows, as_text=True)
    columns = {name: F.col("kept") if name == text_col else F.col(f"given.`{name}`") for name in docs.columns}
    if length_col:
        columns[length_col] = F.length("kept").cast(docs.schema[length_col].dataType)
    return cut.select(*(column.alias(name) for name, column in columns.items()))


def document_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once repeated 200-byte strings are removed."""
    cut = remove_repeated_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
