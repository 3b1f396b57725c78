"""Lines of named members inside zip archives, read in parallel across archives.

``binaryFile`` lists the archives and hands each one to a task as bytes; a
``mapInArrow`` function opens the archive with :mod:`zipfile`, streams the
member's text and emits Arrow batches of ``(source, line_no, line)``.  A zip
archive cannot be split, so the unit of parallelism is the archive; for very
large inputs deliver plain text instead (see :mod:`ratingkit.sources.lines`).

Lines end at LF, CR LF or a lone CR (the terminators are dropped); empty lines
are kept and every other character, a byte-order mark included, comes back
unchanged.
"""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ratingkit.session import ship_library

MEMBER_LINES_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

_BATCH_ROWS = 8192


def text_lines(member: BinaryIO, encoding: str = "utf-8") -> Iterator[str]:
    """Lines of an open member, decoded as it is read; a final terminator opens no empty last line."""
    for line in io.TextIOWrapper(member, encoding=encoding, newline=None):
        yield line.removesuffix("\n")


def _member_name(archive_path: str, member: str | None) -> str:
    if member is not None:
        return member
    base = os.path.basename(archive_path)
    return base[:-4] if base.lower().endswith(".zip") else base


def _emit(source: str, lines: list[str], start: int) -> pa.RecordBatch:
    n = len(lines)
    return pa.RecordBatch.from_arrays(
        [pa.array([source] * n, pa.string()),
         pa.array(range(start, start + n), pa.int64()),
         pa.array(lines, pa.string())],
        names=["source", "line_no", "line"])


def _read_members(member: str | None, encoding: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                name = _member_name(path, member)
                with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(name) as member_file:
                    lines, start = text_lines(member_file, encoding), 1
                    while block := list(islice(lines, _BATCH_ROWS)):
                        yield _emit(name, block, start)
                        start += len(block)
    return read


def zip_member_lines(spark: SparkSession, archives: str, member: str | None = None,
                     encoding: str = "utf-8", pattern: str = "*.zip") -> DataFrame:
    """Lines of one member of every archive in ``archives`` (a folder, file or glob).

    Only files whose name matches ``pattern`` are read.  ``member`` names the
    member inside each archive; by default it is the archive's file name
    without ``.zip``.  ``source`` is the member name.
    """
    ship_library(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(archives)
             .select("path", "content"))
    return files.mapInArrow(_read_members(member, encoding), MEMBER_LINES_SCHEMA)
