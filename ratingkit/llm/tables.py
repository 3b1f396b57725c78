"""Shared steps of the text operators: input columns, folds, Arrow mapping, work tables.

Every operator reads its id and text column through :func:`texts_of`, so
other columns of the input, whatever their names, never clash with the
operator's own.  A NULL text counts as the empty text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.session import ship_library, work_root


def texts_of(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """The columns ``(doc_id long, text string)`` and any named after them; a NULL text becomes the empty text."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *more)


def utf8_texts_of(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """As :func:`texts_of`, with the text as its UTF-8 bytes."""
    return texts_of(df, id_col, text_col, *more).withColumn("text", F.col("text").cast("binary"))


def fold_of(id_col: str | Column, folds: int) -> Column:
    """Fold number of an id: the CRC-32 of its decimal text modulo ``folds``."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(col.cast("string").cast("binary")) % folds


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with the library shipped to the executors first."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


class WorkTables:
    """Intermediate tables of one job, written as Parquet below the shared work root.

    Writing cuts the lineage: a lost executor costs a re-read, not a
    recomputation.  :meth:`drop` deletes a table of this job once nothing
    reads it any more; tables that the returned DataFrame reads stay.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        self._written: dict[str, str] = {}
        self._numbers = count()

    def write(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` to a fresh folder and return the table read from it."""
        path = f"{self._root}/{name}-{next(self._numbers)}"
        df.write.parquet(path, partitionBy=partition_by)
        self._written[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete the table last written under ``name``; it must have been written here."""
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._written[name])
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
