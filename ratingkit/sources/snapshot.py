"""Snapshot store for saved splits: one Parquet table per split name.

Writing replaces the snapshot of a split instead of adding to it, so saving the
same input twice leaves one copy.  Reading back returns every split with a
``split`` label; rows, repeats, NULLs, names and types come back unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(splits: Mapping[str, DataFrame], store: str) -> None:
    for name, df in splits.items():
        df.write.mode("overwrite").parquet(os.path.join(store, name))


def read_snapshot(spark: SparkSession, store: str, names: Sequence[str]) -> DataFrame:
    out = None
    for name in names:
        part = spark.read.parquet(os.path.join(store, name)).withColumn("split", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out
