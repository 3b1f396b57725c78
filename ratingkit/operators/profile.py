"""Data profiling: missing values, shapes, ranges, per-key counts and means, genres.

Each profile is a single aggregation (partial on every partition, then a small
final merge), so a hot key or a huge table adds no skew or driver load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ratingkit.functions.columns import mean_or_null


def null_profile(df: DataFrame) -> DataFrame:
    """One row: per column, whether any value is NULL (or NaN for floating columns)."""
    aggs = []
    for field in df.schema.fields:
        missing = F.col(field.name).isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(F.col(field.name))
        aggs.append(F.coalesce(F.bool_or(missing), F.lit(False)).alias(field.name))
    return df.agg(*aggs)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: name, position, type, row and column counts."""
    parts = []
    for name, df in tables.items():
        columns = F.array(*[
            F.struct(F.lit(field.name).alias("column_name"),
                     F.lit(i + 1).cast("int").alias("position"),
                     F.lit(field.dataType.simpleString()).alias("data_type"))
            for i, field in enumerate(df.schema.fields)
        ])
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.inline(columns), F.col("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", "position", "data_type", "n_rows", "n_columns")


def value_range(df: DataFrame, value: str = "rating") -> DataFrame:
    """Lowest and highest non-missing value, the count of NULL or NaN values, and all rows."""
    v = F.col(value)
    missing = v.isNull() | F.isnan(v)
    present = F.when(~missing, v)
    return df.agg(F.min(present).alias(f"min_{value}"), F.max(present).alias(f"max_{value}"),
                  F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias("n_missing"),
                  F.count(F.lit(1)).alias("n_rows"))


def mean_and_count(df: DataFrame, value: str = "rating") -> DataFrame:
    """One row: the mean of ``value`` (NULL if any is NULL) as ``mu`` and the row count."""
    return df.agg(mean_or_null(value).alias("mu"), F.count(F.lit(1)).alias("n"))


def count_per_key(df: DataFrame, key: str, output: str = "n") -> DataFrame:
    """Rows per key value (repeats counted); NULL keys form one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(output))


def mean_per_key(df: DataFrame, key: str, value: str = "rating", output: str = "mean",
                 with_count: bool = False) -> DataFrame:
    """Mean of ``value`` per key value, optionally with the row count ``n``."""
    aggs = [F.avg(value).alias(output)]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    return df.groupBy(key).agg(*aggs)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, compared exactly; NULL is one value."""
    return df.select(column).distinct()


def split_names(genres: str = "genres", sep: str = "|"):
    """The non-empty names of a delimited list column, each once (NULL gives none)."""
    names = F.split(F.col(genres), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep)
    return F.array_distinct(F.filter(F.coalesce(names, F.array().cast("array<string>")),
                                     lambda x: x != ""))


def genre_vocabulary(df: DataFrame, genres: str = "genres", output: str = "genre") -> DataFrame:
    """Distinct single names found in the genre strings.

    The distinct genre strings are taken first, which is far smaller than the
    rows, and only those are split.
    """
    return (df.select(genres).distinct()
            .select(F.explode(split_names(genres)).alias(output)).distinct())


def genre_stats(df: DataFrame, genres: str = "genres", value: str = "rating") -> DataFrame:
    """Rows and mean rating per single genre name; a row counts once in each of its genres."""
    return (df.select(F.explode(split_names(genres)).alias("genre"), value)
            .groupBy("genre").agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("avg_rating")))


def filter_pattern(df: DataFrame, pattern: str, column: str = "genres") -> DataFrame:
    """Rows whose column contains a match of a case-sensitive, unanchored regex."""
    return df.filter(F.coalesce(F.col(column).rlike(pattern), F.lit(False)))


def head_rows(df: DataFrame, order: Sequence[str], n: int = 6) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order`` (a distributed top-n)."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
