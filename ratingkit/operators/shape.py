"""Column naming, casting and projection.

Raw fields arrive as text in positional order; ``name_and_cast`` gives them
names and types in one projection, turning numbers that do not parse into NULL
(``try_cast``) instead of failing the job.  ``with_columns`` adds computed
columns without collecting anything.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_and_cast(df: DataFrame, names: Sequence[str], types: Sequence[str],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Rename the columns after ``keep`` by position and cast each to its type.

    Text that does not parse as the target type becomes NULL.
    """
    fields = [c for c in df.columns if c not in keep]
    if len(fields) != len(names) or len(names) != len(types):
        raise ValueError("need one name and one type per positional column")
    return df.select(*keep, *[F.col(f).try_cast(t).alias(n) for f, n, t in zip(fields, names, types)])


def with_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed columns in one projection."""
    return df.withColumns(dict(columns))
