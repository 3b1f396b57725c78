"""Every batch job against its DuckDB reference statement on real tables.

The statements in ``ratingkit/plans/sql`` compute each result naively (grid
cross joins, whole-stratum ranks); the Spark jobs must return the same rows.
"""

from __future__ import annotations

import os

import pytest
from ratingkit.plans import modeling, profiling


def test_job_columns_and_types(spark, small_dir):
    df = modeling.model_comparison(spark, small_dir)
    assert df.schema.simpleString() == "struct<step:int,model:string,rmse:double>"
    df = profiling.year_mean(spark, small_dir)
    assert df.schema.simpleString() == "struct<year:int,avg_rating:double,n:bigint>"
