"""Inputs shared by the jobs: the saved split and the model's key columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.columns import release_year
from ratingkit.operators.joins import flag_known_keys
from ratingkit.session import materialize
from ratingkit.sources.tables import load_table


@dataclass
class ModelRows:
    """Training rows ``train`` and warm validation rows ``validation``, each with ``year``."""

    train: DataFrame
    validation: DataFrame


def warm_model_rows(train0: DataFrame, held_out: DataFrame, checkpoint: bool = True) -> ModelRows:
    """Training and validation rows from a saved split.

    Held-out rows whose movie or user never occurs in ``train0`` join the
    training rows (no cold start in validation, no row lost).  The flagged
    hold-out is checkpointed once because every model pass reads it.
    """
    flagged = flag_known_keys(held_out, train0, ("movieId", "userId"), "_warm")
    if checkpoint:
        flagged = materialize(flagged)
    train = train0.unionByName(flagged.filter(~F.col("_warm")).drop("_warm"))
    validation = flagged.filter(F.col("_warm")).drop("_warm")
    return ModelRows(train=train.withColumn("year", release_year("title")),
                     validation=validation.withColumn("year", release_year("title")))


def snapshot_model_rows(spark: SparkSession, data_dir: str) -> ModelRows:
    """Model rows from ``train_snapshot`` and ``holdout_snapshot`` in ``data_dir``."""
    return warm_model_rows(load_table(spark, data_dir, "train_snapshot"),
                           load_table(spark, data_dir, "holdout_snapshot"))


def train_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``train_snapshot`` as saved, with the release year derived from the title."""
    return load_table(spark, data_dir, "train_snapshot").withColumn("year", release_year("title"))
