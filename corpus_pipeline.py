"""Cleans a document corpus in five stages, from toxicity to tokens.

Each stage takes ``(spark, docs, data_dir)`` and works on everything the stage
before it kept.  All but the last return the columns of ``documents``.
:func:`run` writes each stage's result as Parquet in the shared work folder and
hands the table read back to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm import bpe_codec, repeated_spans, simhash_dedup, template_leaks, toxicity
from ratingkit.llm.tables import WorkTables


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from the labelled ones."""
    labels = toxicity.learned_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash_dedup.keep_one_per_group(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur more than once out of the texts."""
    return repeated_spans.cut_repeats(docs, length_col="n_chars")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with other parameters."""
    return template_leaks.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return bpe_codec.encode_texts(docs, bpe_codec.default_tokenizer())


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_near_duplicate),
    ("repeated spans", cut_repeated_spans),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents and return the token ids of those that remain."""
    work = WorkTables(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
