"""The corpus pipeline on the small document tables."""

from __future__ import annotations

import os

import corpus_pipeline
from ratingkit.llm import template_leaks


def test_stages_keep_the_columns_and_only_remove_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.dtypes
        docs = stage(spark, docs, folder)
        assert docs.dtypes == columns
    left = docs.count()
    assert before / 2 < left <= before
    assert corpus_pipeline.run(spark, folder).count() == left


def test_repeated_rows_and_rows_without_an_id_keep_one_copy(spark, prose):
    question = "A train leaves Paris with 120 passengers and Anna boards with 7 km left while Anna waits"
    twice, alone, shared, leaked = prose(1, 90), prose(2, 90), prose(3, 90), f"{prose(4, 90)} {question}"
    rows = [(1, twice), (1, twice), (None, alone), (None, shared), (7, shared), (None, leaked), (None, leaked)]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.keep_one_near_duplicate, corpus_pipeline.cut_repeated_spans):
        docs = stage(spark, docs, "")
    expected = {(1, twice), (None, alone), (7, shared), (None, leaked)}
    kept = [(r.doc_id, r.text) for r in docs.collect()]
    assert len(kept) == 4 and set(kept) == expected
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    clean = template_leaks.drop_leaks(docs, benchmark)
    assert {(r.doc_id, r.text) for r in clean.collect()} == expected - {(None, leaked)}
