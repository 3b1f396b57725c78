"""Token counts of whole texts with a whole-token shortcut.

Before any text is read, every vocabulary string is run through the merges
once: those that come out as a single token are proven to encode alone.  A word
of a text that is such a string counts one token without merging; only the
other words are merged, and their counts are remembered.

Defined results: a NULL or empty text has 0 bytes and 0 tokens; a special
token written out in a text counts as one; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.bpe_codec import default_tokenizer, read_definition
from ratingkit.llm.byte_pairs import BytePairs, TextFold, load
from ratingkit.llm.tables import map_batches, texts_of


def whole_tokens(pairs: BytePairs) -> frozenset[bytes]:
    """The vocabulary strings that the merges turn into exactly one token."""
    return frozenset(piece for token, piece in enumerate(pairs.pieces)
                     if piece and piece.decode("utf-8", "replace") not in pairs.special
                     and pairs.merge(piece) == [token])


def _counted(batches: Iterator[pa.RecordBatch], definition: str, whole: frozenset[bytes]):
    pairs = load(definition)

    def tokens_in(word: str) -> int:
        data = word.encode()
        return 1 if data in whole else len(pairs.merge(data))

    fold = TextFold(tokens_in, sum)
    for batch in batches:
        counts = []
        for text in batch.column("text").to_pylist():
            sections = pairs.sections(text)
            counts.append(sum(map(fold, sections[::2])) + len(sections) // 2)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"),
                                          pa.array(counts, pa.int64())],
                                         names=["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row; ``tokenizer`` is a file's path."""
    spark = docs.sparkSession
    definition = read_definition(spark, tokenizer)
    # The vocabulary bounds the size of the set (some 50,000 short strings).
    shared = spark.sparkContext.broadcast((definition, whole_tokens(load(definition))))
    rows = texts_of(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return map_batches(rows, lambda it: _counted(it, *shared.value), "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = count_tokens(docs, tokenizer or default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
