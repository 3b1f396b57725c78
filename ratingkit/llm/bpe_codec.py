"""Byte-pair encoding of whole texts to token ids, and decoding back.

``encode_texts`` gives the ids that the ``tokenizers`` library gives for the
same file without added start or end tokens; a special token written out in a
text becomes its own id.  ``decode_ids`` joins the tokens' bytes and reads them
as UTF-8, invalid bytes becoming U+FFFD.

Defined results: a NULL or empty text has no ids and decodes to the empty
text; a NULL id list decodes to the empty text; repeated rows are encoded
alike; an empty table gives an empty table.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.byte_pairs import BytePairs, TextFold, load
from ratingkit.llm.tables import map_batches, texts_of

Batches = Iterator[pa.RecordBatch]


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, from any store that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _encoded(batches: Batches, pairs: BytePairs) -> Batches:
    """Add the ids to batches of ``(doc_id, text)``, dropping the text."""
    fold = TextFold(lambda word: _packed(pairs.merge(word.encode())), b"".join)
    special = {token: _packed([token_id]) for token, token_id in pairs.special.items()}
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            plain, *rest = pairs.sections(text)
            ids = [fold(plain)]
            for i, section in enumerate(rest):
                ids.append(fold(section) if i % 2 else special[section])
            rows.append(b"".join(ids))
        offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(rows))])
        ids = pa.ListArray.from_arrays(pa.array(offsets), values)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])


def _decoded(batches: Batches, pairs: BytePairs) -> Batches:
    """Add the text to batches of ``(doc_id, ids)``."""
    piece_of = pairs.pieces.__getitem__
    for batch in batches:
        lists = batch.column("ids")
        texts = [b"".join(map(piece_of, row.values.to_numpy().tolist() if row.is_valid else ()))
                 .decode("utf-8", "replace") for row in lists]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(texts, pa.string())],
                                         names=["doc_id", "ids", "text"])


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids array<int>)`` of every row; ``tokenizer`` is a file's path."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))
    return map_batches(texts_of(docs, id_col, text_col), lambda it: _encoded(it, load(definition.value)),
                       "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(doc_id, ids, text)`` of every row of token ids."""
    spark = encoded.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))
    rows = encoded.select(F.col(id_col).cast("long").alias("doc_id"),
                          F.col(ids_col).cast("array<int>").alias("ids"))
    return map_batches(rows, lambda it: _decoded(it, load(definition.value)),
                       "doc_id long, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, text)``: the ids of every text and the text they decode to, in one pass."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))

    def both(batches: Batches) -> Batches:
        pairs = load(definition.value)
        return _decoded(_encoded(batches, pairs), pairs)

    return map_batches(texts_of(docs, id_col, text_col), both, "doc_id long, ids array<int>, text string")


def default_tokenizer() -> str:
    """The byte-level vocabulary of the tokenizer folder named in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the decoded text."""
    coded = encode_and_decode(docs, tokenizer)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document and return the digests that prove the round trip."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_digests(docs, tokenizer or default_tokenizer())
