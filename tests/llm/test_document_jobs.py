"""The jobs over whole tables: every column they derive, recomputed by other means on the smallest tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from ratingkit.llm import (bpe_codec, embedding_dedup, quality_rules, repeated_spans, simhash_dedup, suffix_tree_lm,
                           template_leaks, token_counts, toxicity)
from test_repeated_spans import plain_removal


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text))


def _reachable(ids, linked):
    """The smallest id reachable from each, by repeated passes over all links."""
    lowest = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_near_duplicates(spark, small_dir, documents):
    prints = {}
    for doc_id, text in documents.items():
        words = _words(text)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    ids = sorted(prints)
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    lowest = _reachable(ids, links)
    rows = simhash_dedup.document_near_duplicates(spark, small_dir).collect()
    assert sorted((r[0], r[1], r[2]) for r in rows) == [(i, f"{prints[i]:016x}", lowest[i]) for i in ids]


def test_tokens(spark, small_dir, documents, tokenizer):
    coded = {doc_id: tokenizer.encode(text, add_special_tokens=False).ids for doc_id, text in documents.items()}
    rows = bpe_codec.document_token_digests(spark, small_dir).collect()
    assert sorted(map(tuple, rows)) == [
        (i, len(ids), _sha(",".join(map(str, ids))), _sha(tokenizer.decode(ids, skip_special_tokens=False)))
        for i, ids in sorted(coded.items())]
    rows = token_counts.document_token_counts(spark, small_dir).collect()
    assert sorted(map(tuple, rows)) == [(i, len(documents[i].encode()), len(ids), len(ids) > 1024)
                                        for i, ids in sorted(coded.items())]


def test_repeated_spans(spark, small_dir, documents):
    ids = sorted(documents)
    expected = [(i, size, removed, spans, _sha(kept)) for i, (kept, size, removed, spans) in
                zip(ids, plain_removal([documents[i].encode() for i in ids]))]
    assert sorted(map(tuple, repeated_spans.document_repeated_spans(spark, small_dir).collect())) == expected


def test_language_scores(spark, small_dir, documents):
    tokens = {i: [*_words(text), ""] for i, text in documents.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in documents}
    counts = Counter(token for i, own in tokens.items() if not held_out[i] for token in own)
    total, scale = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    rows = suffix_tree_lm.document_language_scores(spark, small_dir).collect()
    assert len(rows) == len(documents)
    for row in rows:
        own = tokens[row["doc_id"]]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            held_out[row["doc_id"]], len(own), sum(token in counts for token in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / scale) for t in own), abs=1e-6)


@pytest.mark.parametrize("job, folds, fold", [(toxicity.document_toxicity, 4, 2), (quality_rules.document_quality, 5, 0)])
def test_classified_documents(spark, small_dir, documents, job, folds, fold):
    rows = job(spark, small_dir).collect()
    assert {row["doc_id"] for row in rows} == set(documents) and len(rows) == len(documents)
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % folds == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.3)


def test_near_duplicate_vectors(spark, small_dir):
    given = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    ids = [row["vec_id"] for row in given]
    units = np.array([row["embedding"] for row in given], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = np.einsum("ik,jk->ij", units, units) >= 0.9
    np.fill_diagonal(near, False)
    lowest = _reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    found = {row["vec_id"]: row for row in embedding_dedup.embedding_near_duplicates(spark, small_dir).collect()}
    links = sum(row["n_links"] for row in found.values())
    assert set(found) == set(ids) and 0.9 * near.sum() <= links <= near.sum()
    assert all(row["n_links"] <= near[at].sum() for at, row in enumerate(map(found.get, ids)))
    assert all(row["component_id"] >= lowest[i] and row["kept"] == (row["component_id"] == i) for i, row in found.items())


def test_whole_benchmark_items_are_reported(spark, small_dir, documents):
    items = {row["item_id"]: row["text"] for row in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    held = {(i, item) for i, text in documents.items() for item, passage in items.items()
            if passage and len(passage.split()) >= 8 and passage in text}
    found = {(row["doc_id"], row["item_id"]) for row in template_leaks.document_leaks(spark, small_dir).collect()}
    assert held <= found
