"""Chunk fingerprints: stable boundaries, containment and the comparison with the next document."""

from __future__ import annotations

import hashlib

from ratingkit.llm.content_chunks import (LONGEST, PIECE, SHORTEST, chunk_ends, chunk_lengths, compare_with_edits,
                                          containment, document_containment, document_fingerprints)


def test_chunks_cover_the_text_within_their_bounds(prose):
    for text in ("", "a", "x" * 5000, prose(1, 3000), "新しい文書" * 400):
        data = text.encode()
        ends = [0, *chunk_ends(data)]
        sizes = [b - a for a, b in zip(ends, ends[1:])]
        assert ends[-1] == len(data) and all(SHORTEST <= size <= LONGEST for size in sizes[:-1])


def test_an_insertion_moves_only_near_boundaries(prose):
    text = prose(2, 2000)
    changed = text[:5000] + " something new " + text[5000:]
    assert containment(chunk_lengths(text), chunk_lengths(changed)) > 0.97
    assert containment(chunk_lengths(text), chunk_lengths(prose(3, 2000))) < 0.1


def test_pieces_of_a_long_text_join_without_a_seam(prose):
    tail = prose(4, 3000).encode()
    long_text = (prose(5, 200_000)[:PIECE - 5000]).encode() + tail * 3
    ends = {end - len(long_text) for end in chunk_ends(long_text)}
    alone = {end - len(tail) for end in chunk_ends(tail)}
    assert len(long_text) > PIECE and len(alone - ends) < 5


def test_comparison_with_the_next_document(spark, make_docs, prose):
    texts = [prose(n, 1 + n * 7 % 200) for n in range(60)] + ["", None, "é" * 9, prose(3, 22), prose(3, 22)]
    docs = make_docs(texts, first_id=5).union(make_docs(["no id"]).selectExpr("NULL", "text", "score", "row", "token"))
    order = sorted(((5 + n, text or "") for n, text in enumerate(texts)), reverse=True) + [(None, "no id")]
    for ranges in (1, 7, 500):
        rows = {row["doc_id"]: row for row in compare_with_edits(docs.repartition(3), ranges=ranges).collect()}
        assert len(rows) == len(order)
        for at, (doc_id, text) in enumerate(order):
            following = order[(at + 1) % len(order)][1]
            half = len(text) // 2
            edited = text[:len(text) - half] + following[:half]
            row, own = rows[doc_id], chunk_lengths(text)
            assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert row["near_edited"] == containment(own, chunk_lengths(edited))
            assert row["near_next"] == containment(own, chunk_lengths(following))


def test_repeated_ids_and_tiny_tables(spark, make_docs):
    docs = make_docs(["same text " * 9] * 2).selectExpr("1 doc_id", "text")
    assert [row["near_next"] for row in compare_with_edits(docs, ranges=4).collect()] == [1.0, 1.0]
    assert [row["near_next"] for row in compare_with_edits(docs.limit(1)).collect()] == [1.0]
    assert compare_with_edits(docs.where("doc_id > 1")).collect() == []
    prints = [row["chunks"] for row in document_fingerprints(docs).collect()]
    assert prints[0] == prints[1] and sum(chunk["length"] for chunk in prints[0]) == 90


def test_half_replaced_documents_keep_about_half(spark, small_dir):
    rows = [row for row in document_containment(spark, small_dir).collect() if row["n_chars"] > 1000]
    assert rows and 0.4 < sum(row["near_edited"] for row in rows) / len(rows) < 0.6
    prints = {}
    for row in rows:
        assert prints.setdefault(row["fingerprint"], row["n_chars"]) == row["n_chars"]
