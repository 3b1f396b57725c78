"""SimHash and embedding near-duplicates, and connected components, against brute force."""

from __future__ import annotations

import numpy as np
import xxhash

from ratingkit.llm import embedding_dedup, simhash_dedup
from ratingkit.llm.components import connected_components
from ratingkit.llm.tables import WorkTables


def smallest_reachable(nodes, links):
    """Component of each node by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), WorkTables(spark, "test"))
    nodes = {n for a, b in links for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == smallest_reachable(nodes, links)
    none = connected_components(spark.createDataFrame([], "a long, b long"), WorkTables(spark, "test"))
    assert none.count() == 0


def test_keys_bring_all_close_fingerprints_together(spark):
    random = np.random.default_rng(1)
    prints = random.integers(0, 2**64, 60, dtype=np.uint64)
    close = [p ^ np.uint64(sum(1 << int(b) for b in random.choice(64, random.integers(1, 4), replace=False)))
             for p in np.repeat(prints, 12)]
    every = np.unique(np.concatenate([prints, np.array(close, np.uint64)]))
    rows = spark.createDataFrame([(int(v),) for v in every.view(np.int64)], "print long")
    found = {(r.a, r.b) for r in simhash_dedup.linked_fingerprints(rows).collect()}
    signed = every.view(np.int64)
    expected = {tuple(sorted((int(signed[i]), int(signed[j])))) for i in range(len(every)) for j in range(i)
                if int(every[i] ^ every[j]).bit_count() <= 3}
    assert found == expected


def test_documents_match_brute_force(make_docs, prose):
    base = prose(1, 300)
    texts = [None, "", " \n", base, base.upper(), base + " end", base.replace("kasol", "x", 1), "one", "one two",
             prose(2, 40), prose(2, 40), "É É É", "a b c " * 30_000]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(prints, links)
    for row in simhash_dedup.near_duplicate_components(make_docs(texts)).collect():
        assert row.print & (2**64 - 1) == prints[row.doc_id]
        assert row.component_id == expected[row.doc_id]
    kept = simhash_dedup.keep_one_per_group(make_docs(texts))
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert kept.columns == make_docs([]).columns


def test_no_documents(make_docs):
    assert simhash_dedup.near_duplicate_components(make_docs([])).count() == 0


def plain_links(vectors):
    usable = {i: np.array(v, float) for i, v in vectors.items()
              if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)}
    return [(a, b) for a in usable for b in usable if a < b and len(usable[a]) == len(usable[b])
            and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.9]


def test_vectors_match_brute_force(spark, monkeypatch):
    random = np.random.default_rng(2)
    centre = random.standard_normal(16)
    vectors = {i: (centre + 0.01 * random.standard_normal(16)).tolist() for i in range(40)}
    vectors |= {i: random.standard_normal(16).tolist() for i in range(40, 80)}
    vectors |= {80: vectors[41], 81: vectors[41], 82: None, 83: [0.0] * 16, 84: [float("nan")] * 16, 85: [],
                86: [1.0, None], 87: [1.0, 2.0], 88: [2.0, 4.0], 89: [float("inf")] * 16}
    links = plain_links(vectors)
    component = smallest_reachable(vectors, links)
    rows = spark.createDataFrame([(i, v, "own") for i, v in vectors.items()],
                                 "vec_id long, embedding array<double>, links string")
    degree = {i: sum(i in link for link in links) for i in vectors}
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(rows).collect()}
    assert found == {i: (degree[i], component[i]) for i in vectors}
    assert embedding_dedup.near_duplicate_vectors(rows.limit(0)).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 8)
    random = np.random.default_rng(3)
    centre = random.standard_normal(16)
    rows = [(i, (centre + 0.01 * random.standard_normal(16)).tolist()) for i in range(50)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(49, 0)}


def test_recall_at_the_threshold():
    random = np.random.default_rng(4)
    a = embedding_dedup.unit_rows(random.standard_normal((4000, 64)))
    b = random.standard_normal((4000, 64))
    b = embedding_dedup.unit_rows(b - (a * b).sum(axis=1, keepdims=True) * a)
    at_threshold = 0.9 * a + np.sqrt(1 - 0.81) * b
    met = (embedding_dedup.bucket_keys(a) == embedding_dedup.bucket_keys(at_threshold)).any(axis=1)
    assert met.mean() >= 0.9
