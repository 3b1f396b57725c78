"""Repeated-span removal against a plain count of all windows, and the prefix-aware merge."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ratingkit.llm import repeated_spans
from ratingkit.llm.prefix_merge import common_prefix, front_code, merge_runs
from ratingkit.llm.tables import map_batches


def plain_removal(texts):
    windows = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - 199):
            if windows[text[i:i + 200]] > 1:
                covered[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, c in zip(text, covered) if not c)
        yield kept, len(text), sum(covered), len([r for r in bytes(covered).split(b"\0") if r])


def test_merge_keeps_order_and_shared_prefixes():
    picker = random.Random(2)
    for _ in range(300):
        runs = [sorted(bytes(picker.choice(b"ab") for _ in range(picker.randint(0, 6)))
                       for _ in range(picker.randint(0, 6))) for _ in range(picker.randint(1, 7))]
        merged = list(merge_runs([list(front_code(run)) for run in runs]))
        strings = [text for _, _, text in merged]
        assert strings == sorted(sum(runs, []))
        assert all(merged[i][1] == common_prefix(strings[i - 1], strings[i]) for i in range(1, len(merged)))


def test_ranges_hold_about_equal_numbers():
    picker = random.Random(4)
    anchors = [(bytes([a, b]), picker.choice((1, 2, 300, 600))) for a in range(40) for b in range(3)]
    ends = repeated_spans.range_ends(anchors, 12)
    sizes = Counter()
    for head, number in anchors:
        sizes[sum(end <= head for end in ends)] += number
    assert len(sizes) == 12 and max(sizes.values()) < 2 * sum(sizes.values()) / 12
    assert repeated_spans.range_ends([], 5) == [] and repeated_spans.range_ends([(b"a", 9)], 5) == []


def test_near_copies_are_dealt_to_all_ranges(spark, make_docs, prose, monkeypatch):
    """Copies that differ in one word each: few anchors, each with many distinct surroundings."""
    words = prose(8, 260).split()
    texts = [" ".join(words[:n % 250] + [f"word{n}"] + words[n % 250 + 1:]) for n in range(600)]
    sizes = []
    merged = repeated_spans._merged

    def noted(runs, function, schema):
        if function is merged:
            sizes.extend(row["count"] for row in runs.groupBy("part").count().collect())
        return map_batches(runs, function, schema)

    monkeypatch.setattr(repeated_spans, "map_batches", noted)
    monkeypatch.setattr(repeated_spans, "STRETCHES_PER_TASK", 200)
    kept = repeated_spans.remove_repeated_spans(make_docs(texts)).collect()
    assert len(kept) == 600 and len(sizes) > 2 and max(sizes) <= 2 * sum(sizes) / len(sizes)


@pytest.mark.parametrize("hot, per_task, block", [(20_000, 40_000, 1 << 18), (2, 40_000, 1 << 18), (20_000, 5, 300)])
def test_documents_match_brute_force(make_docs, prose, monkeypatch, hot, per_task, block):
    monkeypatch.setattr(repeated_spans, "HOT_STRETCHES", hot)
    monkeypatch.setattr(repeated_spans, "STRETCHES_PER_TASK", per_task)
    monkeypatch.setattr(repeated_spans, "BLOCK", block)
    passage = prose(1, 80)
    texts = [None, "", "short", passage[:199], passage[:200], "x" * 700, "ab" * 300 + prose(9, 50)]
    texts += [prose(i, 30) + passage[i * 7:] + prose(i + 50, 20) for i in range(12)]
    texts += [prose(70, 60) + "é" + prose(71, 60), prose(72, 9) + prose(71, 60), prose(73, 90), prose(73, 90)]
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
             for r in repeated_spans.remove_repeated_spans(make_docs(texts)).collect()}
    expected = plain_removal([(t or "").encode() for t in texts])
    assert found == {i: row for i, row in enumerate(expected, 1)}


def test_cut_texts_keep_their_other_columns(make_docs, prose):
    docs = make_docs([prose(1, 90) + "é", "é" + prose(1, 90), None])
    cut = repeated_spans.cut_repeats(docs)
    assert cut.columns == docs.columns
    assert {(r.doc_id, r.text, r.row) for r in cut.collect()} == {(1, "é", "own row"), (2, "é", "own row"),
                                                                  (3, "", "own row")}
    assert repeated_spans.cut_repeats(make_docs([])).count() == 0
