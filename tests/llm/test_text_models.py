"""Toxicity, quality and language-model scores: held-out accuracy and brute-force versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratingkit.llm import quality_rules, suffix_tree_lm, toxicity

# Made-up stand-ins for insults; no real text.
INSULTS = ("zorgle", "blatfink", "grumwit")


@pytest.fixture(scope="module")
def labelled(spark, make_docs, prose):
    """Made-up texts: every fifth holds an insult, every third is shouted symbols."""
    texts, rows = [], []
    for i in range(1, 1501):
        words = prose(i, 60).split()
        if i % 5 == 0:
            words.insert(random.Random(i).randrange(60), INSULTS[i % 3])
        text = " ".join(words)
        texts.append(text.upper().replace(" ", "### ") if i % 3 == 0 else text)
        rows.append((i, int(i % 5 == 0), int(i % 3 != 0)))
    return make_docs(texts), spark.createDataFrame(rows, "doc_id long, toxic int, quality int")


def test_toxicity_on_held_out_texts(labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels.where("doc_id <= 1200"))
    assert len(model[0]) < toxicity.COORDINATES / 100
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [i for i in scores if i > 1200]
    right = sum((scores[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in held_out)
    assert right / len(held_out) > 0.95
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < toxicity.THRESHOLD}
    without_ids = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert toxicity.drop_toxic(without_ids, model).count() == kept.count()


def test_toxicity_of_odd_texts(labelled, make_docs, spark):
    docs, labels = labelled
    odd = make_docs([None, "", "word " * 200_000])
    scores = [r.score for r in toxicity.score_toxicity(odd, toxicity.fit_toxicity(docs, labels)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    unlabelled = labels.selectExpr("doc_id", "CAST(NULL AS INT) AS toxic")
    nothing = toxicity.fit_toxicity(docs, unlabelled)
    assert {r.score for r in toxicity.score_toxicity(odd, nothing).collect()} == {0.5}
    assert toxicity.score_toxicity(make_docs([]), nothing).count() == 0


def test_quality_on_held_out_texts(labelled, make_docs):
    docs, labels = labelled
    measured = quality_rules.text_statistics(docs)
    score = quality_rules.fit_rules(measured, labels.where("doc_id <= 1200"))
    scored = measured.where("doc_id > 1200").select("doc_id", score.alias("score")).collect()
    right = sum((r.score >= quality_rules.THRESHOLD) == (r.doc_id % 3 != 0) for r in scored)
    assert right / len(scored) > 0.95
    odd = quality_rules.text_statistics(make_docs([None, "", "a\n" * 100_000]))
    assert all(0 <= r.score <= 1 for r in odd.select(score.alias("score")).collect())
    one_kind = quality_rules.fit_rules(measured, labels.where("quality = 1"))
    assert {r.score for r in odd.select(one_kind.alias("score")).collect()} == {0.5}


def test_rules_are_read_from_a_forest_description():
    description = """Tree 0 (weight 1.0):
    If (feature 2 <= 0.5)
     If (feature 0 <= 3.0)
      Predict: 0.0
     Else (feature 0 > 3.0)
      Predict: 1.0
    Else (feature 2 > 0.5)
     Predict: 0.0"""
    low, high = ("upper", True, 0.5), ("upper", False, 0.5)
    assert quality_rules.tree_rules(description) == sorted(
        [(low,), (high,), (("log_bytes", True, 3.0), low), (("log_bytes", False, 3.0), low)])


def test_base_score_counts_and_model(make_docs, prose):
    pattern = "der hund und die katze "
    texts = [None, "", "  ", pattern * 60, (pattern * 50).upper(), prose(1, 400), prose(1, 400), "unseen " * 3]
    tokens = [(t or "").lower().split() + [""] for t in texts]
    counts = Counter(w for words in tokens[:7] for w in words)
    total, distinct = sum(counts.values()), len(counts)
    rows = suffix_tree_lm.score_texts(make_docs(texts), F.col("doc_id") <= 7).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = tokens[row.doc_id - 1]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert row.base_score == pytest.approx(base, abs=1e-6)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
    scores = {r.doc_id: r for r in rows}
    assert scores[4].score > scores[4].base_score + 50  # the pattern is predictable from its context


def _plain_tree(training, depth):
    """The suffix tree by its definition, in dictionaries; returns the probability of a word after a history."""
    counts = Counter(w for words in training for w in words)
    total, distinct = sum(counts.values()), len(counts)
    seen = {}
    for words in training:
        for at, word in enumerate(words):
            for length in range(1, depth + 1):
                if at >= length:
                    seen.setdefault(words[at - length:at], Counter())[word] += 1
    nodes = {}

    def probability(word, history):
        for length in range(min(depth, len(history)), 0, -1):
            node = nodes.get(history[len(history) - length:])
            if node:
                stored, rest = node
                return stored[word] if word in stored else rest * probability(word, history[len(history) - length + 1:])
        return (counts[word] + 0.5) / (total + 0.5 * (distinct + 1))

    for context in sorted(seen, key=len):
        size = sum(seen[context].values())
        own = {word: (n - 0.5) / size for word, n in seen[context].items() if n >= suffix_tree_lm.MIN_PAIR}
        if size < suffix_tree_lm.MIN_CONTEXT or not own:
            continue
        below = {word: probability(word, context[1:]) for word in own}
        left, left_below = 1 - sum(own.values()), 1 - sum(below.values())
        gain = sum(p * math.log(p / below[word]) for word, p in own.items()) + left * math.log(left / left_below)
        if size * gain > 0.5 * len(own) * math.log(total):
            nodes[context] = own, left / left_below
    return probability, nodes, counts


def _sentences(seed, n, variants=1):
    """Made-up text whose next word mostly follows from the first, second or third word before it."""
    picker, order = random.Random(seed), 1 + seed % 3
    letters = ("abcd", "efgh", "ijkl")[seed % 3]
    words = list(letters[:3])
    for _ in range(n):
        place = (letters.index(words[-order][0]) + 1) % 4 if picker.random() < 0.8 else picker.randrange(4)
        words.append(letters[place] + (str(picker.randrange(variants)) if variants > 1 else ""))
    return " ".join(words)


@pytest.mark.parametrize("task_tokens", [4_000_000, 700])
def test_scores_equal_a_plain_tree(make_docs, monkeypatch, task_tokens):
    monkeypatch.setattr(suffix_tree_lm, "TASK_TOKENS", task_tokens)
    monkeypatch.setattr(suffix_tree_lm, "MIN_CONTEXT", 10)
    monkeypatch.setattr(suffix_tree_lm, "MIN_PAIR", 3)
    texts = [_sentences(n, 150) for n in range(40)] + [None, "", "new words here", "a " * 300]
    tokens = [tuple((text or "").lower().split()) + ("",) for text in texts]
    probability, nodes, counts = _plain_tree(tokens[5:40], 3)
    assert {len(context) for context in nodes} == {1, 2, 3}
    rows = suffix_tree_lm.score_texts(make_docs(texts).repartition(5), F.col("doc_id").between(6, 40)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = tokens[row.doc_id - 1]
        expected = sum(math.log10(probability(word, words[:at])) for at, word in enumerate(words))
        assert row.score == pytest.approx(expected, abs=1e-6)
    for history in ((), *list(nodes)[::7]):
        unseen = probability("never seen", history)
        assert sum(probability(word, history) for word in counts) + unseen == pytest.approx(1, abs=1e-9)


def test_more_text_keeps_more_contexts(spark, make_docs):
    sizes = []
    for count in (20, 200):
        work = suffix_tree_lm.WorkTables(spark, "test")
        texts = suffix_tree_lm.utf8_texts_of(make_docs([_sentences(n, 200, variants=5) for n in range(count)]))
        vocabulary, _ = suffix_tree_lm.learn_vocabulary(texts, work)
        coded = suffix_tree_lm.coded_texts(texts.withColumn("learn", F.lit(True)), vocabulary)
        levels, _ = suffix_tree_lm.learn_tree(coded, vocabulary, work)
        sizes.append([level.where("node").select("context").distinct().count() for level in levels])
    assert all(more >= few for few, more in zip(*sizes)) and sum(sizes[1]) > 2 * sum(sizes[0])


def test_nothing_to_learn_from(make_docs):
    rows = suffix_tree_lm.score_texts(make_docs(["a b"]), F.lit(False)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows] == [(3, 0, 0, 0.0)]
    assert suffix_tree_lm.score_texts(make_docs([]), F.lit(True)).count() == 0
