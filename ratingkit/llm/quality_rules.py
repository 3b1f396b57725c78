"""Text quality from a sparse ensemble of rules over simple statistics.

Each text is reduced to a dozen statistics (length, word lengths, shares of
character kinds, repetition).  A forest of shallow trees learns from labelled
rows; every path from a root to a node becomes a rule, a conjunction of
thresholds.  Lasso-penalised logistic regression over the rules keeps a few, and
those compile into one Spark column expression that scores any table of
statistics without Python.

Defined results: a NULL or empty text has all statistics zero and is scored like
any other; rows with a NULL label are not learned from; with labels of a single
kind, or none, every score is 0.5; repeated rows score alike; an empty table
gives an empty table.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.tables import WorkTables, fold_of, map_batches, utf8_texts_of

STATISTICS = ("log_bytes", "word_length", "upper", "digit", "symbol", "pause", "exclaim", "high_byte",
              "distinct_words", "line_length", "distinct_lines", "doubled_symbols")
TREES, DEPTH, PENALTY = 24, 3, 0.002
THRESHOLD = 0.3
BYTE_BLOCK = 1 << 20

# A rule is a conjunction of (statistic, is it at most the threshold, threshold).
Rule = tuple[tuple[str, bool, float], ...]

_PAUSES = b".,;:?'\"()-"
_SYMBOLS = bytes(set(string.punctuation.encode()) - set(_PAUSES) - set(b"!"))


def statistics(text: bytes) -> tuple[float, ...]:
    """The values of :data:`STATISTICS` for one UTF-8 text."""
    if not text:
        return (0.0,) * len(STATISTICS)
    data = np.frombuffer(text, np.uint8)
    counts, doubled = np.zeros(256, np.int64), 0
    is_symbol = np.zeros(256, bool)
    is_symbol[list(_SYMBOLS)] = True
    for at in range(0, len(data), BYTE_BLOCK):
        block = data[at:at + BYTE_BLOCK]
        counts += np.bincount(block, minlength=256)
        doubled += int((is_symbol[block[1:]] & (block[1:] == block[:-1])).sum())
    words, lines = text.split(), text.split(b"\n")
    size, upper, lower = len(text), int(counts[65:91].sum()), int(counts[97:123].sum())
    letters = sum(map(len, words))
    return (float(np.log1p(size)), letters / max(1, len(words)), upper / max(1, upper + lower),
            int(counts[48:58].sum()) / size, int(counts[list(_SYMBOLS)].sum()) / size,
            int(counts[list(_PAUSES)].sum()) / size, int(counts[33]) / size, int(counts[128:].sum()) / size,
            len(set(words)) / max(1, len(words)), size / len(lines), len(set(lines)) / len(lines), doubled / size)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([statistics(text) for text in batch.column("text").to_pylist()], np.float64)
        columns = values.reshape(-1, len(STATISTICS)).T
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                         names=["doc_id", *STATISTICS])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of every text."""
    return map_batches(utf8_texts_of(docs, id_col, text_col), _measured,
                       "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


_NODE = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def tree_rules(description: str) -> list[Rule]:
    """The rule of every node below a root in a forest's text description."""
    rules: set[Rule] = set()
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in description.splitlines():
        node = _NODE.match(line)
        if not node:
            continue
        indent, feature, sign, threshold = len(node[1]), int(node[2]), node[3], float(node[4])
        path = [step for step in path if step[0] < indent]
        path.append((indent, (STATISTICS[feature], sign == "<=", threshold)))
        rules.add(tuple(sorted({condition for _, condition in path})))
    return sorted(rules)


def rule_column(rule: Rule) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    held = F.lit(True)
    for name, at_most, threshold in rule:
        held = held & ((F.col(name) <= threshold) if at_most else (F.col(name) > threshold))
    return held.cast("double")


def fit_rules(measured: DataFrame, labels: DataFrame, label_col: str = "quality",
              id_col: str = "doc_id") -> Column:
    """The score column, learned from labelled rows of a table of statistics."""
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("label"))
    rows = measured.join(known, "doc_id")
    if len(rows.select("label").distinct().limit(2).collect()) < 2:
        return F.lit(0.5)
    inputs = VectorAssembler(inputCols=list(STATISTICS), outputCol="inputs").transform(rows)
    forest = RandomForestClassifier(featuresCol="inputs", numTrees=TREES, maxDepth=DEPTH, seed=7).fit(inputs)
    rules = tree_rules(forest.toDebugString)
    names = [f"rule_{i}" for i in range(len(rules))]
    ruled = rows.select("label", *(rule_column(rule).alias(name) for rule, name in zip(rules, names)))
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, maxIter=60)
    model = lasso.fit(VectorAssembler(inputCols=names, outputCol="rules").transform(ruled))
    total = F.lit(float(model.intercept))
    for weight, rule in zip(model.coefficients.toArray().tolist(), rules):
        if weight:
            total = total + F.lit(weight) * rule_column(rule)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    work = WorkTables(spark, "quality")
    measured = work.write(text_statistics(spark.read.parquet(f"{data_dir}/documents.parquet")), "statistics")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold_of("doc_id", 5) != 0)
    scored = measured.select("doc_id", fit_rules(measured, labels).alias("score"))
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
