"""Text scores from a probabilistic suffix tree learned from the corpus.

The tree's root holds the frequency of every token.  A context of one to
:data:`DEPTH` preceding words becomes a node where its next-word distribution
diverges from that of its longest shorter suffix by more than the cost of storing
it.  A text is scored word by word from the longest suffix of the preceding words
that is a node: a next word stored there has its discounted relative frequency,
any other gets the node's remaining mass in proportion to the shorter context.
Each distribution sums to one.

A context needs :data:`MIN_CONTEXT` occurrences and a stored next word
:data:`MIN_PAIR`, whatever the size of the corpus, so a larger corpus gives a
larger tree.  The tree is never held in one place.  Each level is a table of
counted word sequences, grown by joins with the level below.  To score, the
contexts of all texts and the nodes meet in tasks by the last word of the context;
a word that is very frequent gets several tasks, each with its nodes.  Only the
list of words above a millionth of all tokens is broadcast, at most a million
entries; rarer words are predicted by their frequency alone, which is looked up by
a join.

Tokens are words with A-Z in lower case, then one end token per text.  Defined
results: a NULL, empty or blank text is its end token alone; very long texts are
handled like others, piece by piece; with no text to learn from every token has
base probability one (score 0); repeated rows count each time and score alike;
other columns are ignored; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.tables import WorkTables, fold_of, map_batches, utf8_texts_of

DEPTH = 3
TOKEN_SHARE = 1e-6  # of all tokens; more frequent words may stand in contexts and be stored at nodes
MIN_CONTEXT = 32
MIN_PAIR = 4
DISCOUNT = 0.5
ID_BITS = 20  # holds 1 / TOKEN_SHARE word ids, and three of them fit a long
FILTER_SLOTS = 134_217_689  # a prime; 16 MB of bits
WORD_GROUPS = 32  # contexts are dealt by last word to so many groups, more for very large corpora
GROUP_TOKENS = 40_000_000
TASK_TOKENS = 4_000_000
CHUNK_TOKENS = 400_000
END = xxhash.xxh64_intdigest(b"")
Batches = Iterator[pa.RecordBatch]


@dataclass
class Vocabulary:
    """The frequent tokens with their counts; a token's id is its place in the list."""

    total: int  # training tokens
    distinct: int
    tokens: np.ndarray  # hashes, sorted
    counts: np.ndarray

    def __post_init__(self) -> None:
        self.scale = self.total + 0.5 * (self.distinct + 1)
        self.base = np.log10((self.counts + 0.5) / self.scale)

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        """The id of each token, or -1."""
        return _find(self.tokens, hashes)


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in a sorted array, or -1."""
    if not len(sorted_values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return np.where(sorted_values[at] == wanted, at, -1)


def _hashed(texts: pa.Array) -> Iterator[np.ndarray]:
    """Token hashes of each text."""
    digest = xxhash.xxh64_intdigest
    for text in texts:
        yield np.array([*map(digest, text.as_py().lower().split()), END], np.uint64).view(np.int64)


def _token_counts(batches: Batches) -> Batches:
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts)], names=["token", "n"])

    for batch in batches:
        for hashes in _hashed(batch.column("text")):
            held.append(hashes)
            size += len(hashes)
            if size >= CHUNK_TOKENS * 5:
                yield summed()
                held, size = [], 0
    if held:
        yield summed()


def learn_vocabulary(texts: DataFrame, work: WorkTables) -> tuple[Vocabulary, DataFrame]:
    """The frequent tokens of ``(doc_id, text binary)`` rows, and the table ``(token, n)`` of all tokens."""
    counted = map_batches(texts.select("text"), _token_counts, "token long, n long")
    table = work.write(counted.groupBy("token").agg(F.sum("n").alias("n")), "vocabulary")
    total, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = table.where(F.col("n") >= TOKEN_SHARE * total).toPandas().sort_values("token")  # 1 / TOKEN_SHARE
    return Vocabulary(total, distinct, frequent["token"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)), table


def _coded(batches: Batches, vocabulary: Vocabulary) -> Batches:
    """Texts as word ids, with the sums over their frequent tokens and the hashes of the others."""
    for batch in batches:
        columns: list[list] = [[], [], [], [], []]
        for hashes in _hashed(batch.column("text")):
            ids = vocabulary.ids_of(hashes)
            listed = ids >= 0
            values = (ids.astype(np.int32), len(ids), int(listed.sum()), float(vocabulary.base[ids[listed]].sum()),
                      hashes[~listed])
            for column, value in zip(columns, values):
                column.append(value)
        kinds = [pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("learn"), *map(pa.array, columns, kinds)],
            names=["doc_id", "learn", "ids", "n_tokens", "n_known", "base_score", "rare"])


_CODED = "doc_id long, learn boolean, ids array<int>, n_tokens long, n_known long, base_score double, rare array<long>"


def _sequences(lists: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its id, the packed ``length`` ids before it (-1 where one is missing or rare), and its text's place."""
    lengths = lists.value_lengths().to_numpy()
    ids = lists.flatten().to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(lengths)), lengths)
    position = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    packed, known = np.zeros(len(ids), np.int64), position >= length
    for back in range(length, 0, -1):
        word = np.concatenate((np.full(min(back, len(ids)), -1), ids[:-back]))
        known &= word >= 0
        packed = packed << ID_BITS | np.maximum(word, 0)
    return ids, np.where(known, packed, -1), text


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Some texts at a time, of about :data:`CHUNK_TOKENS` tokens, to keep the arrays over them small."""
    tokens = len(batch.column("ids").flatten())
    step = max(1, len(batch) * CHUNK_TOKENS // max(1, tokens))
    for at in range(0, len(batch), step):
        yield batch.slice(at, step)


def _pair_counts(batches: Batches, length: int, possible: np.ndarray | None) -> Batches:
    """Counts of each frequent word after each context that may be frequent enough."""
    for batch in batches:
        found = []
        for part in _slices(batch):
            ids, context, _ = _sequences(part.column("ids"), length)
            at = np.flatnonzero((context >= 0) & (ids >= 0))
            if possible is not None:
                at = at[_is_possible(possible, context[at])]
            found.append((context[at], ids[at].astype(np.int32)))
        context, ids = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int32))
        if length < 3:  # context and next word fit one number, which sorts faster
            pairs = np.sort(context << ID_BITS | ids)
            context, ids = pairs >> ID_BITS, (pairs & ((1 << ID_BITS) - 1)).astype(np.int32)
        else:
            order = np.lexsort((ids, context))
            context, ids = context[order], ids[order]
        first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (ids[1:] != ids[:-1]))[:len(ids)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(context[first]), pa.array(ids[first]), pa.array(np.diff(np.append(first, len(ids))))],
            names=["context", "next", "n"])


def _is_possible(filter_: np.ndarray, context: np.ndarray) -> np.ndarray:
    slot = context % FILTER_SLOTS
    return filter_[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def _bits_of(contexts: DataFrame) -> np.ndarray:
    """A filter of fixed size that holds every given context."""
    slot = F.col("context") % FILTER_SLOTS
    found = contexts.groupBy(F.shiftright(slot, 3).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), (slot % 8).cast("int"))).alias("bits")).toPandas()
    filter_ = np.zeros((FILTER_SLOTS >> 3) + 1, np.uint8)
    filter_[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return filter_


def _suffix(length: int) -> Column:
    """A context of ``length`` words without its first word."""
    return F.col("context").bitwiseAND(F.lit((1 << ID_BITS * (length - 1)) - 1))


def grow_level(counted: DataFrame, sizes: DataFrame, shorter: DataFrame, length: int, total: int) -> DataFrame:
    """``(context, next, n, p, base, node, rest)``: the counted pairs of one context length.

    ``sizes`` has the number of occurrences of each context, ``shorter`` the
    probability ``p`` of each next word after the context's suffix.  ``node``
    tells whether the context diverges enough from it to be one; ``p`` is the
    next word's probability after the context in the tree as grown so far.
    """
    below = shorter.select(F.col("context").alias("suffix"), "next", F.col("p").alias("below"), "base")
    own = (F.col("n") - DISCOUNT) / F.col("size")
    pairs = (counted.join(sizes, "context").withColumns({"suffix": _suffix(length), "own": own})
             .join(below, ["suffix", "next"]))
    left, left_below = (F.greatest(1 - F.sum(name), F.lit(1e-12)) for name in ("own", "below"))
    gain = F.sum(F.col("own") * F.log(F.col("own") / F.col("below"))) + left * F.log(left / left_below)
    nodes = pairs.groupBy("context").agg(
        (F.max("size") * gain > 0.5 * F.count("*") * float(np.log(max(total, 2)))).alias("node"),
        (left / left_below).alias("rest"))
    return pairs.join(nodes, "context").select(
        "context", "next", "n", F.when(F.col("node"), F.col("own")).otherwise(F.col("below")).alias("p"),
        "base", "node", "rest")


def coded_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, text binary, learn)`` rows as word ids, see :func:`_coded`."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    return map_batches(texts, lambda it: _coded(it, shared.value), _CODED)


def learn_tree(coded: DataFrame, vocabulary: Vocabulary, work: WorkTables,
               depth: int = DEPTH) -> tuple[list[DataFrame], list[np.ndarray]]:
    """The levels of the tree, as tables of :func:`grow_level`, from the ``ids`` of coded texts.

    Also returns, for each length above one, a filter of the contexts that occur often enough.
    """
    spark = coded.sparkSession
    words = spark.createDataFrame(pa.table({"next": pa.array(np.arange(len(vocabulary.counts)), pa.int32()),
                                            "size": pa.array(vocabulary.counts)}))
    end = int(vocabulary.ids_of(np.array([END], np.uint64).view(np.int64))[0])
    base = (F.col("size") + 0.5) / float(vocabulary.scale)
    below = words.select(F.lit(0).cast("long").alias("context"), "next", base.alias("p"), base.alias("base"))
    sizes = words.select(F.col("next").cast("long").alias("context"), "size").where(F.col("size") >= MIN_CONTEXT)
    possible, levels, filters = None, [], []
    for length in range(1, depth + 1):
        bits = spark.sparkContext.broadcast(possible)
        counts = map_batches(coded, lambda it, length=length, bits=bits: _pair_counts(it, length, bits.value),
                             "context long, next int, n long")
        counted = work.write(counts.groupBy("context", "next").agg(F.sum("n").alias("n"))
                             .where(F.col("n") >= MIN_PAIR), "counted")
        levels.append(work.write(grow_level(counted, sizes, below, length, vocabulary.total), "level"))
        # A longer context is one counted here with its next word, if frequent enough itself.
        below = levels[-1]
        sizes = below.where((F.col("n") >= MIN_CONTEXT) & (F.col("next") != end)).select(
            F.shiftleft("context", ID_BITS).bitwiseOR(F.col("next").cast("long")).alias("context"),
            F.col("n").alias("size"))
        if length < depth:
            possible = _bits_of(sizes)
            filters.append(possible)
    return levels, filters


@dataclass
class Tasks:
    """Which tasks score the contexts that end in a word: several where the word is very frequent."""

    first: np.ndarray  # first task of each group of words
    count: np.ndarray

    @classmethod
    def for_tokens(cls, vocabulary: Vocabulary, tokens: int) -> Tasks:
        groups = max(WORD_GROUPS, tokens // GROUP_TOKENS)
        counts = np.bincount(np.arange(len(vocabulary.counts)) % groups, vocabulary.counts, groups)
        share = counts * (tokens / max(1, vocabulary.total))
        count = np.maximum(1, np.round(share / TASK_TOKENS)).astype(np.int64)
        return cls(np.cumsum(count) - count, count)

    @property
    def total(self) -> int:
        return int(self.count.sum())


_MET = "task int, kind int, context long, next int, log double, contexts binary, words binary, rows binary"
_MET_KINDS = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.float64(), pa.binary(), pa.binary(), pa.binary()]
_MET_NAMES = [part.split()[0] for part in _MET.split(", ")]


def _placed(batches: Batches, tasks: Tasks, filters: list[np.ndarray]) -> Batches:
    """The longest possible context of every token, packed for the tasks that score them."""
    for turn, batch in enumerate(part for batch in batches for part in _slices(batch)):
        lists, rows = batch.column("ids"), batch.column("row").to_numpy()
        ids, last, text = _sequences(lists, 1)
        packed = last.copy()
        for length, filter_ in enumerate(filters, 2):
            longer = _sequences(lists, length)[1]
            fits = (longer >= 0) & _is_possible(filter_, np.maximum(longer, 0))
            packed = np.where(fits, longer | (length - 1) << ID_BITS * 3, packed)
        at = np.flatnonzero(last >= 0)
        group = last[at] % len(tasks.first)
        task = tasks.first[group] + turn % tasks.count[group]
        order = np.argsort(task, kind="stable")
        at, task = at[order], task[order]
        edges = np.flatnonzero(np.append(True, task[1:] != task[:-1])[:len(task)])
        out = [(int(task[a]), 9, None, None, None, packed[at[a:b]].tobytes(), ids[at[a:b]].astype(np.int32).tobytes(),
                rows[text[at[a:b]]].tobytes()) for a, b in zip(edges, [*edges[1:], len(task)])]
        columns = list(zip(*out)) or [[]] * len(_MET_KINDS)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _MET_KINDS)], names=_MET_NAMES)


class _Level:
    """The nodes of one context length in a task, and the next words stored at them."""

    def __init__(self, context: np.ndarray, word: np.ndarray, log: np.ndarray):
        node = word < 0
        order = np.argsort(context[node])
        self.contexts, self.rest = context[node][order], log[node][order]
        pairs = _find(self.contexts, context[~node]) << ID_BITS | word[~node]
        order = np.argsort(pairs)
        self.pairs, self.logs = pairs[order], log[~node][order]


def _gains(levels: list[_Level], packed: np.ndarray, words: np.ndarray) -> np.ndarray:
    """By how much each context changes the log10 probability of its next word from its base."""
    known, context = packed >> ID_BITS * 3, packed & ((1 << ID_BITS * 3) - 1)
    logs, open_ = np.zeros(len(words)), np.ones(len(words), bool)
    for length in range(len(levels), 0, -1):
        level = levels[length - 1]
        at = np.flatnonzero(open_ & (known >= length - 1))
        node = _find(level.contexts, context[at] & ((1 << ID_BITS * length) - 1))
        at, node = at[node >= 0], node[node >= 0]
        pair = np.where(words[at] >= 0, _find(level.pairs, node << ID_BITS | np.maximum(words[at], 0)), -1)
        stored = pair >= 0
        logs[at[stored]] += level.logs[pair[stored]]
        open_[at[stored]] = False
        logs[at[~stored]] += level.rest[node[~stored]]
    return logs


def _scored(batches: Batches, depth: int) -> Batches:
    """Read a task's nodes, then score the contexts that follow them."""
    task, model, levels = None, [], None
    for batch in batches:
        tasks, kinds = batch.column("task").to_numpy(), batch.column("kind").to_numpy()
        start = 0
        while start < len(tasks):
            if tasks[start] != task:
                task, model, levels = tasks[start], [], None
            same = tasks[start:] == task
            stop = start + int(np.argmin(same)) if not same.all() else len(tasks)
            nodes = start + int(np.searchsorted(kinds[start:stop], 9))
            if nodes > start:
                part = batch.slice(start, nodes - start)
                model.append([part.column(name).to_numpy() for name in ("kind", "context", "next", "log")])
            for at in range(nodes, stop):
                if levels is None:
                    kind, *rest = map(np.concatenate, zip(*model)) if model else [np.zeros(0, np.int64)] * 4
                    levels = [_Level(*(column[kind == length] for column in rest)) for length in range(1, depth + 1)]
                packed, words, rows = (np.frombuffer(batch.column(name)[at].as_py(), size) for name, size in
                                       (("contexts", np.int64), ("words", np.int32), ("rows", np.int64)))
                texts, place = np.unique(rows, return_inverse=True)
                sums = np.bincount(place, _gains(levels, packed, words.astype(np.int64)), len(texts))
                yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array(sums)], names=["row", "gain"])
            start = stop


def _context_gains(coded: DataFrame, levels: list[DataFrame], filters: list[np.ndarray], vocabulary: Vocabulary,
                   tokens: int) -> DataFrame:
    """``(row, gain)``: what its contexts add to the base score of each text."""
    tasks, depth = Tasks.for_tokens(vocabulary, tokens), len(levels)
    shared = coded.sparkSession.sparkContext.broadcast(filters)
    contexts = map_batches(coded.select("row", "ids"), lambda it: _placed(it, tasks, shared.value), _MET)
    group = F.col("context").bitwiseAND(F.lit((1 << ID_BITS) - 1)) % len(tasks.first) + 1
    first, count = (F.element_at(F.lit(array), group.cast("int")) for array in (tasks.first, tasks.count))
    met = contexts
    for length, level in enumerate(levels, 1):
        nodes = level.where("node")
        stored = nodes.select("context", "next", F.log10(F.col("p") / F.col("base")).alias("log"))
        rest = nodes.select("context", F.lit(-1).alias("next"), F.log10("rest").alias("log")).distinct()
        rows = stored.union(rest).withColumn("task", F.explode(F.sequence(first, first + count - 1)))
        missing = F.lit(None).cast("binary")
        met = met.union(rows.select(F.col("task").cast("int"), F.lit(length), "context", "next", "log",
                                    missing, missing, missing))
    dealt = met.repartitionById(tasks.total, "task").sortWithinPartitions("task", "kind")
    return map_batches(dealt, lambda it: _scored(it, depth), "row long, gain double")


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                depth: int = DEPTH) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` of every row of ``docs``.

    The tree is learned from the rows for which ``learn`` is true, with contexts
    of up to ``depth`` (at most three) words.  ``base_score`` is the text's log10
    probability by token frequencies alone.
    """
    work = WorkTables(docs.sparkSession, "suffix-tree")
    texts = utf8_texts_of(docs.withColumn("__learn", F.coalesce(learn, F.lit(False))), id_col, text_col, "__learn") \
        .withColumnRenamed("__learn", "learn")
    vocabulary, table = learn_vocabulary(texts.where("learn"), work)
    coded = work.write(coded_texts(texts, vocabulary).withColumn("row", F.monotonically_increasing_id()), "coded")
    levels, filters = learn_tree(coded.where("learn").select("ids"), vocabulary, work, depth)
    tokens = coded.agg(F.sum("n_tokens")).first()[0] or 0
    gains = _context_gains(coded, levels, filters, vocabulary, tokens).groupBy("row").agg(F.sum("gain").alias("gain"))
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(vocabulary.scale)))
    rare = coded.select("row", F.explode("rare").alias("token")).join(table, "token", "left").groupBy("row").agg(
        F.sum(log).alias("rare_score"), F.count("n").alias("rare_known"))
    base = F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))
    return coded.drop("rare", "ids", "learn").join(rare, "row", "left").join(gains, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.coalesce("gain", F.lit(0.0))).alias("score"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document; a fifth of the ids is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_texts(docs, fold_of("doc_id", 5) != 1)
    return scored.select("doc_id", (fold_of("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
