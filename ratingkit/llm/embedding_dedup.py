"""Near-duplicate embeddings through Euclidean p-stable hashing.

Between unit vectors a cosine of 0.9 is a distance of 0.447.  A table hashes a
vector by projecting it on random Gaussian directions and rounding each
projection to cells of a fixed width; near vectors share all cells of a table
far more often than distant ones.  Over 24 tables a pair at exactly the
threshold meets with probability 0.94, a closer one more surely.  Vectors that
share a bucket are compared by their exact cosine in double precision.

Pairs are never written out: the task that holds a bucket counts each vector's
partners and links it to one member of its group.  A pair that shares several
tables counts in the first of them.  Equal vectors are compared once and
weighted by their number.  A bucket larger than :data:`BLOCK` vectors is split
into blocks, and every pair of blocks becomes a task of its own.

Defined results: vectors that are NULL, empty, all zero, or hold a NULL or
non-finite component link with nothing, as do vectors of different lengths;
repeated vectors link with each other; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.components import connected_components
from ratingkit.llm.tables import WorkTables, map_batches

MIN_COSINE = 0.9
TABLES, PROJECTIONS, CELL = 24, 14, 2.5
BLOCK = 2048
SEED = 11


@lru_cache(maxsize=4)
def _directions(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Projection matrix, cell offsets and mixing factors for vectors of one length."""
    random = np.random.default_rng([SEED, length])
    columns = TABLES * PROJECTIONS
    return (random.standard_normal((length, columns)), random.uniform(0, CELL, columns),
            random.integers(1, 2**62, columns, dtype=np.int64) * 2 + 1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per row and table."""
    matrix, offsets, factors = _directions(vectors.shape[1])
    cells = np.floor((unit_rows(vectors) @ matrix + offsets) / CELL).astype(np.int64)
    mixed = (cells + 1_000) * factors
    mixed ^= mixed >> 31
    table = np.arange(TABLES, dtype=np.int64)
    return mixed.reshape(len(vectors), TABLES, PROJECTIONS).sum(axis=2) * TABLES + table


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().to_numpy()
        keys = np.empty((len(lengths), TABLES), np.int64)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            rows = vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), length)
            keys[at] = bucket_keys(rows)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, TABLES, dtype=np.int32)),
                                         pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "keys"])


def _linked(rows: list[tuple]) -> tuple[list[int], list[int], list[int]]:
    """Partners counted, and one link into its group, for each vector of one bucket task."""
    _, first_part, second_part, _, part, ids, weights, vectors, keys = map(list, zip(*rows))
    ids, weights, part = np.array(ids), np.array(weights), np.array(part)
    lengths = np.array([len(v) for v in vectors])
    if (lengths != lengths[0]).any():
        keep = lengths == lengths[0]  # only a collision of 64-bit keys brings lengths together
        rows_of = [[r for r, k in zip(rows, flags) if k] for flags in (keep, ~keep)]
        both = [_linked(r) for r in rows_of]
        return tuple(a + b for a, b in zip(*both))
    units, keys, table_key = unit_rows(np.array(vectors)), np.array(keys), rows[0][3]
    near = np.zeros((len(ids), len(ids)), bool)
    counts = np.zeros(len(ids), np.int64)
    for at in range(0, len(ids), 256):
        close = units[at:at + 256] @ units.T >= MIN_COSINE
        close[np.arange(len(close)), np.arange(at, at + len(close))] = False
        if first_part[0] != second_part[0]:
            close &= part[at:at + 256, None] != part[None, :]
        near[at:at + 256] = close
        a, b = np.nonzero(close)
        same = keys[a + at] == keys[b]
        first = keys[b, same.argmax(axis=1)] == table_key
        counts[at:at + 256] = np.bincount(a[first], weights[b[first]], len(close))
    roots, unseen = ids.copy(), np.ones(len(ids), bool)
    for start in np.argsort(ids):
        if not unseen[start]:
            continue
        frontier = np.array([start])
        while len(frontier):
            unseen[frontier] = False
            roots[frontier] = ids[start]
            frontier = np.flatnonzero(near[frontier].any(axis=0) & unseen)
    return ids.tolist(), counts.tolist(), roots.tolist()


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk rows sorted by bucket task and compare the vectors of each; a task has at most 2 blocks."""
    rows: list[tuple] = []

    def result() -> pa.RecordBatch:
        ids, counts, roots = _linked(rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts, pa.int64()),
                                           pa.array(roots, pa.int64())], names=["id", "links", "root"])

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("bucket", "low", "high", "bucket", "part", "id",
                                                              "weight")]
        vectors = [v.values.to_numpy() for v in batch.column("vector")]
        keys = [k.values.to_numpy() for k in batch.column("keys")]
        for row in zip(*columns, vectors, keys):
            if rows and row[:3] != rows[0][:3]:
                yield result()
                rows = []
            rows.append(row)
    if rows:
        yield result()


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row."""
    work = WorkTables(vectors.sparkSession, "vectors")
    given = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0)
    rows = given.withColumn("vector", F.when(usable, F.col("vector")))
    classes = (rows.where("vector IS NOT NULL").groupBy("vector")
               .agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")))
    hashed = work.write(map_batches(classes, _keyed, "vector array<double>, id long, weight long, keys array<long>"),
                        "hashed")
    members = hashed.select("id", F.explode("keys").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (members.join(shared, "bucket").withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    tasks = placed.select("id", "bucket", "part", F.least("part", "other").alias("low"),
                          F.greatest("part", "other").alias("high"))
    task = ["bucket", "low", "high"]
    ready = tasks.join(hashed, "id").repartition(*task).sortWithinPartitions(*task)
    found = work.write(map_batches(ready, _compared, "id long, links long, root long"), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), work)
    summary = classes.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    per_class = summary.select("vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                               F.coalesce("component", "id").alias("component_id"))
    return rows.join(per_class, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and component of every embedding, and whether it represents its component."""
    found = near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
