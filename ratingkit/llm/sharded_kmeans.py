"""Centroid clustering of vectors that are split by dimension (Lloyd's rounds).

The components become integers, so every distance and centroid is exact.  The
vectors are written once in chunks, and each chunk in blocks of columns.  A
task reads the blocks of one group of columns and the same columns of the
centroids, never a whole vector or centroid.  It computes the part of each
squared distance that its columns add; the parts of a chunk are then summed
and the nearest centroid taken.  To move the centroids, each column block sums
its own columns per cluster.

The Spark driver holds the centroids: ``clusters`` x ``dims`` integers, which
both are parameters.  Everything else stays distributed, and a crowded cluster
is summed within every task before its sums are shuffled.

Defined results: vectors that are NULL, hold a NULL or non-finite component or
have another length are left out.  Repeated rows count each time; rows without
an id are clustered but never start a cluster before rows with one.  With fewer
vectors than clusters every vector starts one; an empty table gives an empty
table.  Scaled components beyond +-2**24 count as that bound, and a sum of
distances that does not fit a long is NULL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.tables import WorkTables, map_batches

Batches = Iterator[pa.RecordBatch]

CLUSTERS, ROUNDS, DIMS, SCALE = 16, 3, 64, 64
BLOCK_COLUMNS = 16
CHUNK_VALUES = 2**18
LARGEST = 2**24


def finite(vector: str, dims: int | None = None) -> Column:
    """Whether an ``array<double>`` column is whole: not NULL, every component finite, ``dims`` of them."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return whole & (F.size(vector) == dims) if dims else whole


def scaled_integers(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of double components, kept within +-2**24."""
    return np.clip(np.floor(values * float(scale)), -LARGEST, LARGEST).astype(np.int64)


def _chunked(batches: Batches, dims: int, columns: int, scale: int, chunk_rows: int) -> Batches:
    """Cut vectors into chunks, each written as its ids and one packed matrix per block of columns."""
    chunk = TaskContext.get().partitionId() << 33
    for batch in batches:
        values = scaled_integers(batch.column("vector").flatten().to_numpy(), scale).reshape(-1, dims)
        ids = batch.column("id")
        for at in range(0, len(values), chunk_rows):
            part = values[at:at + chunk_rows]
            blocks = range(0, dims, columns)
            packed = [part[:, first:first + columns].tobytes() for first in blocks]
            listed = ids.slice(at, chunk_rows).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk] * len(blocks), pa.int64()), pa.array(range(len(blocks)), pa.int32()),
                 pa.array(packed, pa.binary()),
                 pa.array([listed] + [None] * (len(blocks) - 1), pa.list_(pa.int64()))],
                names=["chunk", "block", "cells", "ids"])
            chunk += 1


def _partial_distances(batches: Batches, centroids: np.ndarray) -> Batches:
    """The part of every squared distance that one block of columns adds."""
    for batch in batches:
        parts = []
        for cells in batch.column("cells"):
            values = np.frombuffer(cells.as_py(), np.int64).reshape(-1, centroids.shape[1])
            distances = np.empty((len(values), len(centroids)), np.int64)
            for cluster, centroid in enumerate(centroids):
                gap = values - centroid
                distances[:, cluster] = np.einsum("ij,ij->i", gap, gap)
            parts.append(distances.tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(parts, pa.binary())],
                                         names=["chunk", "parts"])


def _nearest(batches: Batches, clusters: int) -> Batches:
    """Add up the parts of each chunk, which arrive sorted by chunk, and take the nearest centroid."""
    def result() -> pa.RecordBatch:
        distances = total.reshape(-1, clusters)
        nearest = distances.argmin(axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array([current], pa.int64()), pa.array([nearest.tolist()], pa.list_(pa.int32())),
             pa.array([distances.min(axis=1).tolist()], pa.list_(pa.int64()))],
            names=["chunk", "clusters", "distances"])

    current, total = None, None
    for batch in batches:
        for chunk, parts in zip(batch.column("chunk").to_pylist(), batch.column("parts")):
            added = np.frombuffer(parts.as_py(), np.int64)
            if chunk == current:
                total = total + added
                continue
            if current is not None:
                yield result()
            current, total = chunk, added
    if current is not None:
        yield result()


def _cluster_sums(batches: Batches, clusters: int, columns: int) -> Batches:
    """Per block of columns and cluster, one row of this task's sums and number of vectors."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells, chosen in zip(batch.column("block").to_pylist(), batch.column("cells"),
                                        batch.column("clusters")):
            chosen = chosen.values.to_numpy()
            values = np.frombuffer(cells.as_py(), np.int64).reshape(len(chosen), -1)
            total = sums.setdefault(block, np.zeros((clusters, columns + 1), np.int64))
            for cluster in np.unique(chosen):
                members = values[chosen == cluster]
                total[cluster, :members.shape[1]] += members.sum(axis=0)
                total[cluster, columns] += len(members)
    for block, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * clusters, pa.int32()), pa.array(range(clusters), pa.int32()),
             pa.array(total.tolist(), pa.list_(pa.int64()))], names=["block", "cluster", "sums"])


def _first_centroids(kept: DataFrame, clusters: int, seed: int, scale: int) -> np.ndarray:
    """The vectors whose hashed ids are smallest, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.select("vector", order.alias("place")).orderBy(F.asc_nulls_last("place"), "vector").limit(clusters)
    return np.array([scaled_integers(np.array(row["vector"]), scale) for row in first.collect()])


def _assigned(blocks: DataFrame, centroids: np.ndarray, columns: int) -> DataFrame:
    """``(chunk, clusters, distances)``: the nearest centroid of every vector of each chunk."""
    shards = []
    for block, first in enumerate(range(0, centroids.shape[1], columns)):
        own = centroids[:, first:first + columns]
        shards.append(map_batches(blocks.where(F.col("block") == block).select("chunk", "cells"),
                                  lambda it, own=own: _partial_distances(it, own), "chunk long, parts binary"))
    count = len(centroids)
    parts = reduce(DataFrame.union, shards).repartition("chunk").sortWithinPartitions("chunk")
    return map_batches(parts, lambda it: _nearest(it, count),
                       "chunk long, clusters array<int>, distances array<long>")


def _moved(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, columns: int) -> np.ndarray:
    """Every column block's new slice of the centroids; a cluster without vectors keeps its place."""
    count = len(centroids)
    members = blocks.select("chunk", "block", "cells").join(assigned.select("chunk", "clusters"), "chunk")
    sums = map_batches(members.select("block", "cells", "clusters"), lambda it: _cluster_sums(it, count, columns),
                       "block int, cluster int, sums array<long>")
    totals = (sums.select("block", "cluster", F.posexplode("sums").alias("column", "value"))
              .groupBy("block", "cluster", "column").agg(F.sum("value")).collect())  # clusters x dims rows
    sizes = {(block, cluster): total for block, cluster, column, total in totals if column == columns}
    moved = centroids.copy()
    for block, cluster, column, total in totals:
        at = block * columns + column
        if column < columns and at < moved.shape[1] and sizes[block, cluster]:
            moved[cluster, at] = total // sizes[block, cluster]
    return moved


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, dims: int = DIMS, scale: int = SCALE,
                    seed: int = 1, columns: int = BLOCK_COLUMNS,
                    chunk_rows: int | None = None) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of every whole vector, and the final centroids.

    ``columns`` is the width of a column block, ``chunk_rows`` the number of
    vectors handled together.
    """
    spark = vectors.sparkSession
    work = WorkTables(spark, "clusters")
    kept = (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector")).where(finite("vector", dims)))
    centroids = _first_centroids(kept, clusters, seed, scale)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    size = chunk_rows or max(1, CHUNK_VALUES // dims)
    blocks = work.write(map_batches(kept, lambda it: _chunked(it, dims, columns, scale, size),
                                    "chunk long, block int, cells binary, ids array<long>"), "blocks",
                        partition_by="block")
    for _ in range(rounds):
        assigned = work.write(_assigned(blocks, centroids, columns), "assigned")
        centroids = _moved(blocks, assigned, centroids, columns)
        work.drop("assigned")
    assigned = work.write(_assigned(blocks, centroids, columns), "assigned")
    ids = blocks.where("block = 0").select("chunk", "ids")
    rows = ids.join(assigned, "chunk").select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("v"))
    return rows.select(F.col("v.ids").alias("vec_id"), F.col("v.clusters").alias("cluster"),
                       F.col("v.distances").alias("distance")), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, squared distance, inertia and centroid digest of every embedding."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    exact = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = {cluster: int(total) for cluster, total in found.groupBy("cluster").agg(exact).collect()}

    def as_long(total: int) -> int | None:
        return total if total < 2**63 else None

    summary = [(cluster, as_long(total), as_long(sum(sums.values())),
                hashlib.sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
               for cluster, total in sums.items()]
    named = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
