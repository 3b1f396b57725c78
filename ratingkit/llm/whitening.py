"""Whitening of vectors by shifted Cholesky QR.

The rows become integers, so means and deviations are exact.  The centred rows
``A`` are never stored.  Each pass solves them against the triangular factor
found so far and adds up their Gram matrix: a task sends one small matrix,
whatever number of rows it read.  The Cholesky factor of the Gram matrix joins
the composed factor ``R``; the first pass shifts the diagonal, which keeps the
factorization possible for rows that are almost dependent.  When the solved
rows are orthonormal, the singular values and vectors of ``R`` are those of
``A``, at full precision: the covariance, whose condition is the square of
theirs, is never decomposed.

The Spark driver holds matrices of ``dims`` x ``dims``, the vector length.

Defined results: vectors that are NULL, empty or hold a NULL or non-finite
component are left out, and so are those of a length other than the most
frequent one (the larger at a tie).  Repeated rows count each time.  Directions
in which the rows don't differ have no component, so equal rows, a single row
or an empty table give no components.  Scaled components beyond +-2**24 count
as that bound; a deviation that does not fit a long is NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.sharded_kmeans import finite, scaled_integers
from ratingkit.llm.tables import map_batches

Batches = Iterator[pa.RecordBatch]

COMPONENTS, SCALE, OFFSET = 32, 64, 1_000_000
PASSES = 8
SLICE = 4096
ROUNDING = np.finfo(np.float64).eps / 2


@dataclass
class Whitening:
    """A fitted whitening: row count, sums per dimension and one column per component."""
    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    scale: int = SCALE
    offset: int = OFFSET


def _integer_rows(batches: Batches, dims: int, scale: int, offset: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer rows, a bounded number at a time."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            part = batch.slice(at, SLICE)
            values = part.column("vector").flatten().to_numpy().reshape(-1, dims)
            yield part.column("id"), scaled_integers(values, scale) + offset


def _summed(rows: DataFrame, total_of: Callable[[Batches], np.ndarray], kind: str) -> list:
    """One flat array per task, added up position by position."""
    def totals(batches: Batches) -> Batches:
        total = total_of(batches)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)],
                                         names=["at", "total"])

    parts = map_batches(rows, totals, f"at int, total {kind}")
    return [total for _, total in sorted(parts.groupBy("at").agg(F.sum("total")).collect())]


def _gram(rows: DataFrame, n: int, sums: np.ndarray, right: np.ndarray, scale: int, offset: int) -> np.ndarray:
    """Gram matrix of the centred rows times ``right``."""
    dims, width = right.shape

    def total_of(batches: Batches) -> np.ndarray:
        total = np.zeros((width, width))
        for _, values in _integer_rows(batches, dims, scale, offset):
            solved = (n * values - sums) / n @ right
            total += solved.T @ solved
        return total.ravel()

    return np.array(_summed(rows, total_of, "double")).reshape(width, width)


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, int]:
    """``(id, vector)`` of the rows that can be whitened, and their length."""
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .where(finite("vector") & (F.size("vector") > 0)))
    lengths = rows.groupBy(F.size("vector").alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common["dims"] if common else 0
    return rows.where(F.size("vector") == dims), dims


def fit_whitening(rows: DataFrame, dims: int, components: int = COMPONENTS, scale: int = SCALE,
                  offset: int = OFFSET) -> Whitening:
    """Fit the leading components of rows from :func:`whole_vectors`."""
    def counted(batches: Batches) -> np.ndarray:
        total = np.zeros(dims + 1, np.int64)
        for _, values in _integer_rows(batches, dims, scale, offset):
            total += np.append(values.sum(axis=0), len(values))
        return total

    *sums, n = _summed(rows, counted, "long") if dims else [0]
    sums = np.array(sums, np.int64)
    factor = np.eye(dims)
    gram = _gram(rows, n, sums, factor, scale, offset) if n else np.zeros((dims, dims))
    size = np.trace(gram)
    if not size:
        return Whitening(n, sums, np.zeros((dims, 0)), np.zeros(0), scale, offset)
    safe = min(11 * (n * dims + dims * (dims + 1)) * ROUNDING, 1e-3)
    for done in range(PASSES):
        values, turns = np.linalg.eigh(gram)
        settled = np.abs(values - 1) < 1e-12 * dims
        if done and (settled | (values < ROUNDING * dims)).all():
            break  # orthonormal, but for directions in which the rows don't differ
        shift = safe * values[-1] if not done or values[0] < safe * values[-1] else 0.0
        factor = np.linalg.cholesky(gram + shift * np.eye(dims)).T @ factor
        gram = _gram(rows, n, sums, np.linalg.inv(factor), scale, offset)
    values, turns = np.linalg.eigh(gram)
    _, lengths, directions = np.linalg.svd(np.sqrt(np.maximum(values, 0))[:, None] * turns.T @ factor)
    kept = np.flatnonzero(lengths > lengths[0] * dims * 1e-12)[:components]
    directions = directions[kept].T
    signs = np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(kept))])
    variances = lengths ** 2 / n
    return Whitening(n, sums, directions * signs / np.sqrt(variances[kept]), variances[kept] / (size / n),
                     scale, offset)


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``(id, deviation, whitened)``: a row's exact squared deviation and its whitened components."""
    dims = len(model.sums)

    def project(batches: Batches) -> Batches:
        for ids, values in _integer_rows(batches, dims, model.scale, model.offset):
            gaps = model.n * values - model.sums
            if float(np.abs(gaps).max()) ** 2 * dims < 2**63:
                deviation = np.einsum("ij,ij->i", gaps, gaps).tolist()
            else:
                exact = [sum(gap * gap for gap in row) for row in gaps.tolist()]
                deviation = [total if total < 2**63 else None for total in exact]
            whitened = gaps / model.n @ model.projection
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(deviation, pa.int64()), pa.array(whitened.tolist(), pa.list_(pa.float64()))],
                names=["id", "deviation", "whitened"])

    return map_batches(rows, project, "id long, deviation long, whitened array<double>")


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened rows differs from the identity."""
    count = model.projection.shape[1]
    if not count:
        return 0.0
    covariance = _gram(rows, model.n, model.sums, model.projection, model.scale, model.offset) / model.n
    return float(np.abs(covariance - np.eye(count)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and whitening component, with how well the whitening fits."""
    rows, dims = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    model = fit_whitening(rows, dims)
    shares = F.lit(model.explained)
    return (whiten(rows, model)
            .select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", F.element_at(shares, F.col("at") + 1).alias("explained"),
                    F.lit(identity_error(rows, model)).alias("identity_error")))
