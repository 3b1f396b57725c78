"""Additive bias models fitted over a whole grid of shrinkage values at once.

The model, with ``n`` the training rows of a key value and ``lambda`` >= 0::

    mu          = mean(rating)
    effect_1[k] = sum(rating - mu)                          / (n + lambda)
    effect_2[k] = sum(rating - mu - effect_1)               / (n + lambda)
    ...
    prediction  = mu + effect_1 + effect_2 + ...

Effects are fitted in one pass in the order given; each depends on the ones
before it.  Instead of refitting per lambda, every effect is stored as an
``array<double>`` with one entry per grid value, so a grid of any size costs one
scan of the training rows per effect and one scan of the scoring rows:

* each stage joins the earlier effect tables (small, one row per key value;
  adaptive execution broadcasts them when they are small enough and otherwise
  splits skewed keys in a sort-merge join),
* computes the residual at every grid position as plain columns, and
* aggregates one ``sum`` per position with map-side partial aggregation, so a
  key holding a third of all rows costs no more than any other.  For the key
  with the most values, partial sums would be nearly as many as the rows and
  far wider: there the rows themselves are shuffled, before the sums are made.

Keys compare exactly and NULL is a key value of its own (null-safe joins and
groups).  A missing label makes ``mu`` NULL, and NULL propagates to every
effect and score rather than silently scoring a subset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.session import materialize


@dataclass(frozen=True)
class EffectKey:
    """One effect of the model: a short name, the key column and the value name.

    ``small`` marks keys with a bounded number of values (release years, genre
    strings), whose effects can be fitted together from one pass (see
    :func:`fit_bias_model`).  ``many`` marks the key with the most values: its
    table is the least likely to be broadcast and is joined first.
    """

    name: str
    column: str
    value_name: str
    small: bool = False
    many: bool = False


MOVIE = EffectKey("movie", "movieId", "b_i")
USER = EffectKey("user", "userId", "b_u", many=True)
YEAR = EffectKey("year", "year", "b_y", small=True)
GENRES = EffectKey("genres", "genres", "b_g", small=True)

FOUR_EFFECTS = (MOVIE, USER, YEAR, GENRES)

# An effect table with at most so many fitted numbers is sent whole to every executor (128 MB).
MAX_SENT = 2**24

# The shrinkage grids of the analysis: 0, 1, ..., 10 and 0, 0.25, ..., 10.
MAIN_GRID = tuple(float(i) for i in range(11))
FINE_GRID = tuple(i * 0.25 for i in range(41))


def check_lambdas(lambdas: Sequence[float]) -> tuple[float, ...]:
    grid = tuple(float(x) for x in lambdas)
    if not grid:
        raise ValueError("the lambda grid is empty")
    for value in grid:
        if math.isnan(value) or value < 0:
            raise ValueError(f"lambda must be >= 0, got {value}")
    return grid


@dataclass
class BiasModel:
    """``mu`` plus one table per effect: ``(key, n, effect array<double>)``."""

    mu: float | None
    n_rows: int
    lambdas: tuple[float, ...]
    keys: tuple[EffectKey, ...]
    tables: tuple[DataFrame, ...]
    label: str = "rating"

    def lambda_index(self, lam: float) -> int:
        for i, value in enumerate(self.lambdas):
            if value == float(lam):
                return i
        raise ValueError(f"lambda {lam} is not in the fitted grid {self.lambdas}")

    def effect_table(self, key: EffectKey | str, lam: float | None = None) -> DataFrame:
        """The fitted values of one effect at one lambda: ``(key, n, value_name)``."""
        idx = self._key_index(key)
        spec = self.keys[idx]
        pos = 0 if lam is None else self.lambda_index(lam)
        return self.tables[idx].select(
            F.col(spec.column), F.col("n"), F.col("effect")[pos].alias(spec.value_name))

    def long_table(self, lam: float | None = None, with_mu: bool = False) -> DataFrame:
        """All effects at one lambda as ``(effect, key text, n, value)`` rows."""
        pos = 0 if lam is None else self.lambda_index(lam)
        parts = [
            table.select(F.lit(spec.name).alias("effect"),
                         F.col(spec.column).cast("string").alias("key"),
                         F.col("n").cast("bigint").alias("n"),
                         F.col("effect")[pos].alias("value"))
            for spec, table in zip(self.keys, self.tables)
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        if with_mu:
            spark = out.sparkSession
            mu_row = spark.range(1).select(
                F.lit("mu").alias("effect"), F.lit(None).cast("string").alias("key"),
                F.lit(self.n_rows).cast("bigint").alias("n"),
                F.lit(self.mu).cast("double").alias("value"))
            out = mu_row.unionByName(out)
        return out

    def _key_index(self, key: EffectKey | str) -> int:
        for i, spec in enumerate(self.keys):
            if spec == key or spec.name == key or spec.column == key or spec.value_name == key:
                return i
        raise KeyError(key)


def global_mean(df: DataFrame, label: str = "rating") -> tuple[float | None, int]:
    """``(mu, n)`` of a label column; ``mu`` is NULL when any label is NULL."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count(label).alias("n_label"),
                 F.avg(label).alias("mu")).first()
    mu = row["mu"] if row["n_label"] == row["n"] else None
    return mu, int(row["n"])


def _mu_col(mu: float | None) -> Column:
    return F.lit(mu).cast("double")


def attach_effect_arrays(rows: DataFrame, keys: Sequence[EffectKey],
                         tables: Sequence[DataFrame], prefix: str = "_eff") -> DataFrame:
    """Left-join each effect table on its key (NULL matches NULL), adding array columns.

    The table that may need a shuffle comes first, while the rows are still narrow.
    """
    out = rows
    for j, (spec, table) in sorted(enumerate(zip(keys, tables)), key=lambda step: not step[1][0].many):
        right = table.select(F.col(spec.column).alias("_k"), F.col("effect").alias(f"{prefix}{j}"))
        out = out.join(right, out[spec.column].eqNullSafe(right["_k"]), "left").drop("_k")
    return out


def _prediction_at(mu: float | None, n_effects: int, pos: int, prefix: str = "_eff") -> Column:
    pred = _mu_col(mu)
    for j in range(n_effects):
        pred = pred + F.col(f"{prefix}{j}")[pos]
    return pred


def fit_bias_model(train: DataFrame, keys: Sequence[EffectKey] = FOUR_EFFECTS,
                   lambdas: Sequence[float] = (0.0,), label: str = "rating",
                   checkpoint: bool = True) -> BiasModel:
    """Fit the sequential additive bias model for every lambda of the grid.

    ``train`` needs the label and every key column.  Each effect table is
    checkpointed (when ``checkpoint``) so that later stages read a small
    materialized table instead of re-running the earlier aggregations.
    """
    grid = check_lambdas(lambdas)
    keys = tuple(keys)
    if not keys:
        mu, n_rows = global_mean(train, label)
        return BiasModel(mu=mu, n_rows=n_rows, lambdas=grid, keys=keys, tables=(), label=label)
    base = train.select(label, *dict.fromkeys(k.column for k in keys))
    # The first effect needs no per-row mu: sum(rating - mu) = s - n * mu per key,
    # so one pass yields both the first effect's sums and, from their totals, mu.
    first = keys[0]
    sums = base.groupBy(first.column).agg(F.count(F.lit(1)).alias("n"),
                                          F.count(label).alias("_n_ok"),
                                          F.sum(label).alias("_s"))
    if checkpoint:
        sums = materialize(sums, "effect-sums")
    totals = sums.agg(F.sum("n").alias("n"), F.sum("_n_ok").alias("n_ok"),
                      F.sum("_s").alias("s"), F.count(F.lit(1)).alias("keys")).first()
    n_rows = int(totals["n"] or 0)
    mu = totals["s"] / n_rows if n_rows and totals["n_ok"] == n_rows else None
    mu_col = _mu_col(mu)
    first_effect = F.array(*[
        F.when(F.col("_n_ok") == F.col("n"),
               (F.col("_s") - F.col("n") * mu_col) / (F.col("n") + F.lit(lam)))
        for lam in grid
    ])
    tables: list[DataFrame] = [sums.select(F.col(first.column), F.col("n"),
                                           first_effect.alias("effect"))]
    sent = not first.many and totals["keys"] * len(grid) <= MAX_SENT
    if sent:
        tables[0] = F.broadcast(tables[0])
    tail_start = _shared_tail_start(keys)
    for idx, spec in enumerate(keys[1:tail_start], start=1):
        rows = base
        if spec.many and sent and idx == 1:
            rows = base.select(label, first.column, spec.column).repartition(spec.column)
        joined = attach_effect_arrays(rows, keys[:idx], tables)
        residuals = []
        for pos in range(len(grid)):
            residuals.append(F.col(label) - _prediction_at(mu, idx, pos))
        aggs = [F.count(F.lit(1)).alias("n"), F.count(residuals[0]).alias("_n_ok")]
        aggs += [F.sum(r).alias(f"_s{pos}") for pos, r in enumerate(residuals)]
        stats = joined.groupBy(spec.column).agg(*aggs)
        effect = F.array(*[
            F.when(F.col("_n_ok") == F.col("n"), F.col(f"_s{pos}") / (F.col("n") + F.lit(lam)))
            for pos, lam in enumerate(grid)
        ])
        table = stats.select(F.col(spec.column), F.col("n"), effect.alias("effect"))
        if checkpoint:
            table = materialize(table, f"effect-{spec.name}")
        tables.append(table)
    if tail_start < len(keys):
        tables += _fit_shared_tail(base, keys, tables, tail_start, mu, grid, label)
    return BiasModel(mu=mu, n_rows=n_rows, lambdas=grid, keys=keys, tables=tuple(tables),
                     label=label)


def _shared_tail_start(keys: Sequence[EffectKey]) -> int:
    """Index where a run of two or more small-keyed effects ends the model, else ``len(keys)``."""
    start = len(keys)
    while start > 1 and keys[start - 1].small:
        start -= 1
    return start if len(keys) - start >= 2 else len(keys)


def _fit_shared_tail(base: DataFrame, keys: tuple[EffectKey, ...], tables: list[DataFrame],
                     start: int, mu: float | None, grid: tuple[float, ...], label: str) -> list[DataFrame]:
    """Fit the small-keyed effects ``keys[start:]`` from one pass over the rows.

    One aggregation by all the tail's key columns, in a single scan (and a single
    join with the large earlier effect tables), sums ``rating - mu - (effects
    before the tail)``.  Its cells, one per combination of release year and genre
    string, are few enough for the Spark driver, where each effect is fitted and
    taken off the cells before the next one.
    """
    tail = keys[start:]
    joined = attach_effect_arrays(base, keys[:start], tables)
    cells = joined.groupBy(*[k.column for k in tail]).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(label) - _prediction_at(mu, start, pos)).alias(f"_s{pos}") for pos in range(len(grid))]).collect()
    n = np.array([row["n"] for row in cells], np.float64)
    left = np.array([[row[f"_s{pos}"] for pos in range(len(grid))] for row in cells], np.float64).reshape(-1, len(grid))
    fitted: list[DataFrame] = []
    for spec in tail:
        places: dict = {}
        codes = np.array([places.setdefault(row[spec.column], len(places)) for row in cells], np.int64)
        sums, counts = np.zeros((len(places), len(grid))), np.bincount(codes, n, len(places))
        np.add.at(sums, codes, left)
        effects = sums / (counts[:, None] + np.array(grid))
        left = left - n[:, None] * effects[codes]
        # Without a mean (a rating is missing) no effect is known.
        rows = [(key, int(count), [None] * len(grid) if mu is None else effect.tolist())
                for key, count, effect in zip(places, counts, effects)]
        kind = base.schema[spec.column].dataType.simpleString()
        fitted.append(base.sparkSession.createDataFrame(rows, f"{spec.column} {kind}, n bigint, effect array<double>"))
    return fitted


def with_effect_values(model: BiasModel, rows: DataFrame, lam: float | None = None,
                       n_effects: int | None = None) -> DataFrame:
    """Add each effect's value at one lambda (``b_i``, ``b_u``, ...); NULL when unseen."""
    k = len(model.keys) if n_effects is None else n_effects
    pos = 0 if lam is None else model.lambda_index(lam)
    joined = attach_effect_arrays(rows, model.keys[:k], model.tables[:k])
    for j, spec in enumerate(model.keys[:k]):
        joined = joined.withColumn(spec.value_name, F.col(f"_eff{j}")[pos])
    return joined.drop(*[f"_eff{j}" for j in range(k)])


def predict(model: BiasModel, rows: DataFrame, lam: float | None = None,
            n_effects: int | None = None, output: str = "prediction") -> DataFrame:
    """Add the unclipped prediction ``mu + effects``; NULL if any key value is unseen."""
    k = len(model.keys) if n_effects is None else n_effects
    pos = 0 if lam is None else model.lambda_index(lam)
    joined = attach_effect_arrays(rows, model.keys[:k], model.tables[:k])
    joined = joined.withColumn(output, _prediction_at(model.mu, k, pos))
    return joined.drop(*[f"_eff{j}" for j in range(k)])


def score_grid(model: BiasModel, validation: DataFrame,
               n_effects: Sequence[int] | None = None,
               lambdas: Sequence[float] | None = None,
               by: str | None = None) -> DataFrame:
    """Validation RMSE for each number of leading effects and each lambda, in one pass.

    Returns ``(n_effects int, lambda double, rmse double, n bigint)``, ``n`` being
    the number of scored rows, per value of the optional segment column ``by``.
    ``n_effects = 0`` is the mean-only model.  An RMSE is NULL when any
    prediction or label is NULL.
    """
    sizes = tuple(range(len(model.keys) + 1)) if n_effects is None else tuple(n_effects)
    grid = model.lambdas if lambdas is None else tuple(lambdas)
    return score_cells(model, validation, [(size, lam) for size in sizes for lam in grid], by)


def score_cells(model: BiasModel, validation: DataFrame, cells: Sequence[tuple[int, float]],
                by: str | None = None) -> DataFrame:
    """As :func:`score_grid` for chosen ``(number of effects, lambda)`` cells."""
    placed = [(size, lam, model.lambda_index(lam) if size else 0) for size, lam in cells]
    most = max(size for size, _ in cells)
    segment = [by] if by else []
    joined = attach_effect_arrays(validation.select(*segment, model.label, *dict.fromkeys(
        s.column for s in model.keys[:most])), model.keys[:most], model.tables[:most])
    error = {(size, pos): F.col(model.label) - _prediction_at(model.mu, size, pos) for size, _, pos in placed}
    # An effect is missing at every lambda or at none, so one count per size finds missing predictions.
    first = {size: (size, pos) for size, pos in reversed(error)}
    stats = joined.groupBy(*segment).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(error[cell]).alias(f"_c_{size}") for size, cell in first.items()],
        *[F.sum(e * e).alias(f"_s_{size}_{pos}") for (size, pos), e in error.items()])
    scored = []
    for size, lam, pos in placed:
        rmse = F.when((F.col(f"_c_{size}") == F.col("_n")) & (F.col("_n") > 0),
                      F.sqrt(F.col(f"_s_{size}_{pos}") / F.col("_n")))
        scored.append(F.struct(F.lit(size).alias("n_effects"), F.lit(float(lam)).alias("lambda"),
                               rmse.alias("rmse"), F.col("_n").alias("n")))
    return stats.select(*segment, F.inline(F.array(*scored)))


def best_lambda(curve: DataFrame, lambda_col: str = "lambda", rmse_col: str = "rmse") -> DataFrame:
    """The grid point with the lowest RMSE; the smaller lambda wins a tie.

    NULL and NaN scores are skipped; no row when every score is missing.
    """
    scored = curve.filter(F.col(rmse_col).isNotNull() & ~F.isnan(F.col(rmse_col)))
    return (scored.orderBy(F.col(rmse_col).asc(), F.col(lambda_col).asc()).limit(1)
            .select(F.col(lambda_col).cast("double").alias("lambda"),
                    F.col(rmse_col).cast("double").alias("rmse")))


# Types of the key columns when a saved model is read back (keys are stored as text).
KEY_TYPES = {"movieId": "bigint", "userId": "bigint", "year": "int", "genres": "string"}


def model_from_long_table(long: DataFrame, keys: Sequence[EffectKey] = FOUR_EFFECTS,
                          label: str = "rating") -> BiasModel:
    """Rebuild a one-lambda model from its ``(effect, key, n, value)`` table.

    The inverse of :meth:`BiasModel.long_table` with ``with_mu=True``: ``mu``
    comes from the ``'mu'`` row, each effect table from its rows with the key
    cast back to the key column's type.
    """
    mu_row = long.filter(F.col("effect") == "mu").select("n", "value").first()
    if mu_row is None:
        raise ValueError("the model table has no 'mu' row")
    tables = []
    for spec in keys:
        rows = long.filter(F.col("effect") == spec.name)
        tables.append(rows.select(
            F.col("key").cast(KEY_TYPES.get(spec.column, "string")).alias(spec.column),
            F.col("n").cast("bigint").alias("n"), F.array(F.col("value")).alias("effect")))
    return BiasModel(mu=mu_row["value"], n_rows=int(mu_row["n"]), lambdas=(0.0,),
                     keys=tuple(keys), tables=tuple(tables), label=label)
