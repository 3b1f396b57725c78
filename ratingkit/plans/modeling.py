"""Model jobs on the saved split: effects, predictions, tuning and comparison.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``train_snapshot`` and
``holdout_snapshot`` (and ``movies`` where a title is needed).  Training rows
``T`` are the saved train rows plus the held-out rows with an unseen movie or
user; validation rows ``V`` are the other held-out rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.functions.columns import release_year, rmse_agg
from ratingkit.operators.effects import (
    FINE_GRID,
    FOUR_EFFECTS,
    GENRES,
    MAIN_GRID,
    MOVIE,
    USER,
    YEAR,
    best_lambda,
    check_lambdas,
    fit_bias_model,
    global_mean,
    predict,
    score_cells,
    score_grid,
    with_effect_values,
)
from ratingkit.operators.joins import enrich_ratings
from ratingkit.operators.joint_effects import fit_joint_effects
from ratingkit.operators.profile import split_names
from ratingkit.operators.recommend import rank_candidates, top_unrated
from ratingkit.plans.common import ModelRows, snapshot_model_rows
from ratingkit.session import materialize, new_work_dir
from ratingkit.sources import ingest
from ratingkit.sources.tables import load_table

# Labels of the compared models, in the order they are fitted.
MODEL_LABELS = (
    "Mean",
    "movies",
    "movies users",
    "movies users years",
    "movies users years genres",
    "movies users years genres regular",
)

# The accuracy target a model should beat (validation RMSE).
RMSE_TARGET = 0.86490


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training mean for every validation rating; report mu, RMSE and n."""
    rows = snapshot_model_rows(spark, data_dir)
    mu, _ = global_mean(rows.train)
    mu_col = F.lit(mu).cast("double")
    return rows.validation.agg(mu_col.alias("mu"), rmse_agg("rating", mu_col).alias("rmse"),
                               F.count(F.lit(1)).alias("n"))


def _effect_of(spark: SparkSession, data_dir: str, keys, lam: float = 0.0) -> DataFrame:
    rows = snapshot_model_rows(spark, data_dir)
    model = fit_bias_model(rows.train, keys, [lam])
    return model.effect_table(keys[-1], lam)


def effect_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie effect ``b_i``: mean residual of each movie after the training mean."""
    return _effect_of(spark, data_dir, (MOVIE,))


def effect_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """User effect ``b_u``: mean residual of each user after the mean and movie effect."""
    return _effect_of(spark, data_dir, (MOVIE, USER))


def effect_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-year effect ``b_y`` after the mean, movie and user effects."""
    return _effect_of(spark, data_dir, (MOVIE, USER, YEAR))


def effect_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre effect ``b_g`` per whole genre string after the other three effects."""
    return _effect_of(spark, data_dir, FOUR_EFFECTS)


def effects_regularized(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """All four effects shrunk by one ``lam`` as ``(effect, key, n, value)`` rows."""
    check_lambdas([lam])
    rows = snapshot_model_rows(spark, data_dir)
    return fit_bias_model(rows.train, FOUR_EFFECTS, [lam]).long_table(lam)


def attach_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation rating with its fitted ``b_i``, ``b_u``, ``b_y`` and ``b_g``."""
    rows = snapshot_model_rows(spark, data_dir)
    model = fit_bias_model(rows.train, FOUR_EFFECTS, [0.0])
    out = with_effect_values(model, rows.validation)
    return out.select("userId", "movieId", "rating", "timestamp", "year", "genres",
                      "b_i", "b_u", "b_y", "b_g")


def predict_ratings(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Unclipped four-effect prediction for every validation rating."""
    rows = snapshot_model_rows(spark, data_dir)
    model = fit_bias_model(rows.train, FOUR_EFFECTS, [lam])
    return predict(model, rows.validation, lam).select(
        "userId", "movieId", "timestamp", "rating", "prediction")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the four-effect model at lambda 0, NULL if any prediction is."""
    rows = snapshot_model_rows(spark, data_dir)
    model = fit_bias_model(rows.train, FOUR_EFFECTS, [0.0])
    return score_grid(model, rows.validation, n_effects=[4]).select("rmse", "n")


def model_three_effects(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """Movie, user and release-year effects at a fixed lambda, scored by RMSE."""
    rows = snapshot_model_rows(spark, data_dir)
    model = fit_bias_model(rows.train, (MOVIE, USER, YEAR), [lam])
    return score_grid(model, rows.validation, n_effects=[3]).select("lambda", "rmse")


def sweep_model(spark: SparkSession, data_dir: str, keys=FOUR_EFFECTS, grid=MAIN_GRID):
    """The saved split's model rows and the effects fitted over a whole lambda grid."""
    rows = snapshot_model_rows(spark, data_dir)
    return rows, fit_bias_model(rows.train, keys, grid)


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the four-effect model for lambda 0, 1, ..., 10."""
    rows, model = sweep_model(spark, data_dir)
    return score_grid(model, rows.validation, n_effects=[4]).select("lambda", "rmse")


def lambda_sweep_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the movie-plus-user model for lambda 0 to 10 by 0.25."""
    rows, model = sweep_model(spark, data_dir, (MOVIE, USER), FINE_GRID)
    return score_grid(model, rows.validation, n_effects=[2]).select("lambda", "rmse")


def best_lambda_of_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lambda of the main sweep with the lowest RMSE (smaller on a tie)."""
    return best_lambda(lambda_sweep(spark, data_dir))


def final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-effect model at the best lambda of the sweep and its validation RMSE.

    The grid fit already contains the fit at every lambda of the grid, so the
    refit at the chosen lambda is read from it.  The score is optimistic: the
    same validation rows chose the lambda.
    """
    return best_lambda_of_sweep(spark, data_dir)


def final_model_effects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``mu`` and the four effect tables at the best lambda, then read them back.

    The model is written as one ``(effect, key, n, value)`` table partitioned by
    ``effect`` below ``out_dir`` (default: a fresh folder in the work root).
    """
    rows, model = sweep_model(spark, data_dir)
    curve = score_grid(model, rows.validation, n_effects=[4])
    best = best_lambda(curve).first()
    if best is None:
        raise ValueError("no lambda of the grid has a validation score")
    target = out_dir or new_work_dir(spark, "final-model")
    path = os.path.join(target, "model")
    model.long_table(best["lambda"], with_mu=True).write.mode("overwrite") \
        .partitionBy("effect").parquet(path)
    back = spark.read.parquet(path)
    return back.select("effect", "key", "n", "value")


def joint_effects_model(spark: SparkSession, data_dir: str, lam: float = 5.0,
                        out_dir: str | None = None) -> DataFrame:
    """Fit the four effects together by regularized least squares and write the model.

    The written table has the form of :func:`final_model_effects`, so
    :func:`score_with_saved_model` scores new rows with it.
    """
    fit = fit_joint_effects(snapshot_model_rows(spark, data_dir).train, lam)
    path = os.path.join(out_dir or new_work_dir(spark, "joint-model"), "model")
    fit.effects.write.mode("overwrite").partitionBy("effect").parquet(path)
    return spark.read.parquet(path).select("effect", "key", "n", "value")


def score_with_saved_model(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """Predict ``rows`` with a model written by :func:`final_model_effects`.

    The saved table holds one lambda, so the predictions equal those of the
    fit at the chosen lambda; unseen key values give NULL predictions.
    """
    from ratingkit.operators.effects import model_from_long_table

    model = model_from_long_table(spark.read.parquet(model_path))
    return predict(model, rows)


def score_rating_deliveries(spark: SparkSession, data_dir: str, model_path: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Predict newly delivered ratings with the saved final model, without refitting it.

    ``model_path`` names a model written by :func:`final_model_effects`; without
    one the final model is fitted on the saved split and written first.  Valid
    delivery lines get title and genres from the catalogue and a prediction,
    NULL where the model does not know a key value; rejected lines go to the
    quarantine.  Returns the scored table read back.
    """
    base = out_dir or new_work_dir(spark, "scored-deliveries")
    if model_path is None:
        final_model_effects(spark, data_dir, base)
        model_path = os.path.join(base, "model")
    lines = load_table(spark, data_dir, "rating_lines")
    scored, quarantine = ingest.output_paths(base, "scored_ratings", "quarantine")
    ingest.rejected_rating_lines(lines).write.mode("overwrite").parquet(quarantine)
    rows = enrich_ratings(ingest.valid_rating_lines(lines), load_table(spark, data_dir, "movies"))
    predicted = score_with_saved_model(spark, model_path, rows.withColumn("year", release_year("title")))
    predicted.select("source", "line_no", "userId", "movieId", "rating", "prediction") \
        .write.mode("overwrite").parquet(scored)
    return spark.read.parquet(scored)


def comparison_from_model(model, validation: DataFrame) -> DataFrame:
    """Six labelled RMSEs: the nested models at lambda 0, then the tuned four-effect model.

    One scoring pass yields the smaller models at lambda 0 and the full one at
    every lambda; these few cells are gathered and the six rows built from them.
    """
    first = model.lambdas[0]
    full = len(model.keys)
    wanted = [*[(size, first) for size in range(full)], *[(full, lam) for lam in model.lambdas]]
    cells = score_cells(model, validation, wanted).collect()
    nested = {r["n_effects"]: r["rmse"] for r in cells if r["lambda"] == first}
    rows = [(k + 1, MODEL_LABELS[k], nested.get(k)) for k in range(full + 1)]
    tuned = [r for r in cells if r["n_effects"] == full and r["rmse"] is not None
             and r["rmse"] == r["rmse"]]
    best = min(tuned, key=lambda r: (r["rmse"], r["lambda"]))["rmse"] if tuned else None
    rows.append((full + 2, MODEL_LABELS[-1], best))
    spark = validation.sparkSession
    return spark.createDataFrame(rows, "step int, model string, rmse double")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the mean, +movie, +user, +year, +genres and the tuned model."""
    rows, model = sweep_model(spark, data_dir)
    return comparison_from_model(model, rows.validation).orderBy("step")


def rmse_target_check(spark: SparkSession, data_dir: str,
                      threshold: float = RMSE_TARGET) -> DataFrame:
    """Whether each compared model's validation RMSE beats ``threshold``."""
    compared = model_comparison(spark, data_dir)
    return compared.withColumn("beats_target", F.col("rmse") < F.lit(threshold))


def snapshot_lambda_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the saved split: three effects at lambda 1, then the four-effect sweep.

    One grid fit serves both: the first three effects of the four-effect fit at
    lambda 1 are exactly the three-effect model at lambda 1.
    """
    rows, model = sweep_model(spark, data_dir)
    scores = score_grid(model, rows.validation, n_effects=[3, 4])
    three = scores.filter((F.col("n_effects") == 3) & (F.col("lambda") == 1.0)).select(
        F.lit("movies users years").alias("model"), "lambda", "rmse")
    four = scores.filter(F.col("n_effects") == 4).select(
        F.lit("movies users years genres").alias("model"), "lambda", "rmse")
    return three.unionByName(four)


def top_movies_by_effect(spark: SparkSession, data_dir: str, lam: float = 5.0,
                         k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest regularized movie effect, with titles."""
    rows = snapshot_model_rows(spark, data_dir)
    model = fit_bias_model(rows.train, (MOVIE,), [lam])
    top = (model.effect_table(MOVIE, lam)
           .orderBy(F.col("b_i").desc(), F.col("movieId").asc()).limit(k))
    movies = load_table(spark, data_dir, "movies").select("movieId", "title")
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("b_i").desc(), F.col("movieId").asc())))
    return ranked.join(movies, "movieId", "left").select(
        F.col("rank").cast("int"), "movieId", "title", F.col("n").cast("bigint"), "b_i")


def top_picks(rows: ModelRows, catalogue: DataFrame, lam: float, k: int,
              users: DataFrame | None = None) -> DataFrame:
    """``(userId, rank, movieId, prediction)`` of each user's best-predicted unrated movies.

    ``users`` (one ``userId`` per row) restricts the job to those users; by
    default every training user gets a list.
    """
    model = fit_bias_model(rows.train, FOUR_EFFECTS, [lam])
    cand = catalogue.withColumn("year", release_year("title")).select("movieId", "year", "genres")
    for spec in (MOVIE, YEAR, GENRES):
        table = model.effect_table(spec, lam).drop("n")
        cand = cand.join(table, cand[spec.column].eqNullSafe(table[spec.column]), "inner") \
            .drop(table[spec.column])
    cand = cand.filter(F.col("b_i").isNotNull() & F.col("b_y").isNotNull() & F.col("b_g").isNotNull())
    ranked = rank_candidates(cand.select(
        "movieId", (F.col("b_i") + F.col("b_y") + F.col("b_g")).alias("score")))
    listed = model.effect_table(USER, lam).select("userId", "b_u")
    rated = rows.train
    if users is not None:
        listed, rated = listed.join(users, "userId", "left_semi"), rated.join(users, "userId", "left_semi")
    picks = top_unrated(listed, rated, ranked, k=k)
    mu = F.lit(model.mu).cast("double")
    return picks.select("userId", F.col("rank").cast("int"), "movieId",
                        (mu + F.col("b_u") + F.col("score")).alias("prediction"))


def recommend_for_users(spark: SparkSession, data_dir: str, lam: float = 5.0,
                        k: int = 10) -> DataFrame:
    """Per training user, the ``k`` best-predicted catalogue movies it has not rated."""
    return top_picks(snapshot_model_rows(spark, data_dir), load_table(spark, data_dir, "movies"), lam, k)


def holdout_tuned_model(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Tune lambda on one half of the validation rows and score it on the other half.

    Choosing lambda on the rows the score is reported on makes that score
    optimistic.  Here the validation rows are split by the seeded stratified
    hold-out (half per rating stratum): lambda is picked on the tuning half and
    the four-effect model at that lambda is scored on the untouched test half.
    Returns ``lambda, tune_rmse, test_rmse, n_tune, n_test``.
    """
    from ratingkit.operators.split import stratified_holdout

    rows, model = sweep_model(spark, data_dir)
    halves = stratified_holdout(rows.validation.drop("year"), "rating", 0.5, seed,
                                flag="_test", materialize_keys=True)
    halves = halves.withColumn("year", release_year("title"))
    # One pass scores both halves at every lambda; the grid is small.
    curves = score_grid(model, halves, n_effects=[4], by="_test").collect()
    tune = [r for r in curves if not r["_test"]]
    test = {r["lambda"]: r for r in curves if r["_test"]}
    scored = [r for r in tune if r["rmse"] is not None and r["rmse"] == r["rmse"]]
    if not scored:
        raise ValueError("no lambda of the grid has a tuning score")
    best = min(scored, key=lambda r: (r["rmse"], r["lambda"]))
    chosen = test.get(best["lambda"])
    return spark.createDataFrame(
        [(best["lambda"], best["rmse"], chosen["rmse"] if chosen else None, best["n"],
          chosen["n"] if chosen else 0)],
        "lambda double, tune_rmse double, test_rmse double, n_tune bigint, n_test bigint")


def with_folds(rows: DataFrame, keys=FOUR_EFFECTS, folds: int = 5) -> DataFrame:
    """Add ``_fold`` and ``_pinned``: rows with a key value found in one fold only.

    A pinned row always trains, so every scored row has known key values.  The
    fold is ``(userId + movieId + timestamp) mod folds``, a NULL counting as 0;
    the parts are reduced first, so large ids cannot overflow.
    """
    parts = [F.coalesce(F.pmod(F.col(c), F.lit(folds)), F.lit(0)) for c in ("userId", "movieId", "timestamp")]
    dealt = rows.withColumn("_fold", F.pmod(parts[0] + parts[1] + parts[2], F.lit(folds)).cast("int"))
    out = dealt.withColumn("_pinned", F.lit(False))
    for spec in keys:
        single = dealt.groupBy(F.col(spec.column).alias("_k")).agg(
            (F.min("_fold") == F.max("_fold")).alias("_single"))
        out = out.join(single, out[spec.column].eqNullSafe(single["_k"])) \
            .withColumn("_pinned", F.col("_pinned") | F.col("_single")).drop("_k", "_single")
    return out


def cross_validated_lambda(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Choose lambda by cross-validation on the training rows; score the hold-out once.

    Each fold is scored by a grid fit on the other folds.  ``cv_rmse`` pools the
    errors of all folds; the lambda with the lowest (the smaller on a tie) is
    refitted on all training rows and scored on the validation rows, which had
    no part in the choice.  Returns ``lambda, cv_rmse, chosen, holdout_rmse``.
    """
    rows = snapshot_model_rows(spark, data_dir)
    columns = ["rating", *[key.column for key in FOUR_EFFECTS]]
    dealt = materialize(with_folds(rows.train, folds=folds).select(*columns, "_fold", "_pinned"), "folds")
    squares, scored = dict.fromkeys(MAIN_GRID, 0.0), 0
    for fold in range(folds):
        held = (F.col("_fold") == fold) & ~F.col("_pinned")
        model = fit_bias_model(dealt.filter(~held), FOUR_EFFECTS, MAIN_GRID)
        curve = score_grid(model, dealt.filter(held), n_effects=[4]).collect()  # one row per lambda
        scored += curve[0]["n"]
        for row in curve:
            if row["n"]:
                missing = row["rmse"] is None or squares[row["lambda"]] is None
                squares[row["lambda"]] = None if missing else squares[row["lambda"]] + row["rmse"] ** 2 * row["n"]
    curve = {lam: (total / scored) ** 0.5 if scored and total is not None else None for lam, total in squares.items()}
    usable = [(rmse, lam) for lam, rmse in curve.items() if rmse is not None]
    best = min(usable)[1] if usable else None
    final = None
    if best is not None:
        refit = fit_bias_model(rows.train, FOUR_EFFECTS, [best])
        final = score_grid(refit, rows.validation, n_effects=[4]).first()["rmse"]
    return spark.createDataFrame(
        [(lam, rmse, lam == best, final if lam == best else None) for lam, rmse in curve.items()],
        "lambda double, cv_rmse double, chosen boolean, holdout_rmse double")


def genre_name_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """An effect per single genre name; a rating counts in each of its genres.

    An alternative to the effect of the whole genre string: the residuals left
    by the movie, user and year effects are summed per genre string first, and
    only those few sums are spread over the names.  Returns ``genre, n, b_g``.
    """
    rows = snapshot_model_rows(spark, data_dir)
    model = fit_bias_model(rows.train, (MOVIE, USER, YEAR), [lam])
    residual = F.col("rating") - F.col("prediction")
    per_string = predict(model, rows.train).groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"), F.sum(residual).alias("s"))
    per_name = per_string.select(F.explode(split_names("genres")).alias("genre"), "n", "s")
    return per_name.groupBy("genre").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).select(
        "genre", "n", (F.col("s") / (F.col("n") + F.lit(lam))).alias("b_g"))


def effect_stability(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """How much shrinkage steadies the movie and user effects, per lambda of the grid.

    The training rows are cut into two seeded halves (half of each rating
    stratum); the movie-plus-user model is fitted on each half over the lambda
    grid.  For every key fitted in both halves the two effects are compared:
    ``sign_flips`` counts keys whose effects have opposite signs and
    ``mean_abs_diff`` is the mean absolute difference, which falls as lambda
    grows.  (A movie effect's sign does not depend on lambda, which only scales
    it; a user effect's sign can.)  Returns ``effect, lambda, n_keys,
    sign_flips, mean_abs_diff``.
    """
    from ratingkit.operators.split import stratified_holdout

    rows = snapshot_model_rows(spark, data_dir)
    halves = stratified_holdout(rows.train.drop("year"), "rating", 0.5, seed, flag="_second",
                                materialize_keys=True)
    first = fit_bias_model(halves.filter(~F.col("_second")), (MOVIE, USER), MAIN_GRID)
    second = fit_bias_model(halves.filter(F.col("_second")), (MOVIE, USER), MAIN_GRID)
    parts = []
    for idx, spec in enumerate((MOVIE, USER)):
        a = first.tables[idx].select(F.col(spec.column).alias("_k"), F.col("effect").alias("_a"))
        b = second.tables[idx].select(F.col(spec.column).alias("_k"), F.col("effect").alias("_b"))
        both = a.join(b, a["_k"].eqNullSafe(b["_k"]), "inner")
        cells = both.select(F.posexplode(F.arrays_zip("_a", "_b")).alias("_pos", "_ab"))
        flips = F.when(F.signum(F.col("_ab._a")) * F.signum(F.col("_ab._b")) < 0, 1).otherwise(0)
        stats = cells.groupBy("_pos").agg(
            F.count(F.lit(1)).alias("n_keys"), F.sum(flips).cast("bigint").alias("sign_flips"),
            F.avg(F.abs(F.col("_ab._a") - F.col("_ab._b"))).alias("mean_abs_diff"))
        lambdas = F.array(*[F.lit(x) for x in MAIN_GRID])
        parts.append(stats.select(F.lit(spec.name).alias("effect"),
                                  F.element_at(lambdas, F.col("_pos") + 1).alias("lambda"),
                                  "n_keys", "sign_flips", "mean_abs_diff"))
    return parts[0].unionByName(parts[1])


def _with_average_rank(rows: DataFrame, value: str, part: str, name: str) -> DataFrame:
    """Add the rank of ``value`` within ``part``, ties sharing the mean of their positions.

    Values are ranked within narrow ranges, on top of the number of rows in the
    lower ranges, so no task sorts a whole part.
    """
    ranged = rows.withColumn("_range", F.floor(F.col(value) * 256))
    sizes = ranged.groupBy(part, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lower = sizes.select(part, "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_lower"))
    within = F.rank().over(Window.partitionBy(part, "_range").orderBy(value))
    ties = F.count(F.lit(1)).over(Window.partitionBy(part, "_range", value))
    return (ranged.join(lower, [part, "_range"])
            .withColumn(name, F.col("_lower") + within + (ties - 1) / 2.0).drop("_range", "_lower"))


def effect_rank_agreement(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Spearman rank correlation of movie effects fitted on two halves, per lambda.

    The training rows are cut into two seeded halves (half of each rating
    stratum) and the movie effect is fitted on each over the lambda grid.
    Movies that occur in both halves are ranked by
    their effect in each half (ties share the mean rank) and the two rankings
    are correlated; effects equal to 10 decimals count as ties, so rounding
    noise does not order equal effects.  Shrinkage changes the order of movies with few ratings,
    so the agreement shows how well each lambda separates signal from noise.
    Returns ``lambda, n_movies, spearman``.
    """
    from ratingkit.operators.split import stratified_holdout

    rows = snapshot_model_rows(spark, data_dir)
    halves = stratified_holdout(rows.train.drop("year"), "rating", 0.5, seed, flag="_second",
                                materialize_keys=True)
    first = fit_bias_model(halves.filter(~F.col("_second")), (MOVIE,), MAIN_GRID)
    second = fit_bias_model(halves.filter(F.col("_second")), (MOVIE,), MAIN_GRID)
    a = first.tables[0].select(F.col("movieId").alias("_k"), F.col("n").alias("_na"),
                               F.col("effect").alias("_a"))
    b = second.tables[0].select(F.col("movieId").alias("_k"), F.col("n").alias("_nb"),
                                F.col("effect").alias("_b"))
    both = a.join(b, "_k")
    cells = both.select(F.posexplode(F.arrays_zip("_a", "_b")).alias("_pos", "_ab")).select(
        "_pos", F.round(F.col("_ab._a"), 10).alias("_x"), F.round(F.col("_ab._b"), 10).alias("_y"))
    ranked = _with_average_rank(_with_average_rank(cells, "_x", "_pos", "_rx"), "_y", "_pos", "_ry")
    stats = ranked.groupBy("_pos").agg(F.count(F.lit(1)).alias("n_movies"),
                                       F.corr("_rx", "_ry").alias("spearman"))
    lambdas = F.array(*[F.lit(x) for x in MAIN_GRID])
    return stats.select(F.element_at(lambdas, F.col("_pos") + 1).alias("lambda"),
                        "n_movies", "spearman")


def rmse_by_user_activity(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Validation RMSE of the four-effect model per band of user activity.

    A user's band is ``floor(log2(n))`` of its training rows (1, 2-3, 4-7, ...).
    Shrinkage matters most for users with few ratings; this shows where the
    model's error comes from.  Returns ``activity_band, min_ratings, n, rmse``.
    """
    rows = snapshot_model_rows(spark, data_dir)
    model = fit_bias_model(rows.train, FOUR_EFFECTS, [lam])
    bands = model.effect_table(USER, lam).select(
        F.col("userId").alias("_u"), F.floor(F.log2(F.col("n"))).cast("int").alias("activity_band"))
    banded = rows.validation.join(bands, rows.validation["userId"].eqNullSafe(bands["_u"]), "left")
    scores = score_grid(model, banded.drop("_u"), n_effects=[4], by="activity_band")
    return scores.select("activity_band",
                         F.pow(F.lit(2), F.col("activity_band")).cast("bigint").alias("min_ratings"),
                         "n", "rmse")
