"""Histograms and the LOESS smoother against direct computations."""

from __future__ import annotations

import numpy as np
import pytest

from ratingkit.operators.histogram import binned_histogram, log10_histogram
from ratingkit.operators.smooth import loess


def test_fixed_width_example(spark):
    df = spark.createDataFrame([(0.5,), (0.75,), (0.76,), (5.0,)], "x double")
    rows = binned_histogram(df, "x", width=0.5).orderBy("k").collect()
    centres = {r["bin_center"]: r["n"] for r in rows}
    assert centres[0.5] == 2 and centres[1.0] == 1 and centres[5.0] == 1
    assert len(rows) == 10 and sum(centres.values()) == 4
    assert rows[0]["bin_lo"] == 0.25 and rows[0]["bin_hi"] == 0.75


def test_all_equal_values_give_one_bin(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (2.0,)], "x double")
    rows = binned_histogram(df, "x", bins=30).collect()
    assert len(rows) == 1
    assert rows[0]["n"] == 3
    assert rows[0]["bin_hi"] - rows[0]["bin_lo"] == pytest.approx(0.1)


def test_counts_sum_per_series_and_skip_missing(spark):
    data = [("a", float(v)) for v in range(100)] + [("b", v / 7) for v in range(50)]
    data += [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(data, "s string, x double")
    rows = binned_histogram(df, "x", series="s", bins=30).collect()
    totals = {}
    for r in rows:
        totals[r["s"]] = totals.get(r["s"], 0) + r["n"]
    assert totals == {"a": 100, "b": 50}


def test_weighted_and_log_histograms(spark):
    df = spark.createDataFrame([(1.0, 3), (10.0, 1), (100.0, 2)], "x double, w long")
    weighted = binned_histogram(df, "x", bins=3, weight="w").collect()
    assert sum(r["n"] for r in weighted) == 6
    logged = log10_histogram(df, "x", bins=3).orderBy("k").collect()
    assert [r["bin_center"] for r in logged] == pytest.approx([1.0, 10.0, 100.0])


def _numpy_loess(x, y, x0, span=0.75):
    q = int(np.floor(span * len(x)))
    d = np.abs(x - x0)
    h = np.sort(d)[q - 1]
    u = (x - x0) / h
    w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
    design = np.vstack([np.ones_like(u), u, u * u]).T
    coef = np.linalg.lstsq(design * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0]
    return coef[0]


def test_loess_reproduces_a_quadratic_and_numpy(spark):
    xs = np.arange(1950, 2010, dtype=float)
    quad = 3.0 + 0.01 * (xs - 1980) - 0.0005 * (xs - 1980) ** 2
    noisy = quad + np.sin(xs) * 0.1
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(xs, quad, noisy)],
                               "x double, y double, z double")
    fit = loess(df, "x", "y").orderBy("x").collect()
    assert len(fit) == 80 and fit[0]["x"] == 1950.0 and fit[-1]["x"] == 2009.0
    for r in fit:
        x = r["x"]
        assert r["fit"] == pytest.approx(3.0 + 0.01 * (x - 1980) - 0.0005 * (x - 1980) ** 2, abs=1e-8)
    wobbly = loess(df, "x", "z").collect()
    for r in wobbly:
        assert r["fit"] == pytest.approx(_numpy_loess(xs, noisy, r["x"]), abs=1e-9)


def test_loess_too_few_points_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double")
    assert all(r["fit"] is None for r in loess(df, "x", "y").collect())


def test_report_renders_one_table_per_section(spark, small_dir):
    from ratingkit.plans.report import exploration_report, render_sections

    report = exploration_report(spark, small_dir)
    rendered = render_sections(report).collect()
    keys = {(r["section"], r["series"]) for r in report.select("section", "series").distinct().collect()}
    assert {(r["section"], r["series"]) for r in rendered} == keys
    one = next(r for r in rendered if r["section"] == "rating_histogram")
    n_bins = report.filter("section = 'rating_histogram'").count()
    assert one["markdown"].startswith("## rating_histogram - rating")
    assert one["markdown"].count("\n| ") == n_bins + 2  # header, rule, one line per bin


def test_report_sections_agree_with_the_profiles(spark, small_dir):
    from ratingkit.operators.profile import null_profile
    from ratingkit.plans.profiling import rating_histogram
    from ratingkit.plans.report import exploration_report
    from ratingkit.sources.tables import load_table

    report = exploration_report(spark, small_dir)
    nulls = null_profile(load_table(spark, small_dir, "train_snapshot")).first().asDict()
    section = {r["note"]: bool(r["value"]) for r in report.filter(
        "section = 'missing_values' AND series = 'train_snapshot'").collect()}
    assert section == nulls
    hist = {r["bin_center"]: r["n"] for r in rating_histogram(spark, small_dir).collect()}
    shown = {r["x"]: int(r["value"]) for r in report.filter("section = 'rating_histogram'").collect()}
    assert shown == hist


def test_write_report_writes_one_table_per_record(spark, small_dir, scratch_dir):
    import os

    from ratingkit.plans.report import exploration_report, render_sections, write_report

    report = exploration_report(spark, small_dir)
    target = os.path.join(scratch_dir, "report")
    write_report(report, target)
    # Each Markdown table spans several lines, so count the section titles.
    text = spark.read.text(target).collect()
    titles = [r["value"] for r in text if r["value"].startswith("## ")]
    assert len(titles) == render_sections(report).count()
