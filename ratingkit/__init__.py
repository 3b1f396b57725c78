"""ratingkit: rating analytics and additive bias models on Spark DataFrames.

The library reads raw rating and catalogue deliveries, validates and enriches
them, profiles the data, makes reproducible stratified hold-outs, fits
regularized additive bias models (item, user, release year, genre or any other
key) over a whole grid of shrinkage values in one plan, and scores models by
RMSE.  Every step is a DataFrame transformation, so Catalyst and adaptive
execution plan the work and it scales with the cluster.

Subpackages:

* ``functions``  - column expression builders (validation, release year, binning, RMSE).
* ``sources``    - readers and writers for delivery lines, archives and snapshots.
* ``operators``  - reusable DataFrame operators (joins, profiles, histograms,
  smoothing, splits, bias models, tuning, recommendations).
* ``plans``      - runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming``  - Structured Streaming jobs for incremental deliveries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
