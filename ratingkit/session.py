"""Session helpers: a tuned local session and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  Only when that is unset (a laptop or a
test) does :func:`work_root` create a private temporary folder and register it
as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for: adaptive execution with skew-join
# splitting and partition coalescing, UTC time, and Arrow for pandas exchange.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "ratingkit") -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a private temp folder only for local masters without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingkit-ckpt-"))
    else:
        # A folder on the driver's disk is not visible to executors on other machines.
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes when the caller gives no path."""
    return checkpoint_root(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the work root for one job run."""
    root = work_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as Parquet in the shared folder.

    Used for reused intermediate results (fitted effect tables, split flags):
    later stages read the written table instead of recomputing it, a lost
    executor costs a re-read rather than a recomputation from the raw scans,
    and the columnar copy keeps column pruning and predicate pushdown for
    every reader.  Each call writes a fresh folder, never reused.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``ratingkit`` importable by Python workers (once per Spark application).

    Jobs that run Python on executors (archive reading) pickle references to
    library functions; on a cluster the package must travel with the job, as
    ``--py-files`` would do.  The archive is built in the shared work root.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = work_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else None
    if local_root is None:
        # Non-local work roots: rely on the deployment's --py-files.
        _SHIPPED.add(sc.applicationId)
        return
    target = os.path.join(local_root, f"ratingkit-lib-{uuid.uuid4().hex[:8]}")
    archive = shutil.make_archive(target, "zip", os.path.dirname(package_dir), "ratingkit")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
