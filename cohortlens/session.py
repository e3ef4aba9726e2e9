"""Session settings and the shared work folder.

All jobs assume the session time zone is UTC (epoch seconds become UTC
instants and calendar days are UTC days) and that adaptive query execution is
on, so joins against small per-game tables are turned into broadcast joins
only after the runtime size is known and skewed partitions are split.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  They are runtime SQL settings, so they can
# be applied to an existing session as well.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # top-k per game (newest reviews) keeps a per-partition limit before the
    # shuffle up to this many rows per group
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    # ten thousand long texts at once would fill the memory beside the heap, in
    # Spark and again in its Python workers
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library relies on."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "cohortlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only when
    it is unset and the session runs in local mode does it create a private
    folder and register it as the checkpoint folder; on a cluster an unset
    setting is an error, because a machine-local folder is not visible to
    other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="cohortlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, label: str) -> str:
    """The lasting folder of a job below the work root; every run adds to it."""
    return f"{work_root(spark).rstrip('/')}/{label}"


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the work root for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
