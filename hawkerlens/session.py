"""Spark session defaults and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock, ANSI semantics, adaptive
# execution (runtime broadcast of small sides, skew splitting, partition
# coalescing) and Arrow for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hawkerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the defaults above.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def small_python_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers at most ``rows`` rows at once from now on.

    For long texts: a worker and its executor each hold a whole batch, by default
    10,000 rows. A lower setting of the session stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir`` when the session names one; otherwise
    a folder under the session's warehouse directory, which is set for the
    whole session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{warehouse}/_hawkerlens_state"
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which the jobs write their tables and reports."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/hawkerlens"


def run_scoped_dir(base: str, label: str) -> str:
    """A fresh, never-reused sub-folder of ``base`` for one run of a job."""
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
