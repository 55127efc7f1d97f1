"""Session construction and the shared work folder used for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.starforge.workDir"


def build_session(app_name: str = "starforge", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job relies on: UTC time, AQE and skew-join handling."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Task-side commits: partitioned writes with many directories commit in
        # parallel instead of one rename pass at the end of the job.
        "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All epoch conversions and calendar parts are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    On a cluster ``spark.checkpoint.dir`` must be set to shared storage.  Only a
    local-mode session without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="starforge-ckpt-")
    sc.setCheckpointDir(local)
    return local


def work_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs: ``spark.starforge.workDir`` or beside the checkpoints."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    root = f"{base}/starforge-work"
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """The stable name of one job's output: the folder whose latest pointer names the output of its last run."""
    return f"{work_root(spark)}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A never-used folder under the work root, for versioned writes and stream checkpoints."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
