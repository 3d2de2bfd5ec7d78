"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "somnus", shuffle_partitions: int | None = None,
                  extra: dict | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, leave ``master`` unset and let spark-submit supply it.
    """
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in _RECOMMENDED.items():
        b = b.config(k, v)
    if driver_memory:
        b = b.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and model bundles the jobs write.

    This is the folder the cluster names in ``spark.checkpoint.dir``, or the one
    given to ``SparkContext.setCheckpointDir``. It stays the same in every
    session with that setting, so stream progress, models and stores are found
    again. Only a local-mode session without either gets a fresh private folder;
    a cluster session without one is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="somnus-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    # Spark keeps each session's own checkpoints in a random folder below the one it was given.
    return configured or os.path.dirname(sc.getCheckpointDir())


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared storage root."""
    return os.path.join(storage_root(spark), *parts)


def dataset_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Storage folder for outputs derived from the tables under ``root``."""
    key = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:16]
    return workspace(spark, "runs", key, *parts)


def hadoop_path(spark: SparkSession, path: str):
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jp, jp.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jp, fs = hadoop_path(spark, path)
    return bool(fs.exists(jp))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes when the file or folder at ``path`` changes: total size, file
    count and modification time."""
    jp, fs = hadoop_path(spark, path)
    summary = fs.getContentSummary(jp)
    status = fs.getFileStatus(jp)
    raw = f"{summary.getLength()}-{summary.getFileCount()}-{status.getModificationTime()}"
    return hashlib.sha1(raw.encode()).hexdigest()[:16]
