"""Session settings and the shared work folder.

Every job in the package is written against the public DataFrame API and works on any
session. ``build_session`` gives the settings the jobs are tuned for: UTC session time,
ANSI SQL, adaptive query execution with skew-join splitting, and no web UI. It leaves the master
and the number of shuffle partitions to the cluster unless they are given.

Jobs that must write intermediate or output datasets put them under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster). Where that setting is
missing, a local session gets a private folder, and a session on a cluster is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

BATCH_BYTES = 4 << 20


def build_session(
    master: str | None = None,
    app_name: str = "opsframe",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only for a local session without any."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not current:
        current = sc.getCheckpointDir()
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    current = tempfile.mkdtemp(prefix="opsframe-checkpoints-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of about ``BATCH_BYTES``.

    Spark's own limits (64 MB, 10,000 rows) suit short rows; with whole texts, each task would hold
    several copies of such a batch, in the JVM and in its Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of one job, below the checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "opsframe-work", f"{name}-{uuid.uuid4().hex}")
