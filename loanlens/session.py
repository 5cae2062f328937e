"""Session settings and the shared work folder.

Every job runs on a caller-supplied ``SparkSession``. ``build_session`` is a
convenience for scripts and tests; on a cluster, pass the cluster's session.

Jobs that write (snapshots, quarantines, logs, stream checkpoints) write under
``work_root(spark)``: the folder named by ``spark.checkpoint.dir``. On a
cluster that setting must name shared storage, so that lost executors and a
restarted driver find the same files. Only when the setting is absent (a local
session, as in tests) does ``work_root`` choose a fresh local folder and record
it in the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall-clock semantics for timestamp arithmetic,
# adaptive execution (runtime broadcast decisions backed by measured sizes,
# partition coalescing and skew-join splitting) and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "loanlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``master=None`` keeps the master that the launcher (spark-submit) set;
    ``shuffle_partitions=None`` keeps the cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for everything the jobs write.

    Read from ``spark.checkpoint.dir``; set to a new local folder only when the
    session has none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def output_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """``output_dir``, where a job's tables last from run to run, or without one a
    folder of this run."""
    return run_folder(spark, job) if output_dir is None else output_dir.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder unique to one run of ``job`` under the work root."""
    return os.path.join(work_root(spark), "loanlens", job, uuid.uuid4().hex)
