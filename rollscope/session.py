"""Spark session settings and the shared folder jobs write to.

Jobs that persist tables, checkpoints or streaming state write under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster). It is read from the session; only a local session without one gets
a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a batch analytics session: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed join partitions.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Session key holding the private shared folder of a local session that has no
# spark.checkpoint.dir.
LOCAL_ROOT_KEY = "rollscope.local.shared.dir"


def build_session(
    app: str = "rollscope", master: str | None = None, shuffle_partitions: int | None = None
) -> SparkSession:
    """Get or create a session with :data:`SESSION_CONF` applied."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in SESSION_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder, which
    also becomes its checkpoint folder; a cluster session without it is an
    error, since a machine-local folder would not survive the loss of an
    executor. ``spark.checkpoint.dir`` cannot change in a running session, so
    the private folder is remembered under :data:`LOCAL_ROOT_KEY`.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    own = spark.conf.get(LOCAL_ROOT_KEY, None)
    if own:
        return own
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that persist data")
    root = tempfile.mkdtemp(prefix="rollscope-")
    spark.conf.set(LOCAL_ROOT_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


# Session key naming a run: jobs called again under the same name find their state.
RUN_NAME_KEY = "rollscope.run.name"


def job_folder(spark: SparkSession, job: str) -> str:
    """The folder where ``job`` keeps its tables and progress.

    A session with :data:`RUN_NAME_KEY` set gets the same folder for the same
    name, so the job resumes or overwrites; without one each call starts anew.
    """
    name = spark.conf.get(RUN_NAME_KEY, None)
    return os.path.join(shared_root(spark), "rollscope", "runs", name, job) if name else new_run_folder(spark, job)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "rollscope", job, uuid.uuid4().hex)
