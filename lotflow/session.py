"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "lotflow", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with adaptive execution on and the UI off, for local runs and tests.

    On a cluster the session comes from the platform, which names a shared
    folder in ``spark.checkpoint.dir``. Here that folder is ``checkpoint_dir``,
    or a new temporary folder, which is enough where all tasks run on one machine.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoint_dir or tempfile.mkdtemp(prefix="lotflow-"))
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, versioned tables and job outputs go below it, so every
    executor sees them. A session without that setting (and without a
    checkpoint folder set on its context) raises ``ValueError``: a folder
    chosen here could be local to one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share, when the session is built")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/lotflow/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for what a job keeps between its runs over the tables in ``source``."""
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/lotflow/{job}/{key}"
