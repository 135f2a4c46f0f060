"""Session settings and the shared work folder.

All times are UTC. Jobs that write intermediate or output files put them in a
fresh folder under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), so they survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
READ_LIMIT, DEFAULT_READ_LIMIT = "spark.sql.files.maxPartitionBytes", "134217728b"
SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_LIMIT, DEFAULT_SHUFFLE_LIMIT = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "67108864b"


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  **extra: str) -> SparkSession:
    """A session with the settings the jobs expect (UTC, adaptive execution).

    Pass `master=None` under spark-submit, which names the cluster, and
    `shuffle_partitions=None` to keep the cluster's own setting."""
    builder = SparkSession.builder.appName("clickpaths")
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in {**settings, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pins the session time zone: partition values and time stamps are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_small_parts(spark: SparkSession) -> None:
    """Lets a task read at most 16 MB of a file, unless the session has a limit of its own.

    Click tables are compressed to a tenth or less. A task that sorts or groups what it
    reads would need some 30 times the file's bytes: 4 GB at Spark's default of 128 MB."""
    if spark.conf.get(READ_LIMIT) == DEFAULT_READ_LIMIT:
        spark.conf.set(READ_LIMIT, "16m")


def shuffle_small_parts(spark: SparkSession) -> None:
    """Lets a task take some 16 MB of a shuffle, however large the table, unless the
    session has settings of its own.

    Clicks take 15 times as much memory when they are sorted as in a shuffle. Spark joins
    small parts of a shuffle but does not split large ones, so there must be many at first."""
    parts, limit = spark.conf.get(SHUFFLE_PARTS, None), spark.conf.get(SHUFFLE_LIMIT)
    if limit not in (DEFAULT_SHUFFLE_LIMIT, "16m"):
        if parts == "1000":  # Set here before the session got a limit of its own.
            spark.conf.unset(SHUFFLE_PARTS)
    elif parts is None:
        spark.conf.set(SHUFFLE_PARTS, "1000")
        spark.conf.set(SHUFFLE_LIMIT, "16m")


def let_workers_import(spark: SparkSession) -> None:
    """Tells the Python workers of a local session where this package lies. On a
    cluster it is installed or comes with --py-files."""
    context = spark.sparkContext
    if context.master.startswith("local"):
        context.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from `spark.checkpoint.dir`. Only a local session without that
    setting gets a folder of its own, which is then set as the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="clickpaths-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
