"""Spark session settings and the shared working folder for jobs.

Jobs that cut lineage, keep streaming checkpoints or stage files before
publishing need a folder every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; it is read from the session, never guessed.  Only a
local session with the setting absent (a laptop or a unit test) gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; each can be overridden by the caller.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Delete checkpoints of tables that are no longer in use.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Window state of the vote streams can outgrow executor memory: keep it in
    # RocksDB, checkpointing only the changes of each micro-batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "marquee",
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
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide working folder (``spark.checkpoint.dir``).

    When the setting is absent on a local session, a new temporary folder is
    created and registered as the checkpoint folder.  On a cluster an absent
    setting is an error: a machine-local folder would not survive the loss of
    an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and staged outputs"
            )
        root = tempfile.mkdtemp(prefix="marquee-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/marquee/{job}/{uuid.uuid4().hex}"


# Texts that a Python worker gets at once.  Spark's default of 10,000 rows suits narrow columns:
# of whole texts, every task holds such a batch several times, in the JVM and in its worker.
TEXTS_PER_BATCH = 1_000


@contextmanager
def temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a runtime SQL setting for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def small_text_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Hand at most ``TEXTS_PER_BATCH`` rows at once to Python in the jobs that run inside the block."""
    return temporary_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
