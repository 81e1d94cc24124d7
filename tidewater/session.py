"""Session helpers: building a session and finding shared working storage.

Jobs that write tables, checkpoints or stream sinks put them below the
session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster names storage that every executor and the driver can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume.

    The jobs read and write wall-clock times as UTC, so the session time
    zone is pinned to UTC. Adaptive execution stays on so that shuffle
    partition counts and skewed joins are re-planned at run time. Streaming
    state lives in RocksDB, off the JVM heap, because deduplicating streams
    keep every key they have seen.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a fresh directory of its
    own (a single machine has no other storage to share); on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="tidewater-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name shared storage for this job")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df):
    """``df`` saved to the shared checkpoint directory and read back from there, lineage cut.

    Used before a frame is read many times (model training passes, graph
    rounds): later reads start from the saved files, and a lost executor
    costs a re-read instead of a recomputation of everything before.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path below the shared directory for one run's files."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_paths(spark: SparkSession) -> Iterator[Callable[[str], str]]:
    """A function that names new scratch paths from labels; what was written there is deleted when the block ends.

    For steps between two stored results: nothing may read these files later.
    """
    made: list[str] = []

    def name(label: str) -> str:
        made.append(scratch_path(spark, label))
        return made[-1]

    try:
        yield name
    finally:
        for path in made:
            there = spark._jvm.org.apache.hadoop.fs.Path(path)
            there.getFileSystem(spark._jsc.hadoopConfiguration()).delete(there, True)


def table_path(tables: str, name: str) -> str:
    """Path of a named input table inside a folder of Parquet tables."""
    return os.path.join(tables, f"{name}.parquet")


def read_input(spark: SparkSession, tables: str, name: str):
    """Read one named Parquet input table from a folder of tables."""
    return spark.read.parquet(table_path(tables, name))
