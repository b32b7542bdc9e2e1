"""Session helpers: a local session for development and the shared work folder.

Jobs that write (staging copies, reports, quarantine tables, stream checkpoints)
put their output below one work folder.  On a cluster that folder must be shared
storage, so it is taken from the session: ``spark.pesolens.workspace`` when set,
otherwise the folder named by ``spark.checkpoint.dir``.  Only a local-mode
session with neither setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.pesolens.workspace"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Stored (compressed) input for one partition of a shuffle, so that a task can sort its rows in memory.
PARTITION_BYTES = 16 << 20


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "pesolens") -> SparkSession:
    """A local-mode session configured the way the jobs expect to run (AQE on, UI off)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running pesolens jobs"
            )
        configured = tempfile.mkdtemp(prefix="pesolens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's outputs, below the shared work folder of the session."""
    base = spark.conf.get(WORKSPACE_CONF, None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = ensure_checkpoint_dir(spark)
        base = base.rstrip("/") + "/pesolens"
    path = "/".join([base.rstrip("/"), *parts])
    return path


def run_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder of a job for one data folder: stable across reruns, separate per data folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return workspace(spark, "runs", digest, *parts)


def table_version(spark: SparkSession, path: str) -> str:
    """A text that changes when the file or folder at ``path`` is replaced or gets new files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{fs.getFileStatus(hpath).getModificationTime()}-{fs.getContentSummary(hpath).getLength()}"


def stored_bytes(spark: SparkSession, *paths: str) -> int:
    """Size of the files at or below ``paths``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folders = [jvm.org.apache.hadoop.fs.Path(path) for path in paths]
    return sum(folder.getFileSystem(conf).getContentSummary(folder).getLength() for folder in folders)


@contextmanager
def partitions_for(spark: SparkSession, *paths: str) -> Iterator[int]:
    """Shuffle into as many partitions as the tables at ``paths`` need, never fewer than the session is set to.

    Holds for the jobs started inside the block; gives the number of partitions.
    """
    before = spark.conf.get(_SHUFFLE_PARTITIONS)
    parts = max(int(before), -(-stored_bytes(spark, *paths) // PARTITION_BYTES))
    spark.conf.set(_SHUFFLE_PARTITIONS, str(parts))
    try:
        yield parts
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
