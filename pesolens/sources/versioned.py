"""A staging table kept as numbered, immutable versions in a folder.

Each write goes to a new ``version=<n>`` sub-folder and is complete once
Spark's ``_SUCCESS`` marker is there; readers always take the highest
complete version.  A write interrupted half-way therefore never becomes
visible, and rewriting version ``n`` (a replayed stream batch) produces the
same content again.  Old versions are kept for readers still using them; their
retention is left to the storage's own policy.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` that finished writing, ascending."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hpath):
        m = _VERSION.search(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:09d}"


def latest(spark: SparkSession, root: str, schema: StructType, below: int | None = None) -> DataFrame | None:
    """The newest complete version (optionally the newest below ``below``), or None when there is none."""
    versions = [v for v in complete_versions(spark, root) if below is None or v < below]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path
