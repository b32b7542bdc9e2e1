"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from pesolens.session import workspace

# The folders of the intermediate tables made in this run.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The table just written from ``df`` to the new folder ``path``, which ``drop`` may delete later."""
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own and read it back, so that later steps start from files."""
    path = workspace(df.sparkSession, "work", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return read_back(df, path)


def drop(*tables: DataFrame) -> None:
    """Delete intermediate tables that nothing reads any more; other tables are left alone."""
    for table in tables:
        path = _folders.pop(table, None)
        if path is not None:
            spark = table.sparkSession
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
