"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pesolens.session import workspace
from pesolens.sources.work_tables import read_back

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MOST_BATCH_ROWS = 2000


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, below the shared work folder."""
    return workspace(spark, "llm", f"{name}-{uuid.uuid4().hex}")


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set these for the jobs started inside, then put back what was there."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _few_rows(spark: SparkSession) -> dict[str, str]:
    return {_BATCH_ROWS: str(min(int(spark.conf.get(_BATCH_ROWS)), MOST_BATCH_ROWS))}


def short_batches(spark: SparkSession):
    """Python tasks of jobs started inside get few rows at a time, as texts may be long."""
    return _settings(spark, _few_rows(spark))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back, so that later steps start from files.

    A lost executor then costs the tasks it was running, not the steps before them.  Python tasks
    get few rows at a time meanwhile, as texts may be long.  The shuffle files behind the table are
    freed as soon as it is complete.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    with _settings(spark, _few_rows(spark) | {_FREE_SHUFFLES: "true"}):
        df.write.option("compression", "zstd").parquet(path)
    return read_back(df, path)
