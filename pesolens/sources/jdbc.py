"""Relational databases through Spark's JDBC source and sink.

Reads are split into parallel slices on a numeric column: the slice bounds
come from a MIN/MAX query that runs inside the database, so only two values
reach the driver.  Writes replace the target table (drop and recreate, never
append) in batched inserts with a capped number of connections.  Row counts
after a load are pushed down to the database as ``SELECT COUNT(*)``.

Credentials travel only in the ``properties`` mapping handed to Spark; they are
never logged or written to run records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_BATCH_SIZE = 10_000


def _type_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    schema: T.StructType | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole table, in ``num_partitions`` parallel slices of ``partition_column`` when given.

    ``schema`` declares the Spark types of the columns (``customSchema``) so the
    result does not depend on the database's type mapping.
    """
    props = dict(properties or {})
    if schema is not None:
        props["customSchema"] = _type_ddl(schema)
    reader = spark.read.options(**props)
    if partition_column is None:
        return reader.jdbc(url, table)
    bounds = (
        spark.read.options(**{k: v for k, v in props.items() if k != "customSchema"})
        .jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b")
        .first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None or hi is None:
        return reader.jdbc(url, table)
    # Rows with a NULL partition value fall into the first slice, so nothing is lost.
    return reader.jdbc(
        url, table, column=partition_column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=num_partitions,
    )


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int = 8,
) -> None:
    """Replace ``table`` with the rows of ``df`` (the old table is dropped, never appended to)."""
    opts = dict(properties or {})
    opts.setdefault("batchsize", str(batch_size))
    opts.setdefault("numPartitions", str(max_connections))
    opts.setdefault("truncate", "false")
    df.write.mode("overwrite").options(**opts).jdbc(url, table)


def count_rows(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """Row count of ``table``, computed by the database."""
    row = spark.read.options(**(properties or {})).jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) c").first()
    return int(row[0])
