"""Read the banking tables with their declared schemas.

A table named ``t`` in a data folder is the Parquet dataset ``<folder>/t.parquet``
(a single file or a folder of part files).  Reading with the declared schema
means no inference pass over the data, and column pruning and filter pushdown
still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pesolens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    schema = schema or schemas.SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read any Parquet dataset with a declared schema."""
    return spark.read.schema(schema).parquet(path)
