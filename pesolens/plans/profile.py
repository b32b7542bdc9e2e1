"""Copying tables the library has no schema for, and profiling the columns of the copies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pesolens.plans.concurrency import run_all
from pesolens.plans.staging import RunRecord, copy_table, records_frame
from pesolens.session import run_dir
from pesolens.sources.tables import read_parquet, read_table

PROFILE_SCHEMA = "tabla string, columna string, posicion int, filas long, nulos long, distintos long"

# Longer values are counted by their SHA-256.
LONGEST_VALUE = 64


def copy_declared_tables(spark: SparkSession, data_dir: str, staging_dir: str,
                         declared: Mapping[str, T.StructType]) -> list[RunRecord]:
    """Copy each named table, read with the given column types, to ``staging_dir/<table>``, replacing an earlier copy.

    A table that cannot be read is recorded as an error and the others still run.
    """
    return run_all([
        lambda n=name, s=schema: copy_table(n, lambda: read_table(spark, data_dir, n, s), f"{staging_dir}/{n}")
        for name, schema in declared.items()])


def _value_text(field: T.StructField) -> Column:
    """Text that is equal for equal values of the column, and only for those."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = c + F.lit(0.0)
    elif isinstance(field.dataType, T.TimestampType):
        c = F.unix_micros(c)
    elif isinstance(field.dataType, T.BinaryType):
        c = F.hex(c)
    text = c.cast("string")
    return F.when(F.length(text) > LONGEST_VALUE, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls and distinct values of every column, counted exactly.

    All columns are counted in one pass, grouped by column and value, so that no task holds the
    values of a whole column.
    """
    fields = df.schema.fields
    cells = df.select(F.posexplode(F.array(*[_value_text(f) for f in fields])).alias("posicion", "valor"))
    values = cells.groupBy("posicion", "valor").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("posicion").agg(
        F.sum("n").alias("filas"),
        F.sum(F.when(F.col("valor").isNull(), F.col("n"))).alias("nulos"),
        F.count("valor").alias("distintos"))
    names = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "posicion int, columna string")
    return names.join(counts, "posicion", "left").select(
        F.lit(table).alias("tabla"), "columna", (F.col("posicion") + 1).alias("posicion"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("filas", "nulos", "distintos")])


def snapshot_and_profile(spark: SparkSession, data_dir: str, declared: Mapping[str, T.StructType],
                         staging_dir: str | None = None) -> DataFrame:
    """Copy the declared tables to staging and profile every copied column.

    One record per table, with the error of those that failed, is written to ``staging_dir/_records``.
    """
    staging_dir = staging_dir or run_dir(spark, data_dir, "declared_staging")
    records = copy_declared_tables(spark, data_dir, staging_dir, declared)
    records_frame(spark, records).coalesce(1).write.mode("overwrite").parquet(f"{staging_dir}/_records")
    profile = spark.createDataFrame([], PROFILE_SCHEMA)
    for r in records:
        if r.estatus == "ok":
            profile = profile.unionByName(profile_columns(read_parquet(spark, r.archivo, declared[r.tabla]), r.tabla))
    return profile
