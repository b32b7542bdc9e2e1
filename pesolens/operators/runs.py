"""Run records of the pipeline phases and their per-phase summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_summary(records: DataFrame) -> DataFrame:
    """One row per phase (``fase``) of run records (tabla, filas, estatus, segundos).

    tablas_ok and tablas_total count the phase's tables, filas_total adds the rows
    of successful ones (0 when none), fallidas lists the other tables sorted, and
    segundos is the phase's elapsed time, which each of its records carries.
    """
    ok = F.col("estatus") == F.lit("ok")
    return records.groupBy("fase").agg(
        F.count_if(ok).alias("tablas_ok"),
        F.count(F.lit(1)).alias("tablas_total"),
        F.coalesce(F.sum(F.when(ok, F.col("filas"))), F.lit(0)).cast("bigint").alias("filas_total"),
        F.array_sort(F.array_compact(F.collect_list(F.when(~ok, F.col("tabla"))))).alias("fallidas"),
        F.coalesce(F.max("segundos"), F.lit(0.0)).cast("double").alias("segundos"),
    )
