"""The whole pipeline as one job (extract, transform, load) and the summary of its run records."""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pesolens import schemas
from pesolens.operators import runs as RO
from pesolens.operators.enrich import DEFAULT_AS_OF
from pesolens.plans import load as L
from pesolens.plans.fraud import DATASET_ROWS_SQL
from pesolens.plans import staging as S
from pesolens.session import run_dir
from pesolens.sources.targets import CatalogTarget, Target

PHASE_SCHEMA = T.StructType([
    T.StructField("fase", T.StringType()), T.StructField("tabla", T.StringType()),
    T.StructField("filas", T.LongType()), T.StructField("estatus", T.StringType()),
])

RECORD_SCHEMA = T.StructType([
    T.StructField("fase", T.StringType()), T.StructField("tabla", T.StringType()),
    T.StructField("filas", T.LongType()), T.StructField("estatus", T.StringType()),
    T.StructField("segundos", T.DoubleType()),
])

TRANSFORM_SOURCES = ["transacciones", "clientes", "cuentas", "tipo_cambio"]


def run_pipeline(
    spark: SparkSession,
    data_dir: str,
    root: str,
    target: Target | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    tables: list[str] = schemas.SNAPSHOT_TABLES,
) -> list[tuple[str, str, int, str, float]]:
    """Extract to ``root/staging``, transform to ``root/datasets``, publish to ``target``.

    Returns one (fase, tabla, filas, estatus, segundos) record per table each
    phase handled; segundos is the time the whole phase took, as its tables run
    side by side.  A failed transform input stops the transform and the load,
    which then report every dataset as an error.  Every output is replaced, so
    rerunning after a stop leaves no trace of the broken run.
    """
    target = target or CatalogTarget(f"{root}/published")
    staging_dir, datasets_dir = f"{root}/staging", f"{root}/datasets"
    out: list[tuple[str, str, int, str, float]] = []
    start = time.monotonic()

    extract = S.snapshot_tables(spark, data_dir, staging_dir, tables)
    elapsed = time.monotonic() - start
    out += [("extraccion", r.tabla, r.filas, r.estatus, elapsed) for r in extract]
    extracted = {r.tabla for r in extract if r.estatus == "ok"}

    names = list(schemas.DATASET_TABLES)
    failed_phases = [
        *[("transformacion", n, 0, "error", 0.0) for n in names],
        *[("carga", schemas.DATASET_TABLES[n], 0, "error", 0.0) for n in names],
    ]
    if not set(TRANSFORM_SOURCES) <= extracted:
        return out + failed_phases

    start = time.monotonic()
    try:
        written = S.build_datasets(spark, S.read_staged(spark, staging_dir), datasets_dir, as_of)
    except Exception:
        logging.getLogger(__name__).exception("the transform phase failed; nothing was published")
        return out + failed_phases
    elapsed = time.monotonic() - start
    out += [("transformacion", n, rows, "ok", elapsed) for n, rows in written]

    datasets = {n: spark.read.parquet(f"{datasets_dir}/{n}") for n in names}
    start = time.monotonic()
    loads = L.publish(spark, datasets, target)
    elapsed = time.monotonic() - start
    out += [("carga", r.tabla, r.filas, r.estatus, elapsed) for r in loads]
    return out


def etl_end_to_end(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Run extract, transform and load as one job; one row per table each phase handled."""
    records = run_pipeline(spark, data_dir, run_dir(spark, data_dir, "etl"), target)
    return spark.createDataFrame([r[:4] for r in records], PHASE_SCHEMA)


def run_summary(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Summary per phase of a full run: tables ok and total, rows, failed tables and duration.

    Covers the extract phase (sources and the rate series) and the load phase.
    """
    records = run_pipeline(spark, data_dir, run_dir(spark, data_dir, "etl_summary"), target)
    frame = spark.createDataFrame([r for r in records if r[0] in ("extraccion", "carga")], RECORD_SCHEMA)
    return RO.run_summary(frame)


ETL_END_TO_END_SQL = DATASET_ROWS_SQL + """
SELECT 'extraccion' AS fase, 'transacciones' AS tabla, count(*) AS filas, 'ok' AS estatus FROM transacciones
UNION ALL SELECT 'extraccion', 'clientes', count(*), 'ok' FROM clientes
UNION ALL SELECT 'extraccion', 'cuentas', count(*), 'ok' FROM cuentas
UNION ALL SELECT 'extraccion', 'tarjetas', count(*), 'ok' FROM tarjetas
UNION ALL SELECT 'extraccion', 'pagos', count(*), 'ok' FROM pagos
UNION ALL SELECT 'extraccion', 'tipo_cambio', count(*), 'ok' FROM rates
UNION ALL SELECT 'transformacion', dataset, CAST(filas AS BIGINT), 'ok' FROM dataset_rows
UNION ALL SELECT 'carga', 'etl_' || dataset, CAST(filas AS BIGINT), 'ok' FROM dataset_rows
"""
