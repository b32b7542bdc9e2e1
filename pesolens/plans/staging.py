"""Extract and transform phases: staging copies, text exports, the upserted table and the datasets.

Every write replaces its previous output, so a rerun after a stop rewrites
the same result.  Row counts of written data come from Spark observations
collected by the write itself, never from a second pass over the data.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pesolens import schemas
from pesolens.operators import enrich as E
from pesolens.operators import reports as R
from pesolens.operators import upsert as U
from pesolens.operators.projection import with_original_spelling
from pesolens.operators.rates import normalize_rates as _normalize_rates
from pesolens.plans import inputs
from pesolens.plans.fraud import DATASET_ROWS_SQL, ENRICHED_SQL
from pesolens.plans.concurrency import DEFAULT_JOBS, run_all
from pesolens.session import path_exists, run_dir
from pesolens.sources import versioned
from pesolens.sources.tables import read_parquet, read_table
from pesolens.sources.text import nan_as_null, read_csv, read_export, timestamps_as_dates, write_csv

RUN_SCHEMA = T.StructType([
    T.StructField("tabla", T.StringType()), T.StructField("filas", T.LongType()),
    T.StructField("archivo", T.StringType()), T.StructField("estatus", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("segundos", T.DoubleType()),
])

DATASET_SCHEMA = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("filas", T.LongType())])

# Staged inputs the transform phase needs, with their declared schemas.
TRANSFORM_INPUTS = {
    "transacciones": schemas.TRANSACCIONES,
    "clientes": schemas.CLIENTES,
    "cuentas": schemas.CUENTAS,
    "tipo_cambio": schemas.TIPO_CAMBIO,
}


@dataclass
class RunRecord:
    tabla: str
    filas: int
    archivo: str | None
    estatus: str
    error: str | None
    segundos: float

    def as_tuple(self):
        return (self.tabla, self.filas, self.archivo, self.estatus, self.error, self.segundos)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> int:
    """Write ``df`` to ``path`` (replacing it) and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("filas"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if fmt == "csv":
        write_csv(observed, path)
    else:
        writer.format(fmt).save(path)
    return int(obs.get["filas"])


def write_datasets(datasets: dict[str, DataFrame], out_dir: str, fmt: str = "parquet",
                   max_jobs: int = DEFAULT_JOBS) -> list[tuple[str, int]]:
    """Write each named dataset to ``out_dir/<name>``, replacing the previous version; rows written per dataset.

    The writes are independent jobs and run side by side.
    """
    tasks = [lambda n=name, d=df: (n, write_counted(d, f"{out_dir}/{n}", fmt)) for name, df in datasets.items()]
    return run_all(tasks, max_jobs)


def copy_table(name: str, build, path: str) -> RunRecord:
    """Write the rows that ``build`` gives to ``path``; a failure is recorded, not raised."""
    start = time.monotonic()
    try:
        rows = write_counted(build(), path)
        return RunRecord(name, rows, path, "ok", None, time.monotonic() - start)
    except Exception as exc:
        return RunRecord(name, 0, None, "error", f"{type(exc).__name__}: {exc}", time.monotonic() - start)


def snapshot_tables(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str,
    tables: list[str] = schemas.SNAPSHOT_TABLES,
    max_jobs: int = DEFAULT_JOBS,
) -> list[RunRecord]:
    """Copy each source table to ``staging_dir/<table>`` and the clean rate series to ``tipo_cambio``.

    A source that fails is recorded as an error and the others still run.  The
    copies are independent jobs and run side by side.
    """
    tasks = [
        lambda n=name: copy_table(n, lambda: read_table(spark, data_dir, n), f"{staging_dir}/{n}")
        for name in tables
    ]
    tasks.append(lambda: copy_table(
        "tipo_cambio",
        lambda: _normalize_rates(read_table(spark, data_dir, "tipo_cambio_archivos")),
        f"{staging_dir}/tipo_cambio",
    ))
    return run_all(tasks, max_jobs)


def records_frame(spark: SparkSession, records: list[RunRecord]) -> DataFrame:
    return spark.createDataFrame([r.as_tuple() for r in records], RUN_SCHEMA)


def extract_snapshot(spark: SparkSession, data_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Copy every source table and the cleaned rate series to staging; one run row per source."""
    staging_dir = staging_dir or run_dir(spark, data_dir, "staging")
    return records_frame(spark, snapshot_tables(spark, data_dir, staging_dir))


def read_staged(spark: SparkSession, staging_dir: str) -> dict[str, DataFrame]:
    """The staged transform inputs with declared schemas; fails when one is missing or was not written to its end."""
    missing = [n for n in TRANSFORM_INPUTS if not path_exists(spark, f"{staging_dir}/{n}/_SUCCESS")]
    if missing:
        raise FileNotFoundError(f"staged inputs missing or unfinished under {staging_dir}: {', '.join(missing)}")
    return {n: read_parquet(spark, f"{staging_dir}/{n}", s) for n, s in TRANSFORM_INPUTS.items()}


def build_datasets(
    spark: SparkSession,
    staged: dict[str, DataFrame],
    out_dir: str,
    as_of: dt.date | str = E.DEFAULT_AS_OF,
    fmt: str = "parquet",
    match_missing_customers: bool = False,
    original_spelling: bool = False,
) -> list[tuple[str, int]]:
    """Write the five fraud datasets under ``out_dir/<dataset>``; returns (dataset, rows written).

    The alerts are written first and the reports are computed from the written alerts
    (they only need flagged rows), so the enrichment join runs once.  The summary's
    number of all rows is counted before any join.  ``original_spelling`` heads the
    year columns with their accented names.
    """
    spelled = with_original_spelling if original_spelling else lambda df: df
    tx = staged["transacciones"]
    hot = inputs.detect_hot_keys(spark, tx)
    enriched = E.enrich_transactions(
        tx, staged["clientes"], staged["cuentas"], staged["tipo_cambio"], as_of,
        hot_customers=hot["id_cliente"], hot_accounts=hot["num_cuenta"],
        match_missing_customers=match_missing_customers,
    )
    results = []
    alerts_path = f"{out_dir}/alertas_fraude"
    results.append(("alertas_fraude", write_counted(spelled(E.fraud_alerts(enriched)), alerts_path, fmt)))
    if fmt == "csv":
        alerts = read_csv(spark, alerts_path, _alert_schema(enriched))
    else:
        alerts = spark.read.parquet(alerts_path).toDF(*schemas.ALERT_COLUMNS)
    alerts = alerts.withColumn("es_fraude_potencial", F.lit(True))
    reports = {
        "fraude_por_categoria": R.fraud_by_category(alerts),
        "fraude_por_canal": R.fraud_by_channel(alerts),
        "fraude_por_mes": R.fraud_by_month(alerts),
        "resumen_general": R.fraud_summary(alerts, E.enriched_row_counts(
            tx, staged["clientes"], staged["cuentas"], staged["tipo_cambio"],
            match_missing_customers=match_missing_customers)),
    }
    return results + write_datasets({name: spelled(df) for name, df in reports.items()}, out_dir, fmt)


def _alert_schema(enriched: DataFrame) -> T.StructType:
    return T.StructType([enriched.schema[c] for c in schemas.ALERT_COLUMNS])


def transform_staged(
    spark: SparkSession,
    staging_dir: str,
    out_dir: str,
    as_of: dt.date | str = E.DEFAULT_AS_OF,
    fmt: str = "parquet",
) -> DataFrame:
    """Transform phase: staged inputs -> five datasets; one row per dataset with the rows written."""
    staged = read_staged(spark, staging_dir)
    return spark.createDataFrame(build_datasets(spark, staged, out_dir, as_of, fmt), DATASET_SCHEMA)


def transform_exports(spark: SparkSession, export_dir: str, out_dir: str,
                      as_of: dt.date | str = E.DEFAULT_AS_OF) -> DataFrame:
    """Build the five datasets from text exports and write them as text; the alerts read back from it.

    ``export_dir`` holds one headed CSV file or folder ``<name>.csv`` for each transform input.  A
    missing one stops the job before anything is written.  Transactions without a customer id get
    the customer row without one, if there is such a row.
    """
    paths = {name: f"{export_dir}/{name}.csv" for name in TRANSFORM_INPUTS}
    missing = [name for name, path in paths.items() if not path_exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"text exports missing under {export_dir}: {', '.join(missing)}")
    staged = {name: read_export(spark, path, TRANSFORM_INPUTS[name]) for name, path in paths.items()}
    build_datasets(spark, staged, out_dir, as_of, "csv", match_missing_customers=True, original_spelling=True)
    enriched = E.enrich_transactions(*staged.values(), as_of)
    return read_csv(spark, f"{out_dir}/alertas_fraude", _alert_schema(enriched))


def transform_datasets(spark: SparkSession, data_dir: str, as_of: dt.date | str = E.DEFAULT_AS_OF) -> DataFrame:
    """Stage the sources of ``data_dir``, then build and write the five fraud datasets from staging."""
    root = run_dir(spark, data_dir, "transform")
    staging_dir = f"{root}/staging"
    records = snapshot_tables(spark, data_dir, staging_dir, ["transacciones", "clientes", "cuentas"])
    failed = [r.tabla for r in records if r.estatus != "ok"]
    if failed:
        raise RuntimeError(f"extract failed for {', '.join(failed)}; nothing was transformed")
    return transform_staged(spark, staging_dir, f"{root}/datasets", as_of)


def alerts_partitioned_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fraud alerts partitioned by month (undated ones in their own partition); rows per partition.

    Rows are rebalanced by month before the write, so each month is written by
    few tasks, and a hot month is split by adaptive execution instead of
    landing in one task.
    """
    target = out_dir or run_dir(spark, data_dir, "alerts_by_month")
    alerts = E.fraud_alerts(inputs.enriched(spark, data_dir))
    alerts.hint("rebalance", "anio_mes").write.mode("overwrite").partitionBy("anio_mes").parquet(target)
    written = spark.read.schema(alerts.schema).parquet(target)
    return written.groupBy("anio_mes").agg(F.count(F.lit(1)).alias("filas"))


def csv_read_declared_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the payments as UTF-8 CSV and read them back with their declared types, losslessly."""
    target = out_dir or run_dir(spark, data_dir, "exports", "pagos_csv")
    write_csv(read_table(spark, data_dir, "pagos"), target)
    return read_csv(spark, target, schemas.PAGOS)


def staging_csv_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a date-only CSV staging copy of the transactions and read it back with DATE columns."""
    target = out_dir or run_dir(spark, data_dir, "exports", "transacciones_fechas_csv")
    write_csv(nan_as_null(read_table(spark, data_dir, "transacciones")), target, dates_only=True)
    return read_csv(spark, target, timestamps_as_dates(schemas.TRANSACCIONES))


def upsert_into(spark: SparkSession, batch: DataFrame, table_dir: str, version: int | None = None) -> DataFrame:
    """Merge ``batch`` into the versioned staging table at ``table_dir``; returns the new version.

    With ``version`` given (a stream batch id plus one), the merge starts from the
    newest version below it, so replaying a batch rewrites the same version.
    """
    versions = versioned.complete_versions(spark, table_dir)
    if version is None:
        version = (versions[-1] + 1) if versions else 1
    current = versioned.latest(spark, table_dir, batch.schema, below=version)
    merged = U.merge(current, batch)
    path = versioned.write_version(merged, table_dir, version)
    return spark.read.schema(batch.schema).parquet(path)


def staging_upsert_transactions(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all transactions into an empty staging table keyed by id: one current version per id."""
    table_dir = table_dir or run_dir(spark, data_dir, "staging_upsert", f"run-{time.time_ns()}")
    return upsert_into(spark, read_table(spark, data_dir, "transacciones"), table_dir)


# Reference SQL (DuckDB) for the staging jobs whose result is fixed by the source rows.
CSV_READ_DECLARED_SCHEMA_SQL = "SELECT * FROM pagos"

STAGING_CSV_DATES_SQL = """
SELECT id_transaccion, id_cliente, num_cuenta, CAST(fecha AS DATE) AS fecha,
       CASE WHEN isnan(monto) THEN NULL ELSE monto END AS monto, tipo, categoria, comercio, canal,
       latitud, longitud, es_fraude_potencial, CAST(fecha_registro AS DATE) AS fecha_registro
FROM transacciones
"""

STAGING_UPSERT_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id_transaccion
    ORDER BY fecha_registro DESC NULLS LAST,
             CASE WHEN isnan(monto) THEN NULL ELSE monto END DESC NULLS LAST,
             CASE WHEN es_fraude_potencial THEN 2 WHEN NOT es_fraude_potencial THEN 1 ELSE 0 END DESC) AS rn
  FROM transacciones WHERE id_transaccion IS NOT NULL
) WHERE rn = 1
"""

TRANSFORM_DATASETS_SQL = DATASET_ROWS_SQL + "SELECT dataset, CAST(filas AS BIGINT) AS filas FROM dataset_rows"

ALERTS_PARTITIONED_BY_MONTH_SQL = ENRICHED_SQL + "SELECT anio_mes, count(*) AS filas FROM flagged GROUP BY anio_mes"
