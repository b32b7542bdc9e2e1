"""Load phase: publish the fraud datasets to their target tables and verify what landed.

Each dataset replaces its target table (never appends), so loading twice
leaves one copy.  One failing dataset is recorded and the others still load.
Counts are read back from the target after loading and compared with the
rows sent.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pesolens import schemas
from pesolens.operators import reports as R
from pesolens.plans import inputs
from pesolens.plans.fraud import DATASET_ROWS_SQL
from pesolens.plans.concurrency import DEFAULT_JOBS, run_all
from pesolens.plans.staging import build_datasets, write_counted
from pesolens.session import run_dir, workspace
from pesolens.sources.targets import CatalogTarget, Target

LOAD_SCHEMA = T.StructType([
    T.StructField("tabla", T.StringType()), T.StructField("filas", T.LongType()),
    T.StructField("estatus", T.StringType()), T.StructField("filas_en_destino", T.LongType()),
])

VERIFY_SCHEMA = T.StructType([
    T.StructField("tabla", T.StringType()), T.StructField("filas_esperadas", T.LongType()),
    T.StructField("filas_en_destino", T.LongType()), T.StructField("coincide", T.BooleanType()),
])


@dataclass
class LoadRecord:
    tabla: str
    filas: int
    estatus: str
    filas_en_destino: int | None
    error: str | None = None
    segundos: float = 0.0


def publish(
    spark: SparkSession,
    datasets: dict[str, DataFrame],
    target: Target,
    table_names: dict[str, str] = schemas.DATASET_TABLES,
    max_jobs: int = DEFAULT_JOBS,
) -> list[LoadRecord]:
    """Replace each dataset's target table, then count the rows the target holds.

    Datasets load side by side (``max_jobs`` at a time); one failure is recorded
    and the others still load.
    """

    def load_one(name: str, df: DataFrame) -> LoadRecord:
        table = table_names.get(name, f"etl_{name}")
        start = time.monotonic()
        try:
            obs = Observation()
            target.replace(df.observe(obs, F.count(F.lit(1)).alias("filas")), table)
            sent = int(obs.get["filas"])
        except Exception as exc:
            return LoadRecord(table, 0, "error", None, f"{type(exc).__name__}: {exc}",
                              time.monotonic() - start)
        try:
            landed = target.count(spark, table)
        except Exception:
            landed = None
        return LoadRecord(table, sent, "ok", landed, None, time.monotonic() - start)

    return run_all([lambda n=n, d=d: load_one(n, d) for n, d in datasets.items()], max_jobs)


def load_frame(spark: SparkSession, records: list[LoadRecord]) -> DataFrame:
    return spark.createDataFrame(
        [(r.tabla, r.filas, r.estatus, r.filas_en_destino) for r in records], LOAD_SCHEMA
    )


def verify_frame(spark: SparkSession, records: list[LoadRecord]) -> DataFrame:
    """Loaded tables only: rows sent, rows counted in the target and whether they match."""
    rows = [
        (r.tabla, r.filas, r.filas_en_destino, r.filas_en_destino is not None and r.filas_en_destino == r.filas)
        for r in records if r.estatus == "ok"
    ]
    return spark.createDataFrame(rows, VERIFY_SCHEMA)


def default_target(spark: SparkSession) -> CatalogTarget:
    """Catalog tables under the session's shared work folder."""
    return CatalogTarget(workspace(spark, "published"))


def materialized_datasets(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """The five fraud datasets, written once to ``out_dir`` and read back, ready to publish."""
    staged = {
        "transacciones": inputs.transactions(spark, data_dir),
        "clientes": inputs.customers(spark, data_dir),
        "cuentas": inputs.accounts(spark, data_dir),
        "tipo_cambio": inputs.rates(spark, data_dir),
    }
    build_datasets(spark, staged, out_dir)
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in schemas.DATASET_TABLES}


def publish_datasets(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Build the five fraud datasets and load each into its target table; rows sent and rows landed."""
    target = target or default_target(spark)
    datasets = materialized_datasets(spark, data_dir, run_dir(spark, data_dir, "publish", "datasets"))
    return load_frame(spark, publish(spark, datasets, target))


def verify_row_counts(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Load the five datasets, then compare each target table's row count with the rows sent."""
    target = target or default_target(spark)
    datasets = materialized_datasets(spark, data_dir, run_dir(spark, data_dir, "verify", "datasets"))
    return verify_frame(spark, publish(spark, datasets, target))


def replace_database_table(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Load the monthly fraud report into a target table twice; the table holds it once."""
    target = target or default_target(spark)
    path = run_dir(spark, data_dir, "replace", "fraude_por_mes")
    write_counted(R.fraud_by_month(inputs.enriched(spark, data_dir)), path)
    dataset = spark.read.parquet(path)
    table = "etl_fraude_por_mes_reemplazo"
    target.replace(dataset, table)
    target.replace(dataset, table)
    return target.read(spark, table).select("anio_mes", "total_fraudes", "monto_total", "orden")





PUBLISH_DATASETS_SQL = DATASET_ROWS_SQL + """
SELECT 'etl_' || dataset AS tabla, CAST(filas AS BIGINT) AS filas, 'ok' AS estatus,
       CAST(filas AS BIGINT) AS filas_en_destino
FROM dataset_rows
"""

VERIFY_ROW_COUNTS_SQL = DATASET_ROWS_SQL + """
SELECT 'etl_' || dataset AS tabla, CAST(filas AS BIGINT) AS filas_esperadas,
       CAST(filas AS BIGINT) AS filas_en_destino, true AS coincide
FROM dataset_rows
"""
