"""The monthly fraud report, kept up to date by monthly batches, and every figure a batch revised.

A batch holds the rows posted in one calendar month.  Its effects are written under its own number:
the current version of each transaction it touched, the report after it and the revisions it made.
The report is written last and marks the batch as done; a batch that was stopped half-way is done
again over its own files, and one that is delivered again is skipped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesolens.functions.columns import exact_money, is_true, year_month
from pesolens.operators.upsert import latest_versions
from pesolens.plans import inputs
from pesolens.session import run_dir, table_version
from pesolens.sources import versioned
from pesolens.sources.tables import table_path

VERSION_SCHEMA = "id_transaccion long, anio_mes string, cuenta int, importe decimal(30,6)"
REPORT_SCHEMA = "anio_mes string, total_fraudes long, importe decimal(38,6)"
REVISION_SCHEMA = (
    "lote string, anio_mes string, total_anterior long, total_fraudes long, monto_anterior double, monto_total double"
)
SMALLEST_CHANGE = 0.005


def batch_number(month: str) -> int:
    """Number of the batch 'yyyy-MM'; later months have higher numbers."""
    year, number = month.split("-")
    return int(year) * 12 + int(number)


def apply_batch(spark: SparkSession, batch: DataFrame, month: str, state_dir: str) -> bool:
    """Bring the report under ``state_dir`` up to date with the rows posted in ``month``; False if that was done before.

    Batches come in time order, so a transaction's row in this batch replaces any earlier one.
    """
    version = batch_number(month)
    done = versioned.complete_versions(spark, f"{state_dir}/informe")
    if done and version <= done[-1]:
        return False

    counted = is_true("es_fraude_potencial")
    new = latest_versions(batch).select(
        "id_transaccion", year_month(F.to_date("fecha")).alias("anio_mes"),
        counted.cast("int").alias("cuenta"), F.when(counted, exact_money("monto")).alias("importe"))
    versioned.write_version(new, f"{state_dir}/versiones", version)
    new = spark.read.schema(VERSION_SCHEMA).parquet(versioned.version_path(f"{state_dir}/versiones", version))

    changes = new.select("anio_mes", "cuenta", "importe")
    if done:
        paths = [versioned.version_path(f"{state_dir}/versiones", v) for v in done]
        earlier = spark.read.schema(VERSION_SCHEMA).option("basePath", f"{state_dir}/versiones").parquet(*paths)
        earlier = earlier.withColumn("lote", F.regexp_extract(F.input_file_name(), r"version=(\d+)", 1))
        replaced = earlier.join(new.select("id_transaccion"), "id_transaccion", "left_semi").groupBy("id_transaccion").agg(
            F.max_by(F.struct("anio_mes", "cuenta", "importe"), "lote").alias("v")).select("v.*")
        changes = changes.unionByName(replaced.select("anio_mes", (-F.col("cuenta")).alias("cuenta"), (-F.col("importe")).alias("importe")))
    before = versioned.latest(spark, f"{state_dir}/informe", REPORT_SCHEMA) if done else spark.createDataFrame([], REPORT_SCHEMA)

    zero = F.lit(0).cast("decimal(38,6)")
    changes = changes.groupBy("anio_mes").agg(
        F.sum("cuenta").alias("mas"), F.coalesce(F.sum("importe"), zero).cast("decimal(38,6)").alias("importe_mas"))
    both = before.alias("b").join(changes.alias("c"), F.col("b.anio_mes").eqNullSafe(F.col("c.anio_mes")), "full")
    figures = both.select(
        F.coalesce("b.anio_mes", "c.anio_mes").alias("anio_mes"),
        F.coalesce("total_fraudes", F.lit(0)).alias("total_anterior"), F.coalesce("importe", zero).alias("importe_anterior"),
        F.coalesce("mas", F.lit(0)).alias("mas"), F.coalesce("importe_mas", zero).alias("importe_mas"),
    )
    # One row per calendar month: small enough to compute once and write twice from the driver.
    figures = spark.createDataFrame(figures.toArrow()).coalesce(1)
    total, amount = F.col("total_anterior") + F.col("mas"), F.col("importe_anterior") + F.col("importe_mas")
    revised = figures.where((F.col("mas") != 0) | (F.abs("importe_mas") >= SMALLEST_CHANGE)).select(
        F.lit(month).alias("lote"), "anio_mes", "total_anterior", total.alias("total_fraudes"),
        F.col("importe_anterior").cast("double").alias("monto_anterior"), amount.cast("double").alias("monto_total"))
    versioned.write_version(revised, f"{state_dir}/revisiones", version)
    report = figures.select("anio_mes", total.alias("total_fraudes"), amount.cast("decimal(38,6)").alias("importe"))
    versioned.write_version(report, f"{state_dir}/informe", version)
    return True


def read_revisions(spark: SparkSession, state_dir: str) -> DataFrame:
    """All revisions of the finished batches."""
    done = versioned.complete_versions(spark, f"{state_dir}/informe")
    if not done:
        return spark.createDataFrame([], REVISION_SCHEMA)
    return spark.read.schema(REVISION_SCHEMA).parquet(
        *[versioned.version_path(f"{state_dir}/revisiones", v) for v in done])


def fraud_report_revisions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Feed the transactions to the monthly report month by month, and list every figure that a month revised."""
    if state_dir is None:
        version = table_version(spark, table_path(data_dir, "transacciones"))
        state_dir = run_dir(spark, data_dir, "report_revisions", hashlib.sha1(version.encode()).hexdigest()[:12])
    tx = inputs.transactions(spark, data_dir)
    posted = year_month(F.to_date("fecha_registro"))
    months = [r[0] for r in tx.where(F.col("fecha_registro").isNotNull()).select(posted).distinct().collect()]
    for month in sorted(months):
        first = F.lit(f"{month}-01").cast("timestamp_ntz")
        rows = tx.where((F.col("fecha_registro") >= first) & (F.col("fecha_registro") < F.add_months(first, 1).cast("timestamp_ntz")))
        apply_batch(spark, rows, month, state_dir)
    return read_revisions(spark, state_dir)


# Reference SQL (DuckDB) over the raw table transacciones.
FRAUD_REPORT_REVISIONS_SQL = """
WITH lotes AS (SELECT DISTINCT date_trunc('month', fecha_registro) AS m FROM transacciones WHERE fecha_registro IS NOT NULL),
ranked AS (
  SELECT l.m, t.*, row_number() OVER (
    PARTITION BY l.m, id_transaccion
    ORDER BY fecha_registro DESC, CASE WHEN isnan(monto) THEN NULL ELSE monto END DESC NULLS LAST,
             CASE WHEN es_fraude_potencial THEN 2 WHEN NOT es_fraude_potencial THEN 1 ELSE 0 END DESC) AS rn
  FROM lotes l JOIN transacciones t ON t.fecha_registro < l.m + INTERVAL 1 MONTH
), reports AS (
  SELECT m, strftime(fecha, '%Y-%m') AS anio_mes, count(*) AS n,
         coalesce(sum(CAST(CASE WHEN isnan(monto) THEN NULL ELSE monto END AS DECIMAL(30,6))), 0) AS monto
  FROM ranked WHERE rn = 1 AND es_fraude_potencial GROUP BY 1, 2
), grid AS (
  SELECT l.m, k.anio_mes, coalesce(r.n, 0) AS n, coalesce(r.monto, 0) AS monto
  FROM lotes l CROSS JOIN (SELECT DISTINCT anio_mes FROM reports) k
  LEFT JOIN reports r ON r.m = l.m AND r.anio_mes IS NOT DISTINCT FROM k.anio_mes
), changes AS (
  SELECT *, lag(n, 1, 0) OVER w AS n0, lag(monto, 1, 0) OVER w AS monto0 FROM grid
  WINDOW w AS (PARTITION BY anio_mes ORDER BY m)
)
SELECT strftime(m, '%Y-%m') AS lote, anio_mes, n0 AS total_anterior, n AS total_fraudes,
       CAST(monto0 AS DOUBLE) AS monto_anterior, CAST(monto AS DOUBLE) AS monto_total
FROM changes WHERE n <> n0 OR abs(monto - monto0) >= 0.005
"""
