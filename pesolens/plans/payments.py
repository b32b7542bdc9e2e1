"""Payment jobs of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pesolens.operators import payments as P
from pesolens.sources.tables import read_table


def payment_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per month and status with exact totals and each status's share of the month."""
    return P.payment_status_by_month(read_table(spark, data_dir, "pagos"))


# Reference SQL (DuckDB) for the payment jobs, over the raw table pagos.
PAYMENT_STATUS_BY_MONTH_SQL = """
SELECT anio_mes, estatus, filas, monto_total,
       round_even(filas * 100.0 / sum(filas) OVER (PARTITION BY anio_mes) * 10000, 0) / 10000 AS porcentaje_mes
FROM (
  SELECT strftime(fecha, '%Y-%m') AS anio_mes, estatus, count(*) AS filas,
         coalesce(CAST(sum(CAST(CASE WHEN isnan(monto) THEN NULL ELSE monto END AS DECIMAL(30,6))) AS DOUBLE), 0.0) AS monto_total
  FROM pagos GROUP BY 1, 2
)
"""
