"""Data-quality jobs over the banking tables of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pesolens.operators import quality as Q
from pesolens.operators.enrich import DEFAULT_AS_OF
from pesolens.plans import inputs
from pesolens.session import run_dir


def complete_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows with no missing value in any column (NaN balance counts as missing)."""
    return Q.complete_rows(inputs.accounts(spark, data_dir), nan_columns=("saldo",))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose customer or account is missing from the customer and account tables."""
    return Q.orphan_transactions(
        inputs.transactions(spark, data_dir), inputs.customers(spark, data_dir), inputs.accounts(spark, data_dir),
        inputs.hot_keys(spark, data_dir, "id_cliente"), inputs.hot_keys(spark, data_dir, "num_cuenta"),
    )


def dimension_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids and account numbers stored more than once."""
    return Q.dimension_key_duplicates(inputs.customers(spark, data_dir), inputs.accounts(spark, data_dir))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, exact re-sends told from corrected versions."""
    return Q.repeated_transactions(inputs.transactions(spark, data_dir))


def transaction_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transactions failing basic rules; the failing rows are written to a quarantine table."""
    failures = Q.transaction_validation(
        inputs.transactions(spark, data_dir), inputs.customers(spark, data_dir), inputs.accounts(spark, data_dir),
        inputs.hot_keys(spark, data_dir, "id_cliente"), inputs.hot_keys(spark, data_dir, "num_cuenta"),
    )
    target = out_dir or run_dir(spark, data_dir, "quarantine", "transacciones")
    failures.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("id_transaccion", "motivos")


def customer_birth_date_anomalies(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customer rows whose birth date gives no usable age: missing, future, zero or over 120 years."""
    return Q.customer_birth_date_anomalies(inputs.customers(spark, data_dir), as_of)


def account_owner_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions made by a customer other than the registered holder of the account used."""
    return Q.account_owner_mismatch(inputs.transactions(spark, data_dir), inputs.accounts(spark, data_dir),
                                    inputs.hot_keys(spark, data_dir, "num_cuenta"))


def late_registered_transactions(spark: SparkSession, data_dir: str, limit_seconds: float = 3600.0) -> DataFrame:
    """Transactions recorded more than ``limit_seconds`` (default one hour) after they happened."""
    return Q.late_registered(inputs.transactions(spark, data_dir), limit_seconds)


# Reference SQL (DuckDB) for the quality jobs, over the raw tables.
COMPLETE_ACCOUNTS_SQL = """
SELECT * FROM cuentas
WHERE num_cuenta IS NOT NULL AND id_cliente IS NOT NULL AND tipo_cuenta IS NOT NULL AND saldo IS NOT NULL
  AND NOT isnan(saldo) AND estatus IS NOT NULL AND fecha_apertura IS NOT NULL
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT id_transaccion, id_cliente, num_cuenta,
         id_cliente IS NULL OR id_cliente NOT IN (SELECT id_cliente FROM clientes WHERE id_cliente IS NOT NULL) AS sin_cliente,
         num_cuenta IS NULL OR num_cuenta NOT IN (SELECT num_cuenta FROM cuentas WHERE num_cuenta IS NOT NULL) AS sin_cuenta
  FROM transacciones
) WHERE sin_cliente OR sin_cuenta
"""

DIMENSION_KEY_DUPLICATES_SQL = """
SELECT 'clientes' AS tabla, id_cliente AS clave, count(*) AS filas,
       count(DISTINCT (id_cliente, nombre, apellido_paterno, apellido_materno, genero, fecha_nacimiento)) AS versiones
FROM clientes WHERE id_cliente IS NOT NULL GROUP BY id_cliente HAVING count(*) > 1
UNION ALL
SELECT 'cuentas', num_cuenta, count(*),
       count(DISTINCT (num_cuenta, id_cliente, tipo_cuenta, saldo, estatus, fecha_apertura))
FROM cuentas WHERE num_cuenta IS NOT NULL GROUP BY num_cuenta HAVING count(*) > 1
"""

REPEATED_TRANSACTIONS_SQL = """
SELECT id_transaccion, count(*) AS filas,
       count(DISTINCT (id_transaccion, id_cliente, num_cuenta, fecha, monto, tipo, categoria, comercio, canal,
                       latitud, longitud, es_fraude_potencial, fecha_registro)) AS versiones,
       min(fecha_registro) AS primer_registro, max(fecha_registro) AS ultimo_registro
FROM transacciones WHERE id_transaccion IS NOT NULL
GROUP BY id_transaccion HAVING count(*) > 1
"""

TRANSACTION_VALIDATION_SQL = """
SELECT id_transaccion, motivos FROM (
  SELECT id_transaccion, list_filter([
      CASE WHEN id_cliente IS NULL OR id_cliente NOT IN (SELECT id_cliente FROM clientes WHERE id_cliente IS NOT NULL) THEN 'cliente_desconocido' END,
      CASE WHEN num_cuenta IS NULL OR num_cuenta NOT IN (SELECT num_cuenta FROM cuentas WHERE num_cuenta IS NOT NULL) THEN 'cuenta_desconocida' END,
      CASE WHEN fecha_registro < fecha THEN 'registro_previo' END,
      CASE WHEN es_fraude_potencial IS NULL THEN 'sin_bandera' END,
      CASE WHEN fecha IS NULL THEN 'sin_fecha' END,
      CASE WHEN monto IS NULL OR isnan(monto) THEN 'sin_monto' END
    ], lambda x: x IS NOT NULL) AS motivos
  FROM transacciones
) WHERE len(motivos) > 0
"""

CUSTOMER_BIRTH_DATE_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT id_cliente, fecha_nacimiento, edad,
         CASE WHEN fecha_nacimiento IS NULL THEN 'sin_fecha'
              WHEN edad < 0 OR fecha_nacimiento > DATE '2025-01-01' THEN 'futura'
              WHEN edad = 0 THEN 'cero'
              WHEN edad > 120 THEN 'mayor_120' END AS motivo
  FROM (SELECT *, CAST(floor(date_diff('day', fecha_nacimiento, DATE '2025-01-01') / 365.0) AS BIGINT) AS edad FROM clientes)
) WHERE motivo IS NOT NULL
"""

ACCOUNT_OWNER_MISMATCH_SQL = """
SELECT t.id_transaccion, t.num_cuenta, t.id_cliente, c.id_cliente AS titular
FROM transacciones t JOIN cuentas c ON t.num_cuenta = c.num_cuenta
WHERE t.id_cliente IS NULL OR c.id_cliente IS NULL OR t.id_cliente <> c.id_cliente
"""

LATE_REGISTERED_TRANSACTIONS_SQL = """
SELECT id_transaccion, fecha, fecha_registro,
       date_diff('microsecond', fecha, fecha_registro) / 1e6 AS retraso_segundos
FROM transacciones
WHERE fecha IS NOT NULL AND fecha_registro IS NOT NULL
  AND date_diff('microsecond', fecha, fecha_registro) > 3600000000
"""
