"""Jobs for fraud analysts over a data folder: cases, rings, jumps, payments to recall, model features.

All of them work on the current version of each transaction, not on every delivered row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pesolens.operators import hotspots, identity, sequences
from pesolens.operators.enrich import flagged
from pesolens.operators.upsert import latest_versions
from pesolens.plans import inputs
from pesolens.plans.staging import STAGING_UPSERT_TRANSACTIONS_SQL
from pesolens.session import partitions_for, run_dir
from pesolens.sources.tables import read_table, table_path
from pesolens.sources.work_tables import drop, written


# What tells the versions of a transaction apart.
_VERSION = ("id_transaccion", "fecha_registro", "monto", "es_fraude_potencial")


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The current version of each transaction; with ``columns``, only those and what versions are told apart by."""
    tx = inputs.transactions(spark, data_dir)
    return latest_versions(tx.select(*_VERSION, *columns) if columns else tx)


def payments_after_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments made from an account within three days after a flagged transaction on it."""
    return sequences.payments_after_fraud(read_table(spark, data_dir, "pagos"), flagged(_current(spark, data_dir)))


def fraud_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's flagged transactions in cases, with the accounts touched and the cards still to block."""
    fraud = flagged(_current(spark, data_dir))
    return sequences.case_files(fraud, read_table(spark, data_dir, "tarjetas"))


def customer_location_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions over 300 km from the customer's previous one within three hours."""
    current = _current(spark, data_dir, "id_cliente", "fecha", "latitud", "longitud")
    return sequences.location_jumps(written(current, "current-transactions"))


def transaction_velocity_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a feature table that describes each transaction by what its customer did before it."""
    target = out_dir or run_dir(spark, data_dir, "features", "velocity")
    with partitions_for(spark, table_path(data_dir, "transacciones")):
        current = written(_current(spark, data_dir, "id_cliente", "fecha", "comercio"), "current-transactions")
        features = sequences.velocity_features(current)
        features.write.mode("overwrite").parquet(target)
    drop(current)
    return spark.read.schema(features.schema).parquet(target)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customers tied by shared accounts, directly or through others, with their flagged transactions."""
    current = _current(spark, data_dir, "id_cliente", "num_cuenta")
    tx = written(current.select("id_cliente", "num_cuenta", "es_fraude_potencial"), "account-use")
    return identity.fraud_rings(tx, inputs.accounts(spark, data_dir))


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas where at least ten flagged transactions lie within five kilometres of each other."""
    return hotspots.hotspots(flagged(_current(spark, data_dir)))


def customer_identity_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers registered under several ids who appear to be one person, by name and birth date."""
    return identity.identity_matches(inputs.customers(spark, data_dir))


# Reference SQL (DuckDB) over the raw tables.
_CURRENT_SQL = f"""
WITH RECURSIVE actual AS (
  SELECT * REPLACE (CASE WHEN isnan(monto) THEN NULL ELSE monto END AS monto) FROM ({STAGING_UPSERT_TRANSACTIONS_SQL})
), fraude AS (SELECT * FROM actual WHERE es_fraude_potencial AND fecha IS NOT NULL)
"""

PAYMENTS_AFTER_FRAUD_SQL = _CURRENT_SQL + """
SELECT p.id_pago, p.num_cuenta, p.fecha, p.monto, p.estatus, count(*) AS fraudes_previos,
       coalesce(CAST(sum(CAST(f.monto AS DECIMAL(30,6))) AS DOUBLE), 0.0) AS monto_fraude, max(f.fecha) AS ultimo_fraude
FROM pagos p JOIN fraude f ON f.num_cuenta = p.num_cuenta AND f.fecha BETWEEN p.fecha - INTERVAL 72 HOUR AND p.fecha
GROUP BY ALL
"""

FRAUD_CASE_FILES_SQL = _CURRENT_SQL + r"""
, marked AS (
  SELECT *, coalesce(fecha - lag(fecha) OVER w > INTERVAL 72 HOUR, true) AS abre FROM fraude
  WINDOW w AS (PARTITION BY id_cliente ORDER BY fecha, id_transaccion)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE abre) OVER (PARTITION BY id_cliente ORDER BY fecha, id_transaccion) AS caso FROM marked
), cases AS (
  SELECT id_cliente, min(fecha) AS inicio, max(fecha) AS fin, count(*) AS total_fraudes,
         coalesce(CAST(sum(CAST(monto AS DECIMAL(30,6))) AS DOUBLE), 0.0) AS monto_total,
         list_sort(list(DISTINCT num_cuenta)) AS cuentas
  FROM numbered GROUP BY id_cliente, caso
)
SELECT *, coalesce((
  SELECT list_sort(list(DISTINCT id_tarjeta)) FROM tarjetas
  WHERE list_contains(cuentas, num_cuenta) AND lower(regexp_replace(estatus, '^\s+|\s+$', '', 'g')) = 'activa'
), []) AS tarjetas_activas FROM cases
"""

CUSTOMER_LOCATION_JUMPS_SQL = _CURRENT_SQL + """
, placed AS (
  SELECT * FROM actual WHERE fecha IS NOT NULL AND NOT isnan(latitud) AND NOT isnan(longitud)
    AND NOT (latitud = 0 AND longitud = 0)
), chained AS (
  SELECT *, lag(id_transaccion) OVER w AS id_anterior, lag(fecha) OVER w AS fecha_anterior,
         lag(latitud) OVER w AS lat, lag(longitud) OVER w AS lon,
         coalesce(fecha - lag(fecha) OVER w > INTERVAL 3 HOUR, true) AS abre
  FROM placed WINDOW w AS (PARTITION BY id_cliente ORDER BY fecha, id_transaccion)
), sessions AS (
  SELECT *, max(CASE WHEN abre THEN fecha END) OVER (PARTITION BY id_cliente ORDER BY fecha, id_transaccion) AS sesion_inicio,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitud - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitud)) * pow(sin(radians(longitud - lon) / 2), 2)))) AS km
  FROM chained
)
SELECT id_transaccion, id_cliente, fecha, id_anterior, fecha_anterior, km, sesion_inicio
FROM sessions WHERE es_fraude_potencial AND NOT abre AND km > 300
"""

TRANSACTION_VELOCITY_FEATURES_SQL = _CURRENT_SQL + """
, firsts AS (
  SELECT id_cliente, comercio, min(fecha) AS primera FROM actual WHERE comercio IS NOT NULL GROUP BY ALL
)
SELECT id_transaccion, t.id_cliente, count(*) OVER h1 AS previas_1h, count(*) OVER h24 AS previas_24h,
       count(*) OVER d30 AS previas_30d,
       coalesce(CAST(sum(CAST(monto AS DECIMAL(30,6))) OVER h24 AS DOUBLE), 0.0) AS monto_24h,
       CAST(sum(CAST(monto AS DECIMAL(30,6))) OVER d30 AS DOUBLE) / count(monto) OVER d30 AS monto_medio_30d,
       date_diff('microsecond', max(fecha) OVER antes, fecha) / 1e6 AS segundos_desde_anterior,
       fecha = primera AS comercio_nuevo, es_fraude_potencial
FROM actual t LEFT JOIN firsts f ON t.id_cliente = f.id_cliente AND t.comercio = f.comercio
WHERE fecha IS NOT NULL
WINDOW h1 AS (PARTITION BY t.id_cliente ORDER BY fecha
              RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       h24 AS (PARTITION BY t.id_cliente ORDER BY fecha
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       d30 AS (PARTITION BY t.id_cliente ORDER BY fecha
               RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       antes AS (PARTITION BY t.id_cliente ORDER BY fecha
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

FRAUD_RINGS_SQL = _CURRENT_SQL + """
, uses AS (
  SELECT id_cliente, num_cuenta FROM actual WHERE id_cliente IS NOT NULL AND num_cuenta IS NOT NULL
  UNION SELECT id_cliente, num_cuenta FROM cuentas WHERE id_cliente IS NOT NULL AND num_cuenta IS NOT NULL
), ties AS (
  SELECT DISTINCT a.id_cliente AS a, b.id_cliente AS b FROM uses a JOIN uses b USING (num_cuenta)
  WHERE a.id_cliente <> b.id_cliente
), reach AS (
  SELECT DISTINCT a AS id_cliente, a AS otro FROM ties
  UNION SELECT r.id_cliente, t.b FROM reach r JOIN ties t ON r.otro = t.a
), members AS (SELECT id_cliente, min(otro) AS anillo FROM reach GROUP BY id_cliente),
counted AS (SELECT id_cliente, count(*) AS n FROM actual WHERE es_fraude_potencial GROUP BY id_cliente)
SELECT id_cliente, anillo, count(*) OVER (PARTITION BY anillo) AS clientes_en_anillo,
       CAST(sum(coalesce(n, 0)) OVER (PARTITION BY anillo) AS BIGINT) AS total_fraudes
FROM members LEFT JOIN counted USING (id_cliente)
"""

FRAUD_HOTSPOTS_SQL = _CURRENT_SQL + """
, puntos AS (
  SELECT * FROM actual WHERE es_fraude_potencial AND NOT isnan(latitud) AND NOT isnan(longitud)
     AND (latitud <> 0 OR longitud <> 0)
), cerca AS (
  SELECT a.id_transaccion AS a, b.id_transaccion AS b FROM puntos a JOIN puntos b
    ON 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitud - a.latitud) / 2), 2)
       + cos(radians(a.latitud)) * cos(radians(b.latitud)) * pow(sin(radians(b.longitud - a.longitud) / 2), 2)))) <= 5
), densos AS (SELECT a AS id FROM cerca GROUP BY a HAVING count(*) >= 10),
lazos AS (SELECT a, b FROM cerca WHERE a IN (FROM densos) AND b IN (FROM densos)),
alcance AS (SELECT id, id AS otro FROM densos UNION SELECT r.id, l.b FROM alcance r JOIN lazos l ON r.otro = l.a),
focos AS (SELECT id, min(otro) AS foco FROM alcance GROUP BY id),
filas AS (SELECT DISTINCT a, foco FROM cerca JOIN focos ON b = id)
SELECT foco, count(*) AS total_fraudes, coalesce(CAST(sum(CAST(monto AS DECIMAL(30,6))) AS DOUBLE), 0.0) AS monto_total,
       min(latitud) AS latitud_min, max(latitud) AS latitud_max, min(longitud) AS longitud_min, max(longitud) AS longitud_max
FROM filas JOIN puntos ON a = id_transaccion GROUP BY foco
"""

CUSTOMER_IDENTITY_MATCHES_SQL = r"""
SELECT trim(regexp_replace(lower(strip_accents(concat_ws(' ', nombre, apellido_paterno, apellido_materno))), '\s+', ' ', 'g'))
         AS nombre_completo,
       fecha_nacimiento, list_sort(list(DISTINCT id_cliente)) AS ids
FROM clientes WHERE fecha_nacimiento <> DATE '1900-01-01'
GROUP BY 1, 2 HAVING count(DISTINCT id_cliente) > 1
"""
