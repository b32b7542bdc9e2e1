"""Fraud report jobs over the enriched transactions of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pesolens.operators import enrich as E
from pesolens.operators import reports as R
from pesolens.plans import inputs
from pesolens.plans.rates import RATE_LINES_SQL
from pesolens.session import run_dir

AS_OF = E.DEFAULT_AS_OF


def enrich_transactions(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Every transaction with calendar parts, risk band, customer, age segment, account, daily rate and USD amount."""
    return inputs.enriched(spark, data_dir, as_of)


def fraud_alerts(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Every flagged transaction in the 28-column alert layout, written as the alertas_fraude dataset.

    The dataset replaces its previous version; the result is read back from it.
    """
    alerts = E.fraud_alerts(inputs.enriched(spark, data_dir, as_of))
    target = out_dir or run_dir(spark, data_dir, "datasets", "alertas_fraude")
    alerts.write.mode("overwrite").parquet(target)
    return spark.read.schema(alerts.schema).parquet(target)


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count, exact total and mean amount per merchant category, ranked by count."""
    return R.fraud_by_category(inputs.enriched(spark, data_dir))


def fraud_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count, total and share of all flagged rows per channel, ranked by count."""
    return R.fraud_by_channel(inputs.enriched(spark, data_dir))


def fraud_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count and total per calendar month, undated rows as their own group."""
    return R.fraud_by_month(inputs.enriched(spark, data_dir))


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: all rows, flagged rows and rate, flagged totals in pesos and dollars, mean and max."""
    return R.fraud_summary(E.flagged(inputs.enriched(spark, data_dir)), inputs.row_counts(spark, data_dir))


def fraud_by_age_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count, total and mean per customer age segment, unknown ages as a NULL segment."""
    return R.fraud_by_age_segment(inputs.enriched(spark, data_dir))


def fraud_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count, total and largest amount per risk band, unbanded amounts as a NULL band."""
    return R.fraud_by_risk_band(inputs.enriched(spark, data_dir))


def fraud_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count and total per English weekday name."""
    return R.fraud_by_weekday(inputs.enriched(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count, total and share per hour of day."""
    return R.fraud_by_hour(inputs.enriched(spark, data_dir))


def fraud_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count, peso total and dollar total per account type, unmatched accounts included."""
    return R.fraud_by_account_type(inputs.enriched(spark, data_dir))


def fraud_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count and total per gender code as stored."""
    return R.fraud_by_gender(inputs.enriched(spark, data_dir))


def fraud_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged count and total per (category, month)."""
    return R.fraud_by_category_month(inputs.enriched(spark, data_dir))


def fraud_usd_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged dollar total per month and the flagged amounts that lacked a rate for their day."""
    return R.fraud_usd_by_month(inputs.enriched(spark, data_dir))


def fraud_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flagged transactions within each channel."""
    return R.with_fraud_rate(inputs.row_counts(spark, data_dir, "canal"))


def top_fraud_merchants(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` merchants with the largest flagged peso amount."""
    return R.top_fraud_merchants(inputs.enriched(spark, data_dir), n)


def fraud_month_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flagged counts with one column per standard channel and a total."""
    return R.fraud_month_channel_pivot(inputs.enriched(spark, data_dir))


def fraud_by_month_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flagged counts and amounts with running totals."""
    return R.fraud_by_month_cumulative(R.fraud_by_month(inputs.enriched(spark, data_dir)))


def fraud_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in flagged count from the previous calendar month."""
    return R.fraud_month_over_month(R.fraud_by_month(inputs.enriched(spark, data_dir)))


def fraud_rollup_category_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged counts and totals per category and channel with category subtotals and a grand total."""
    return R.fraud_rollup_category_channel(inputs.enriched(spark, data_dir))


def monthly_activity_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """All transactions per month and channel: rows, peso total and flagged rows (no joins)."""
    return R.monthly_activity_by_channel(inputs.transactions(spark, data_dir))


def customer_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with flagged rows: all rows, flagged rows and amount, first and last flagged time."""
    return R.customer_fraud_profile(inputs.transactions(spark, data_dir))


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions whose potential-fraud flag is true, every column unchanged."""
    return E.flagged(inputs.transactions(spark, data_dir))


def transactions_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction converted to dollars with the rate of exactly its calendar day."""
    return E.transactions_usd(inputs.transactions(spark, data_dir), inputs.rates(spark, data_dir))


def transactions_usd_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction converted with the latest rate published on or before its day."""
    return E.transactions_usd_asof(inputs.transactions(spark, data_dir), inputs.rates(spark, data_dir))


def transactions_with_customers(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Each transaction with its customer's names, gender, age and age segment."""
    return E.transactions_with_customers(inputs.transactions(spark, data_dir), inputs.customers(spark, data_dir), as_of,
                                         inputs.hot_keys(spark, data_dir, "id_cliente"))


def transactions_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its account's type, balance and status."""
    return E.transactions_with_accounts(inputs.transactions(spark, data_dir), inputs.accounts(spark, data_dir),
                                        inputs.hot_keys(spark, data_dir, "num_cuenta"))


def transaction_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each transaction time."""
    return E.transaction_calendar_parts(inputs.transactions(spark, data_dir))


def transaction_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk band of each transaction amount."""
    return E.transaction_risk_bands(inputs.transactions(spark, data_dir))


def customer_age_segments(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Age at ``as_of`` and age segment of each customer row."""
    return E.customer_age_segments(inputs.customers(spark, data_dir), as_of)


# Reference SQL (DuckDB) for the fraud jobs, over the raw tables.  ENRICHED_SQL
# defines the CTE ``enriched`` (as_of 2025-01-01); each report selects from it.
_MONEY = "coalesce(CAST(sum(CAST({0} AS DECIMAL(30,6))) AS DOUBLE), 0.0)"

ENRICHED_SQL = RATE_LINES_SQL.rstrip() + r""",
cust AS (
  SELECT id_cliente, nombre, apellido_paterno, apellido_materno, genero,
         CAST(floor(date_diff('day', fecha_nacimiento, DATE '2025-01-01') / 365.0) AS BIGINT) AS edad
  FROM clientes
), cust2 AS (
  SELECT *, CASE WHEN edad > 0 AND edad <= 29 THEN 'Joven (18-29)'
                 WHEN edad > 29 AND edad <= 59 THEN 'Adulto (30-59)'
                 WHEN edad > 59 AND edad <= 120 THEN 'Senior (60+)' END AS segmento_edad
  FROM cust
), tx AS (
  SELECT id_transaccion, id_cliente, num_cuenta, fecha,
         CASE WHEN isnan(monto) THEN NULL ELSE monto END AS monto,
         tipo, categoria, comercio, canal, latitud, longitud, es_fraude_potencial, fecha_registro
  FROM transacciones
), enriched AS (
  SELECT t.id_transaccion, t.fecha,
         strftime(t.fecha, '%Y-%m') AS anio_mes,
         CAST(hour(t.fecha) AS INTEGER) AS hora,
         dayname(t.fecha) AS dia_semana,
         ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(t.fecha)] AS mes,
         CAST(year(t.fecha) AS INTEGER) AS anio,
         t.monto,
         CASE WHEN r.tipo_cambio_mxn_usd <> 0 THEN round_even(t.monto / r.tipo_cambio_mxn_usd * 100, 0) / 100 END AS monto_usd,
         r.tipo_cambio_mxn_usd,
         CASE WHEN coalesce(t.monto, 0) > 0 AND coalesce(t.monto, 0) <= 1000 THEN 'Bajo'
              WHEN coalesce(t.monto, 0) > 1000 AND coalesce(t.monto, 0) <= 5000 THEN 'Medio'
              WHEN coalesce(t.monto, 0) > 5000 THEN 'Alto' END AS nivel_riesgo,
         t.tipo, t.categoria, t.comercio, t.canal, t.latitud, t.longitud,
         t.id_cliente, c.nombre, c.apellido_paterno, c.apellido_materno, c.genero, c.edad, c.segmento_edad,
         t.num_cuenta, a.tipo_cuenta, a.saldo, a.estatus, t.es_fraude_potencial, t.fecha_registro
  FROM tx t
  LEFT JOIN cust2 c ON t.id_cliente = c.id_cliente
  LEFT JOIN cuentas a ON t.num_cuenta = a.num_cuenta
  LEFT JOIN rates r ON CAST(t.fecha AS DATE) = r.fecha
), flagged AS (
  SELECT * FROM enriched WHERE es_fraude_potencial
)
"""

ENRICH_TRANSACTIONS_SQL = ENRICHED_SQL + "SELECT * FROM enriched"

FRAUD_ALERTS_SQL = ENRICHED_SQL + "SELECT * EXCLUDE (es_fraude_potencial, fecha_registro) FROM flagged"

FRAUD_BY_CATEGORY_SQL = ENRICHED_SQL + f"""
SELECT categoria, total_fraudes, monto_total, monto_promedio,
       CAST(row_number() OVER (ORDER BY total_fraudes DESC, categoria ASC) AS INTEGER) AS orden
FROM (
  SELECT categoria, count(id_transaccion) AS total_fraudes, {_MONEY.format('monto')} AS monto_total,
         CAST(sum(CAST(monto AS DECIMAL(30,6))) AS DOUBLE) / count(monto) AS monto_promedio
  FROM flagged WHERE categoria IS NOT NULL GROUP BY categoria
)
"""

FRAUD_BY_CHANNEL_SQL = ENRICHED_SQL + f"""
SELECT canal, total_fraudes, monto_total,
       round_even(total_fraudes * 100.0 / (SELECT count(*) FROM flagged) * 100, 0) / 100 AS porcentaje,
       CAST(row_number() OVER (ORDER BY total_fraudes DESC, canal ASC) AS INTEGER) AS orden
FROM (
  SELECT canal, count(id_transaccion) AS total_fraudes, {_MONEY.format('monto')} AS monto_total
  FROM flagged WHERE canal IS NOT NULL GROUP BY canal
)
"""

FRAUD_BY_MONTH_SQL = ENRICHED_SQL + f"""
SELECT anio_mes, total_fraudes, monto_total,
       CAST(row_number() OVER (ORDER BY anio_mes ASC NULLS LAST) AS INTEGER) AS orden
FROM (
  SELECT anio_mes, count(id_transaccion) AS total_fraudes, {_MONEY.format('monto')} AS monto_total
  FROM flagged GROUP BY anio_mes
)
"""

FRAUD_SUMMARY_SQL = ENRICHED_SQL + f"""
SELECT total_transacciones, total_fraudes,
       round_even(total_fraudes * 100.0 / NULLIF(total_transacciones, 0) * 10000, 0) / 10000 AS tasa_fraude_pct,
       round_even(monto_total_fraude * 100, 0) / 100 AS monto_total_fraude,
       round_even(monto_total_fraude_usd * 100, 0) / 100 AS monto_total_fraude_usd,
       round_even(monto_promedio_fraude * 100, 0) / 100 AS monto_promedio_fraude,
       round_even(monto_maximo_fraude * 100, 0) / 100 AS monto_maximo_fraude
FROM (
  SELECT count(*) AS total_transacciones,
         count(*) FILTER (WHERE es_fraude_potencial) AS total_fraudes,
         {_MONEY.format('CASE WHEN es_fraude_potencial THEN monto END')} AS monto_total_fraude,
         {_MONEY.format('CASE WHEN es_fraude_potencial THEN monto_usd END')} AS monto_total_fraude_usd,
         CAST(sum(CAST(CASE WHEN es_fraude_potencial THEN monto END AS DECIMAL(30,6))) AS DOUBLE)
           / count(CASE WHEN es_fraude_potencial THEN monto END) AS monto_promedio_fraude,
         max(CASE WHEN es_fraude_potencial THEN monto END) AS monto_maximo_fraude
  FROM enriched
)
"""


def _simple_breakdown_sql(keys: str, extra: str = "") -> str:
    return ENRICHED_SQL + f"""
SELECT {keys}, count(id_transaccion) AS total_fraudes, {_MONEY.format('monto')} AS monto_total{extra}
FROM flagged GROUP BY {keys}
"""


FRAUD_BY_AGE_SEGMENT_SQL = _simple_breakdown_sql(
    "segmento_edad", ", CAST(sum(CAST(monto AS DECIMAL(30,6))) AS DOUBLE) / count(monto) AS monto_promedio")
FRAUD_BY_RISK_BAND_SQL = _simple_breakdown_sql("nivel_riesgo", ", max(monto) AS monto_maximo")
FRAUD_BY_WEEKDAY_SQL = _simple_breakdown_sql("dia_semana")
FRAUD_BY_GENDER_SQL = _simple_breakdown_sql("genero")
FRAUD_BY_CATEGORY_MONTH_SQL = _simple_breakdown_sql("categoria, anio_mes")
FRAUD_BY_ACCOUNT_TYPE_SQL = _simple_breakdown_sql(
    "tipo_cuenta", ", round_even(" + _MONEY.format("monto_usd") + " * 100, 0) / 100 AS monto_total_usd")

FRAUD_BY_HOUR_SQL = ENRICHED_SQL + f"""
SELECT hora, count(id_transaccion) AS total_fraudes, {_MONEY.format('monto')} AS monto_total,
       round_even(count(id_transaccion) * 100.0 / (SELECT count(*) FROM flagged) * 100, 0) / 100 AS porcentaje
FROM flagged GROUP BY hora
"""

FRAUD_USD_BY_MONTH_SQL = ENRICHED_SQL + f"""
SELECT anio_mes, count(*) AS filas,
       round_even({_MONEY.format('monto_usd')} * 100, 0) / 100 AS monto_total_usd,
       count(*) FILTER (WHERE monto IS NOT NULL AND monto_usd IS NULL) AS sin_tipo_cambio
FROM flagged GROUP BY anio_mes
"""

FRAUD_RATE_BY_CHANNEL_SQL = ENRICHED_SQL + """
SELECT canal, count(*) AS total_transacciones,
       count(*) FILTER (WHERE es_fraude_potencial) AS total_fraudes,
       round_even(count(*) FILTER (WHERE es_fraude_potencial) * 100.0 / count(*) * 10000, 0) / 10000 AS tasa_fraude_pct
FROM enriched GROUP BY canal
"""

TOP_FRAUD_MERCHANTS_SQL = ENRICHED_SQL + f"""
SELECT * FROM (
  SELECT comercio, total_fraudes, monto_total,
         CAST(row_number() OVER (ORDER BY monto_total DESC, total_fraudes DESC, comercio ASC) AS INTEGER) AS posicion
  FROM (
    SELECT comercio, count(id_transaccion) AS total_fraudes, {_MONEY.format('monto')} AS monto_total
    FROM flagged WHERE comercio IS NOT NULL GROUP BY comercio
  )
) WHERE posicion <= 20
"""

FRAUD_MONTH_CHANNEL_PIVOT_SQL = ENRICHED_SQL + """
SELECT anio_mes,
       count(*) FILTER (WHERE canal = 'app') AS app, count(*) FILTER (WHERE canal = 'web') AS web,
       count(*) FILTER (WHERE canal = 'pos') AS pos, count(*) FILTER (WHERE canal = 'atm') AS atm,
       count(*) FILTER (WHERE canal = 'sucursal') AS sucursal, count(*) AS total
FROM flagged GROUP BY anio_mes
"""

_MONTHS_SQL = ENRICHED_SQL.rstrip() + f""",
months AS (
  SELECT anio_mes, count(id_transaccion) AS total_fraudes, {_MONEY.format('monto')} AS monto_total
  FROM flagged WHERE anio_mes IS NOT NULL GROUP BY anio_mes
)
"""

FRAUD_BY_MONTH_CUMULATIVE_SQL = _MONTHS_SQL + """
SELECT anio_mes, total_fraudes, monto_total,
       CAST(sum(total_fraudes) OVER (ORDER BY anio_mes) AS BIGINT) AS fraudes_acumulados,
       CAST(sum(CAST(monto_total AS DECIMAL(38,6))) OVER (ORDER BY anio_mes) AS DOUBLE) AS monto_acumulado
FROM months
"""

FRAUD_MONTH_OVER_MONTH_SQL = _MONTHS_SQL + """
SELECT m.anio_mes, m.total_fraudes, coalesce(p.total_fraudes, 0) AS previo,
       CASE WHEN coalesce(p.total_fraudes, 0) <> 0
            THEN round_even((m.total_fraudes - p.total_fraudes) * 100.0 / p.total_fraudes * 100, 0) / 100 END AS cambio_pct
FROM months m
LEFT JOIN months p
  ON p.anio_mes = strftime(CAST(strptime(m.anio_mes || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

FRAUD_ROLLUP_CATEGORY_CHANNEL_SQL = ENRICHED_SQL + f"""
SELECT CASE grouping(categoria, canal) WHEN 0 THEN 'categoria_canal' WHEN 1 THEN 'categoria' ELSE 'total' END AS nivel,
       categoria, canal, count(id_transaccion) AS total_fraudes, {_MONEY.format('monto')} AS monto_total
FROM flagged GROUP BY ROLLUP (categoria, canal)
"""

MONTHLY_ACTIVITY_BY_CHANNEL_SQL = f"""
SELECT strftime(fecha, '%Y-%m') AS anio_mes, canal, count(*) AS filas,
       {_MONEY.format('CASE WHEN isnan(monto) THEN NULL ELSE monto END')} AS monto_total,
       count(*) FILTER (WHERE es_fraude_potencial) AS total_fraudes
FROM transacciones GROUP BY 1, 2
"""

CUSTOMER_FRAUD_PROFILE_SQL = f"""
SELECT id_cliente, count(*) AS total_transacciones,
       count(*) FILTER (WHERE es_fraude_potencial) AS total_fraudes,
       {_MONEY.format('CASE WHEN es_fraude_potencial AND NOT isnan(monto) THEN monto END')} AS monto_total_fraude,
       min(CASE WHEN es_fraude_potencial THEN fecha END) AS primera_fraude,
       max(CASE WHEN es_fraude_potencial THEN fecha END) AS ultima_fraude
FROM transacciones WHERE id_cliente IS NOT NULL
GROUP BY id_cliente HAVING count(*) FILTER (WHERE es_fraude_potencial) > 0
"""

FLAGGED_TRANSACTIONS_SQL = "SELECT * FROM transacciones WHERE es_fraude_potencial"

TRANSACTIONS_USD_SQL = RATE_LINES_SQL + """
SELECT t.id_transaccion, CAST(t.fecha AS DATE) AS fecha_dia,
       CASE WHEN isnan(t.monto) THEN NULL ELSE t.monto END AS monto, r.tipo_cambio_mxn_usd,
       CASE WHEN r.tipo_cambio_mxn_usd <> 0 AND NOT isnan(t.monto)
            THEN round_even(t.monto / r.tipo_cambio_mxn_usd * 100, 0) / 100 END AS monto_usd
FROM transacciones t LEFT JOIN rates r ON CAST(t.fecha AS DATE) = r.fecha
"""

TRANSACTIONS_USD_ASOF_SQL = RATE_LINES_SQL.rstrip() + """,
per_day AS (SELECT fecha, max(tipo_cambio_mxn_usd) AS tipo_cambio_mxn_usd FROM rates GROUP BY fecha),
tx AS (
  SELECT id_transaccion, CAST(fecha AS DATE) AS fecha_dia,
         CASE WHEN isnan(monto) THEN NULL ELSE monto END AS monto FROM transacciones
), matched AS (
  SELECT t.*, (SELECT max(p.fecha) FROM per_day p WHERE p.fecha <= t.fecha_dia) AS fecha_tipo_cambio FROM tx t
)
SELECT m.id_transaccion, m.fecha_dia, m.fecha_tipo_cambio, m.monto, p.tipo_cambio_mxn_usd,
       CASE WHEN p.tipo_cambio_mxn_usd <> 0 THEN round_even(m.monto / p.tipo_cambio_mxn_usd * 100, 0) / 100 END AS monto_usd
FROM matched m LEFT JOIN per_day p ON p.fecha = m.fecha_tipo_cambio
"""

_CUSTOMER_AGES_SQL = """
WITH cust AS (
  SELECT *, CAST(floor(date_diff('day', fecha_nacimiento, DATE '2025-01-01') / 365.0) AS BIGINT) AS edad FROM clientes
), cust2 AS (
  SELECT *, CASE WHEN edad > 0 AND edad <= 29 THEN 'Joven (18-29)'
                 WHEN edad > 29 AND edad <= 59 THEN 'Adulto (30-59)'
                 WHEN edad > 59 AND edad <= 120 THEN 'Senior (60+)' END AS segmento_edad
  FROM cust
)
"""

CUSTOMER_AGE_SEGMENTS_SQL = _CUSTOMER_AGES_SQL + "SELECT id_cliente, fecha_nacimiento, edad, segmento_edad FROM cust2"

TRANSACTIONS_WITH_CUSTOMERS_SQL = _CUSTOMER_AGES_SQL + """
SELECT t.id_transaccion, t.id_cliente, c.nombre, c.apellido_paterno, c.apellido_materno, c.genero, c.edad, c.segmento_edad
FROM transacciones t LEFT JOIN cust2 c ON t.id_cliente = c.id_cliente
"""

TRANSACTIONS_WITH_ACCOUNTS_SQL = """
SELECT t.id_transaccion, t.num_cuenta, a.tipo_cuenta, a.saldo, a.estatus
FROM transacciones t LEFT JOIN cuentas a ON t.num_cuenta = a.num_cuenta
"""

TRANSACTION_CALENDAR_PARTS_SQL = """
SELECT id_transaccion, fecha, CAST(fecha AS DATE) AS fecha_dia, strftime(fecha, '%Y-%m') AS anio_mes,
       CAST(year(fecha) AS INTEGER) AS anio,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(fecha)] AS mes,
       CAST(hour(fecha) AS INTEGER) AS hora, dayname(fecha) AS dia_semana
FROM transacciones
"""

TRANSACTION_RISK_BANDS_SQL = """
SELECT id_transaccion, m AS monto,
       CASE WHEN coalesce(m, 0) > 0 AND coalesce(m, 0) <= 1000 THEN 'Bajo'
            WHEN coalesce(m, 0) > 1000 AND coalesce(m, 0) <= 5000 THEN 'Medio'
            WHEN coalesce(m, 0) > 5000 THEN 'Alto' END AS nivel_riesgo
FROM (SELECT id_transaccion, CASE WHEN isnan(monto) THEN NULL ELSE monto END AS m FROM transacciones)
"""

# Rows of each of the five fraud datasets, by dataset name.
DATASET_ROWS_SQL = ENRICHED_SQL.rstrip() + """,
dataset_rows AS (
  SELECT 'alertas_fraude' AS dataset, count(*) AS filas FROM flagged
  UNION ALL SELECT 'fraude_por_categoria', count(DISTINCT categoria) FROM flagged
  UNION ALL SELECT 'fraude_por_canal', count(DISTINCT canal) FROM flagged
  UNION ALL SELECT 'fraude_por_mes', count(DISTINCT anio_mes) + max(CASE WHEN anio_mes IS NULL THEN 1 ELSE 0 END) FROM flagged
  UNION ALL SELECT 'resumen_general', 1
)
"""
