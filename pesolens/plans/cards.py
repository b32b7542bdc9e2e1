"""Card jobs of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesolens.functions.columns import money_sum
from pesolens.operators.enrich import flagged
from pesolens.operators.survival import time_to_event
from pesolens.operators.upsert import latest_versions
from pesolens.plans import inputs
from pesolens.plans.staging import STAGING_UPSERT_TRANSACTIONS_SQL
from pesolens.sources.tables import read_table


def card_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions per type and status of the cards on the account used.

    A transaction counts once in each group that its account has cards in; accounts
    without a card form the group with null type and status.  Transactions are added
    up per account first, so an account with many of them is one row of the join.
    """
    accounts = flagged(inputs.transactions(spark, data_dir)).groupBy("num_cuenta").agg(
        F.count(F.lit(1)).alias("fraudes"), money_sum("monto").alias("monto")
    )
    cards = read_table(spark, data_dir, "tarjetas").groupBy("num_cuenta", "tipo_tarjeta", "estatus").agg(
        F.count(F.lit(1)).alias("n")
    )
    return accounts.join(cards, "num_cuenta", "left").groupBy("tipo_tarjeta", "estatus").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tarjetas"),
        F.sum("fraudes").alias("total_fraudes"),
        money_sum("monto").alias("monto_total"),
    )


def card_time_to_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card type, how long cards last from issue to the first flagged use of their account."""
    current = latest_versions(inputs.transactions(spark, data_dir))
    return time_to_event(read_table(spark, data_dir, "tarjetas"), current)


# Reference SQL (DuckDB) over the raw tables transacciones and tarjetas.
CARD_FRAUD_EXPOSURE_SQL = """
WITH f AS (
  SELECT num_cuenta, CAST(CASE WHEN isnan(monto) THEN NULL ELSE monto END AS DECIMAL(30,6)) AS monto
  FROM transacciones WHERE es_fraude_potencial
), g AS (SELECT DISTINCT num_cuenta, tipo_tarjeta, estatus FROM tarjetas),
n AS (
  SELECT tipo_tarjeta, estatus, count(*) AS tarjetas FROM tarjetas
  WHERE num_cuenta IN (SELECT num_cuenta FROM f) GROUP BY 1, 2
), t AS (
  SELECT g.tipo_tarjeta, g.estatus, count(*) AS total_fraudes, coalesce(CAST(sum(f.monto) AS DOUBLE), 0.0) AS monto_total
  FROM f LEFT JOIN g USING (num_cuenta) GROUP BY 1, 2
)
SELECT t.tipo_tarjeta, t.estatus, coalesce(n.tarjetas, 0) AS tarjetas, t.total_fraudes, t.monto_total
FROM t LEFT JOIN n ON t.tipo_tarjeta = n.tipo_tarjeta AND t.estatus IS NOT DISTINCT FROM n.estatus
"""

CARD_TIME_TO_FRAUD_SQL = f"""
WITH actual AS (SELECT *, CAST(fecha AS DATE) AS dia FROM ({STAGING_UPSERT_TRANSACTIONS_SQL}) WHERE fecha IS NOT NULL),
periodo AS (SELECT min(dia) AS desde, max(dia) AS hasta FROM actual),
vistas AS (
  SELECT t.*, least(coalesce(fecha_vencimiento, hasta), hasta) AS fin FROM tarjetas t, periodo
  WHERE fecha_emision BETWEEN desde AND hasta AND coalesce(fecha_vencimiento >= fecha_emision, true)
), duran AS (
  SELECT v.id_tarjeta, v.tipo_tarjeta, min(a.dia) IS NOT NULL AS evento,
         date_diff('day', v.fecha_emision, coalesce(min(a.dia), any_value(v.fin))) AS dias
  FROM vistas v LEFT JOIN actual a
    ON a.num_cuenta = v.num_cuenta AND a.es_fraude_potencial AND a.dia BETWEEN v.fecha_emision AND v.fin
  GROUP BY v.id_tarjeta, v.tipo_tarjeta, v.fecha_emision
), conteos AS (
  SELECT tipo_tarjeta, dias, count(*) FILTER (WHERE evento) AS eventos,
         CAST(sum(count(*)) OVER (PARTITION BY tipo_tarjeta ORDER BY dias DESC) AS BIGINT) AS en_riesgo
  FROM duran GROUP BY tipo_tarjeta, dias
)
SELECT tipo_tarjeta, CAST(dias AS INTEGER) AS dias, en_riesgo, eventos,
       product(1 - eventos / en_riesgo) OVER (PARTITION BY tipo_tarjeta ORDER BY dias) AS supervivencia
FROM conteos WHERE eventos > 0
"""
