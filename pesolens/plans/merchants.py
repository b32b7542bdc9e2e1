"""Jobs about merchants over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pesolens.operators import merchants
from pesolens.operators.upsert import latest_versions
from pesolens.plans import inputs
from pesolens.session import partitions_for
from pesolens.sources.tables import table_path


def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant descriptors that differ by a typo or two and may name the same merchant."""
    return merchants.name_variants(inputs.transactions(spark, data_dir))


def merchant_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants ranked by the risk that spreads from flagged transactions through shared customers."""
    tx = inputs.transactions(spark, data_dir).select(
        "id_transaccion", "fecha_registro", "monto", "es_fraude_potencial", "id_cliente", "comercio")
    with partitions_for(spark, table_path(data_dir, "transacciones")):
        return merchants.risk_rank(latest_versions(tx))


# Reference SQL (DuckDB) over the raw tables.
MERCHANT_NAME_VARIANTS_SQL = r"""
WITH nombres AS (
  SELECT comercio, count(*) AS filas, trim(regexp_replace(lower(strip_accents(comercio)), '\s+', ' ', 'g')) AS forma
  FROM transacciones WHERE comercio IS NOT NULL GROUP BY comercio
)
SELECT a.comercio AS comercio_a, b.comercio AS comercio_b, CAST(levenshtein(a.forma, b.forma) AS INTEGER) AS distancia,
       regexp_replace(a.comercio, '[^0-9]', '', 'g') = regexp_replace(b.comercio, '[^0-9]', '', 'g') AS mismos_digitos,
       a.filas AS filas_a, b.filas AS filas_b
FROM nombres a JOIN nombres b ON a.comercio < b.comercio AND abs(length(a.forma) - length(b.forma)) <= 2
WHERE levenshtein(a.forma, b.forma) <= 2 AND a.forma <> '' AND b.forma <> ''
"""
