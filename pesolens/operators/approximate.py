"""Approximate aggregates: distinct counts, quantiles, Bernoulli samples and heavy hitters.

All of them run in one pass with bounded memory per group: HyperLogLog++
sketches for distinct counts, Greenwald-Khanna summaries for quantiles, and
mergeable frequent-item sketches for the most frequent values.  Each task
builds partial sketches that are merged after the shuffle, so a hot group
never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesolens.functions import is_true, nan_to_null, risk_band
from pesolens.functions.columns import year_month
from pesolens.operators.enrich import flagged

# Relative standard deviation of the distinct-count sketches (about 16K registers, ~12 KB each).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_category(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per non-null category of flagged rows: estimated distinct customers."""
    return (
        flagged(enriched)
        .where(F.col("categoria").isNotNull())
        .groupBy("categoria")
        .agg(F.approx_count_distinct("id_cliente", rsd).alias("clientes_aprox"))
    )


def approx_distinct_merchants_by_month(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month of the transaction time (NULL month included): estimated distinct merchants."""
    return tx.groupBy(year_month(F.to_date("fecha")).alias("anio_mes")).agg(
        F.approx_count_distinct("comercio", rsd).alias("comercios_aprox")
    )


def approx_amount_quantiles_by_risk_band(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per risk band: exact row count and approximate median and 95th percentile of the amount."""
    monto = nan_to_null(F.col("monto"))
    banded = tx.select(monto.alias("monto"), risk_band(monto).alias("nivel_riesgo")).where(
        F.col("nivel_riesgo").isNotNull()
    )
    q = F.percentile_approx("monto", [0.5, 0.95], accuracy)
    out = banded.groupBy("nivel_riesgo").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("nivel_riesgo", "n", F.col("_q")[0].alias("mediana"), F.col("_q")[1].alias("p95"))


def sampled_fraud_rate(tx: DataFrame, fraction: float = 0.1, seed: int | None = 17) -> DataFrame:
    """Flagged share (percent) estimated from a Bernoulli sample keeping each row with ``fraction``."""
    sample = tx.select("es_fraude_potencial").sample(withReplacement=False, fraction=fraction, seed=seed)
    out = sample.agg(
        F.count(F.lit(1)).alias("filas_muestra"),
        F.count_if(is_true("es_fraude_potencial")).alias("_flagged"),
    )
    rate = F.try_divide(F.col("_flagged") * F.lit(100.0), F.col("filas_muestra").cast("double"))
    return out.select("filas_muestra", rate.alias("tasa_fraude_pct"))


def approx_top_values(df: DataFrame, column: str, k: int = 20, capacity: int = 10_000) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column``, from one mergeable sketch per task.

    A sketch tracks at most ``capacity`` values, so counts are exact up to that many distinct ones.
    """
    top = F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(capacity)})")
    found = df.where(F.col(column).isNotNull()).agg(top.alias("top")).select(F.explode("top").alias("top"))
    return found.select(F.col("top.item").alias(column), F.col("top.count").alias("filas_aprox"))


def approx_top_merchants_by_count(tx: DataFrame, k: int = 20, capacity: int = 10_000) -> DataFrame:
    """The merchants with the most transactions, with their approximate row counts."""
    return approx_top_values(tx, "comercio", k, capacity)


__all__ = [
    "approx_amount_quantiles_by_risk_band", "approx_distinct_customers_by_category",
    "approx_distinct_merchants_by_month", "approx_top_merchants_by_count", "approx_top_values",
    "sampled_fraud_rate",
]
