"""Approximate summary jobs: distinct counts, quantiles, a sampled rate and top merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pesolens.operators import approximate as A
from pesolens.plans import inputs


def approx_distinct_customers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with flagged transactions per merchant category."""
    return A.approx_distinct_customers_by_category(inputs.transactions(spark, data_dir))


def approx_distinct_merchants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct merchants per month over all transactions."""
    return A.approx_distinct_merchants_by_month(inputs.transactions(spark, data_dir))


def approx_amount_quantiles_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of the amount within each risk band."""
    return A.approx_amount_quantiles_by_risk_band(inputs.transactions(spark, data_dir))


def sampled_fraud_rate(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int | None = 17) -> DataFrame:
    """Flagged share estimated from a random sample of a tenth of the transactions."""
    return A.sampled_fraud_rate(inputs.transactions(spark, data_dir), fraction, seed)


def approx_top_merchants_by_count(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Approximate list of the merchants with the most transactions, in one pass."""
    return A.approx_top_merchants_by_count(inputs.transactions(spark, data_dir), k)
