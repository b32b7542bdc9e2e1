"""Approximate jobs against exact brute-force answers over the same tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from pesolens.functions import nan_to_null, risk_band
from pesolens.operators import approximate as A
from pesolens.plans import approximate as AP
from pesolens.plans import inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_customers_within_five_percent(spark, data_dir):
    enriched = inputs.enriched(spark, data_dir)
    exact = {r[0]: r[1] for r in enriched.where("es_fraude_potencial AND categoria IS NOT NULL")
             .groupBy("categoria").agg(F.count_distinct("id_cliente")).collect()}
    approx = {r.categoria: r.clientes_aprox for r in AP.approx_distinct_customers_by_category(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, v, approx[k])


def test_distinct_merchants_within_five_percent(spark, data_dir):
    tx = inputs.transactions(spark, data_dir)
    exact = {r[0]: r[1] for r in tx.groupBy(F.date_format("fecha", "yyyy-MM")).agg(F.count_distinct("comercio")).collect()}
    approx = {r.anio_mes: r.comercios_aprox for r in AP.approx_distinct_merchants_by_month(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, v, approx[k])


def test_quantiles_within_rank_tolerance(spark, data_dir):
    tx = inputs.transactions(spark, data_dir)
    m = nan_to_null(F.col("monto"))
    banded = tx.select(m.alias("monto"), risk_band(m).alias("b")).where("b IS NOT NULL").toPandas()
    for r in AP.approx_amount_quantiles_by_risk_band(spark, data_dir).collect():
        values = sorted(banded[banded.b == r.nivel_riesgo].monto)
        n = len(values)
        assert r.n == n
        for q, got in [(0.5, r.mediana), (0.95, r.p95)]:
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_sampled_rate_within_bounds(spark, data_dir):
    tx = inputs.transactions(spark, data_dir)
    n = tx.count()
    p = tx.where("es_fraude_potencial").count() / n
    row = AP.sampled_fraud_rate(spark, data_dir).first()
    assert abs(row.filas_muestra - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    assert abs(row.tasa_fraude_pct - 100 * p) <= 400 * math.sqrt(p * (1 - p) / (0.1 * n))


def test_top_merchants_meet_error_bounds(spark, data_dir):
    tx = inputs.transactions(spark, data_dir)
    n = tx.count()
    exact = {r[0]: r[1] for r in tx.where("comercio IS NOT NULL").groupBy("comercio").count().collect()}
    top = AP.approx_top_merchants_by_count(spark, data_dir).collect()
    assert len(top) <= 20
    for r in top:
        assert abs(r.filas_aprox - exact[r.comercio]) <= 0.001 * n
    heavy = [k for k, v in exact.items() if v > 0.01 * n]
    listed = {r.comercio for r in top}
    if len(heavy) <= 20:
        assert set(heavy) <= listed
    if len([k for k, v in exact.items() if v > 0.008 * n]) >= 20:
        assert all(exact[k] >= 0.008 * n for k in listed)


def test_top_values_with_more_values_than_counters(spark):
    rows = [("a",)] * 500 + [("b",)] * 300 + [(str(i),) for i in range(400)]
    df = spark.createDataFrame(rows, "v string").repartition(4)
    got = {r.v: r.filas_aprox for r in A.approx_top_values(df, "v", k=5, capacity=64).collect()}
    assert abs(got["a"] - 500) <= len(rows) / 20 and abs(got["b"] - 300) <= len(rows) / 20
