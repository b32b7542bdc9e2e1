"""Physical plans: filters reach the scan, columns are pruned, no Python or cartesian operators."""

import os

import pytest

from pesolens.plans import fraud, inputs, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _alerts(spark, data_dir):
    return fraud.E.fraud_alerts(inputs.enriched(spark, data_dir))


@pytest.mark.parametrize("job", [fraud.fraud_by_category, fraud.fraud_by_channel, fraud.fraud_by_month,
                                 _alerts, fraud.top_fraud_merchants])
def test_flag_filter_reaches_the_transaction_scan(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    assert "PushedFilters: [IsNotNull(es_fraude_potencial), EqualTo(es_fraude_potencial,true)" in plan
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def test_report_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(fraud.fraud_by_category(spark, data_dir))
    tx_scan = [line for line in plan.splitlines() if "transacciones.parquet" in line][0]
    assert "comercio" not in tx_scan and "latitud" not in tx_scan and "fecha_registro" not in tx_scan


def test_salted_plan_keeps_filter_pushdown(spark, data_dir):
    plan = _plan(fraud.fraud_by_category(spark, data_dir))
    assert "_salt" in plan
    assert "EqualTo(es_fraude_potencial,true)" in plan
    assert plan.count("transacciones.parquet") == 1


def test_quality_checks_have_no_cartesian_products(spark, data_dir):
    for job in (quality.orphan_transactions, quality.account_owner_mismatch, quality.repeated_transactions):
        plan = _plan(job(spark, data_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_as_of_conversion_is_an_equi_join(spark, data_dir):
    plan = _plan(fraud.transactions_usd_asof(spark, data_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan
