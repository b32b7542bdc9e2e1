"""Hot-key handling gives exactly the rows of the plain plans."""

import os

import pytest
from oracle import assert_same, duckdb_frame

from pesolens.operators.enrich import lookup, salt_fact
from pesolens.operators.skew import frequent_keys
from pesolens.plans import fraud, inputs, quality
from pesolens.schemas import TRANSACCIONES


def test_frequent_keys_finds_the_dominant_key(spark):
    rows = [(1,)] * 300 + [(i,) for i in range(2, 702)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k bigint")
    assert frequent_keys(df, "k", min_share=0.1) == [1]
    assert frequent_keys(df, "k", min_share=0.04) == [1, None]


def test_null_keys_are_spread_and_match_nothing(spark):
    fact = spark.createDataFrame([(i, None) for i in range(200)] + [(500, 1)], "id_transaccion bigint, k bigint")
    dim = spark.createDataFrame([(1, "a")], "k bigint, v string")
    salted = salt_fact(fact, "k", [None])
    assert salted.where("k IS NULL").select("_salt").distinct().count() > 20
    joined = lookup(fact, dim, "k", [None])
    assert joined.count() == 201 and joined.where("v = 'a'").count() == 1


def test_hot_keys_follow_a_replaced_table(spark, scratch_dir):
    path = f"{scratch_dir}/transacciones.parquet"
    for hot in (7, 8):
        rows = spark.range(500).selectExpr(f"if(id < 400, {hot}, id) AS id_cliente", "id AS num_cuenta")
        full = spark.createDataFrame([], TRANSACCIONES)
        full.unionByName(rows, allowMissingColumns=True).write.mode("overwrite").parquet(path)
        assert inputs.hot_keys(spark, scratch_dir, "id_cliente") == [hot]


@pytest.mark.parametrize("name,sql", [
    ("fraud_summary", fraud.FRAUD_SUMMARY_SQL),
    ("fraud_by_category", fraud.FRAUD_BY_CATEGORY_SQL),
    ("transactions_with_customers", fraud.TRANSACTIONS_WITH_CUSTOMERS_SQL),
    ("transactions_with_accounts", fraud.TRANSACTIONS_WITH_ACCOUNTS_SQL),
])
def test_salted_joins_match_reference(spark, data_root, name, sql):
    data_dir = os.path.join(data_root, "sf0.01")
    assert inputs.hot_keys(spark, data_dir, "id_cliente")
    assert_same(getattr(fraud, name)(spark, data_dir), duckdb_frame(data_dir, sql))


@pytest.mark.parametrize("name", ["orphan_transactions", "transaction_validation", "account_owner_mismatch"])
def test_salted_quality_checks_match_reference(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    sql = getattr(quality, name.upper() + "_SQL")
    assert_same(getattr(quality, name)(spark, data_dir), duckdb_frame(data_dir, sql))


def test_dataset_build_with_hot_keys_matches_reference(spark, data_root, scratch_dir):
    from pesolens.plans import staging

    data_dir = os.path.join(data_root, "odd")
    staged = {
        "transacciones": inputs.transactions(spark, data_dir), "clientes": inputs.customers(spark, data_dir),
        "cuentas": inputs.accounts(spark, data_dir), "tipo_cambio": inputs.rates(spark, data_dir),
    }
    written = dict(staging.build_datasets(spark, staged, scratch_dir))
    summary = spark.read.parquet(f"{scratch_dir}/resumen_general")
    assert_same(summary, duckdb_frame(data_dir, fraud.FRAUD_SUMMARY_SQL))
    assert written["alertas_fraude"] == duckdb_frame(data_dir, fraud.FRAUD_ALERTS_SQL).shape[0]
