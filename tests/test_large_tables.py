"""Jobs over large tables: enough partitions, no sorts of whole transactions, only the columns needed."""

import os

import pytest

from pesolens import session
from pesolens.plans import inputs, investigation, merchants

SETTING = "spark.sql.shuffle.partitions"


@pytest.fixture()
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def small_partitions(monkeypatch):
    monkeypatch.setattr(session, "PARTITION_BYTES", 5000)


def test_large_dimensions_are_hashed_and_derived_columns_not_shuffled(spark, data_dir, monkeypatch):
    monkeypatch.setattr(inputs, "LARGE_TABLE_BYTES", 0)
    plan = inputs.enriched(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
    below_joins = plan[plan.rindex("ShuffledHashJoin"):]
    assert "anio_mes" not in below_joins and "nivel_riesgo" not in below_joins


@pytest.mark.parametrize("module, step, job", [
    (investigation.sequences, "velocity_features", investigation.transaction_velocity_features),
    (merchants.merchants, "risk_rank", merchants.merchant_risk_rank),
])
def test_partitions_follow_the_size_of_the_table(spark, data_dir, small_partitions, monkeypatch, module, step, job):
    seen, original = [], getattr(module, step)

    def watched(*args):
        seen.append((int(spark.conf.get(SETTING)), args[0].columns if args else []))
        return original(*args)

    before = spark.conf.get(SETTING)
    monkeypatch.setattr(module, step, watched)
    job(spark, data_dir)
    (parts, columns), = seen
    assert parts > int(before) == int(spark.conf.get(SETTING))
    assert "latitud" not in columns
