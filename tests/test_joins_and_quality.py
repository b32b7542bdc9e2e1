import datetime as dt

import pytest

from pesolens import schemas
from pesolens.operators import enrich as E
from pesolens.operators import quality as Q

T = dt.datetime


def _tx(spark, rows):
    full = [(i, c, a, T(2022, 1, 3, 10), m, "compra", "x", "M", "app", 0.0, 0.0, f, T(2022, 1, 3, 11)) for i, c, a, m, f in rows]
    return spark.createDataFrame(full, schemas.TRANSACCIONES)


def test_duplicate_dimension_keys_repeat_fact_rows(spark):
    tx = _tx(spark, [(1, 1, 10, 5.0, True), (2, None, None, 6.0, True)])
    cu = spark.createDataFrame([(1, "A", "B", None, "F", None), (1, "A2", "B", None, "F", None),
                                (None, "N", "N", None, "M", None)], schemas.CLIENTES)
    joined = E.transactions_with_customers(tx, cu).collect()
    assert sorted((r.id_transaccion, r.nombre) for r in joined if r.id_transaccion == 1) == [(1, "A"), (1, "A2")]
    assert [r.nombre for r in joined if r.id_transaccion == 2] == [None]


def test_lookup_rejects_column_clash(spark):
    fact = spark.createDataFrame([(1, "x")], "k bigint, estatus string")
    dim = spark.createDataFrame([(1, "y")], "k bigint, estatus string")
    with pytest.raises(ValueError):
        E.lookup(fact, dim, "k")


def test_hot_key_split_gives_the_same_rows(spark):
    fact = spark.createDataFrame([(i % 3 if i % 5 else None, i) for i in range(200)], "k bigint, v bigint")
    dim = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c")], "k bigint, d string")
    plain = sorted(map(tuple, E.lookup(fact, dim, "k").collect()), key=str)
    split = sorted(map(tuple, E.lookup(fact, dim, "k", hot_keys=[0], salt_by=["v"], salt_buckets=4).collect()), key=str)
    assert plain == split


def test_orphans_do_not_repeat_with_duplicate_dimension_keys(spark):
    tx = _tx(spark, [(1, 1, 10, 1.0, True), (2, 7, 10, 1.0, False), (3, None, 99, 1.0, None)])
    cu = spark.createDataFrame([(1, "A", "B", None, "F", None)] * 2, schemas.CLIENTES)
    ac = spark.createDataFrame([(10, 1, "ahorro", 1.0, "activa", dt.date(2020, 1, 1))] * 3, schemas.CUENTAS)
    got = sorted(tuple(r) for r in Q.orphan_transactions(tx, cu, ac).collect())
    assert got == [(2, 7, 10, True, False), (3, None, 99, True, True)]


def test_validation_lists_every_failed_rule_sorted(spark):
    bad = [(1, 5, 50, None, float("nan"), "compra", "x", "M", "app", 0.0, 0.0, None, T(2022, 1, 1))]
    tx = spark.createDataFrame(bad, schemas.TRANSACCIONES)
    cu = spark.createDataFrame([], schemas.CLIENTES)
    ac = spark.createDataFrame([], schemas.CUENTAS)
    row = Q.transaction_validation(tx, cu, ac).select("motivos").first()
    assert row.motivos == ["cliente_desconocido", "cuenta_desconocida", "sin_bandera", "sin_fecha", "sin_monto"]


def test_repeated_transactions_tell_copies_from_corrections(spark):
    tx = _tx(spark, [(1, 1, 10, 5.0, True), (1, 1, 10, 5.0, True), (2, 1, 10, 5.0, True), (2, 1, 10, 7.0, True),
                     (3, 1, 10, 1.0, False)])
    got = {r.id_transaccion: (r.filas, r.versiones) for r in Q.repeated_transactions(tx).collect()}
    assert got == {1: (2, 1), 2: (2, 2)}


def test_birth_date_anomalies(spark):
    as_of = dt.date(2025, 1, 1)
    rows = [(1, "a", "b", None, "F", None), (2, "a", "b", None, "F", dt.date(2025, 6, 1)),
            (3, "a", "b", None, "F", dt.date(2024, 6, 1)), (4, "a", "b", None, "F", dt.date(1900, 1, 1)),
            (5, "a", "b", None, "F", dt.date(1990, 1, 1))]
    got = {r.id_cliente: r.motivo for r in Q.customer_birth_date_anomalies(spark.createDataFrame(rows, schemas.CLIENTES), as_of).collect()}
    assert got == {1: "sin_fecha", 2: "futura", 3: "cero", 4: "mayor_120"}
