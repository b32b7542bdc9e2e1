"""Cases that the tables seldom hold: period ends, ties, long sessions, replayed batches, odd text cells."""

import datetime as dt
import os

import pytest

from pesolens import schemas
from pesolens.operators import identity, sequences
from pesolens.plans import profile, revisions, staging
from pesolens.session import path_exists
from pesolens.sources.text import read_export
from pesolens.sources.work_tables import drop, written

T0 = dt.datetime(2024, 3, 1, 12)


def tx(spark, rows):
    """Transactions from (id, customer, account, hours after T0, amount, latitude, flag)."""
    full = [(i, c, a, T0 + dt.timedelta(hours=h), m, "compra", None, f"shop {m}", "app", lat, 0.0, f, T0 + dt.timedelta(days=99))
            for i, c, a, h, m, lat, f in rows]
    return spark.createDataFrame(full, schemas.TRANSACCIONES)


def test_payment_period_includes_both_ends(spark):
    fraud = tx(spark, [(1, 1, 7, 0, 10.0, 1.0, True), (2, 1, 7, 72, None, 1.0, True), (3, 1, 8, 1, 5.0, 1.0, True)])
    pays = [(i, 7, T0 + dt.timedelta(hours=72, microseconds=us), 1.0, None, None, "aplicado") for i, us in enumerate((-1, 0, 1))]
    found = sequences.payments_after_fraud(spark.createDataFrame(pays, schemas.PAGOS), fraud).orderBy("id_pago").collect()
    assert [(r.fraudes_previos, r.monto_fraude) for r in found] == [(1, 10.0), (2, 10.0), (1, 0.0)]


def test_cases_split_only_after_the_period(spark):
    fraud = tx(spark, [(1, 1, 7, 0, 1.0, 1.0, True), (2, 1, 8, 72, 1.0, 1.0, True), (3, 1, 7, 144.001, 1.0, 1.0, True)])
    cards = spark.createDataFrame([(5, 8, None, "", "debito", None, None, " ACTIVA\t"), (6, 8, None, "", "debito", None, None, None)],
                                  schemas.TARJETAS)
    cases = sequences.case_files(fraud, cards).orderBy("inicio").collect()
    assert [(r.total_fraudes, r.cuentas, r.tarjetas_activas) for r in cases] == [(2, [7, 8], [5]), (1, [7], [])]


def test_session_goes_on_over_days(spark):
    rows = [(i, 1, 7, 2 * i, 1.0, 1.0, False) for i in range(40)] + [(40, 1, 7, 80, 1.0, 9.0, True), (41, 1, 7, 84, 1.0, 1.0, True)]
    (jump,) = sequences.location_jumps(tx(spark, rows)).collect()
    assert (jump.id_transaccion, jump.id_anterior, jump.sesion_inicio) == (40, 39, T0)
    assert jump.km == pytest.approx(889.56, abs=0.01)


def test_features_ignore_rows_of_the_same_instant(spark):
    rows = [(1, 1, 7, 0, 4.0, 1.0, True), (2, 1, 7, 0, 4.0, 1.0, True), (3, 1, 7, 1, 4.0, 1.0, None), (4, 1, 7, 721, 9.0, 1.0, None)]
    found = sequences.velocity_features(tx(spark, rows)).orderBy("id_transaccion").collect()
    assert [(r.previas_1h, r.previas_30d, r.monto_24h, r.monto_medio_30d, r.segundos_desde_anterior, r.comercio_nuevo) for r in found] == [
        (0, 0, 0.0, None, None, True), (0, 0, 0.0, None, None, True), (2, 2, 8.0, 4.0, 3600.0, False), (0, 1, 0.0, 4.0, 2592000.0, True)]


def test_names_match_without_accents_and_case():
    assert identity.plain_text("  JOSÉ  Nuñez ") == "jose nunez"


def test_rings_join_through_chains(spark):
    accounts = spark.createDataFrame([(10, 1), (10, 2), (11, 2), (11, 3), (12, 4)], "num_cuenta long, id_cliente long")
    found = identity.fraud_rings(tx(spark, [(1, 3, 11, 0, 1.0, 1.0, True)]), accounts).orderBy("id_cliente").collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 1), (2, 1, 3, 1), (3, 1, 3, 1)]


def test_batch_delivered_again_changes_nothing_and_unfinished_one_is_redone(spark, scratch_dir):
    first, second = tx(spark, [(1, 1, 7, 0, 5.0, 1.0, True)]), tx(spark, [(1, 1, 7, 0, 5.0, 1.0, False)])
    assert revisions.apply_batch(spark, first, "2024-03", scratch_dir)
    assert not revisions.apply_batch(spark, first, "2024-03", scratch_dir)
    assert revisions.apply_batch(spark, second, "2024-04", scratch_dir)
    expected = [("2024-03", "2024-03", 0, 1, 0.0, 5.0), ("2024-04", "2024-03", 1, 0, 5.0, 0.0)]
    assert sorted(map(tuple, revisions.read_revisions(spark, scratch_dir).collect())) == expected
    os.remove(f"{scratch_dir}/informe/version={revisions.batch_number('2024-04'):09d}/_SUCCESS")
    assert len(revisions.read_revisions(spark, scratch_dir).collect()) == 1
    assert revisions.apply_batch(spark, second, "2024-04", scratch_dir)
    assert sorted(map(tuple, revisions.read_revisions(spark, scratch_dir).collect())) == expected


def test_export_cells(spark, scratch_dir):
    schema = schemas.TIPO_CAMBIO
    with open(f"{scratch_dir}/good.csv", "w") as f:
        f.write('fecha,tasa,fuente\n2024-01-02,#N/A N/A,"NA"\nNULL,17.5, NA\n')
    rows = read_export(spark, f"{scratch_dir}/good.csv", schema).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 1, 2), None, None), (None, 17.5, " NA")]
    with open(f"{scratch_dir}/bad.csv", "w") as f:
        f.write("fecha,tasa,fuente\n2024-01-02,abc,x\n")
    with pytest.raises(Exception, match="holds a value that is no double"):
        read_export(spark, f"{scratch_dir}/bad.csv", schema).collect()


def test_missing_export_stops_before_writing(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="cuentas"):
        staging.transform_exports(spark, scratch_dir, f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out")


def test_profile_counts_and_unreadable_table(spark, scratch_dir):
    rows = [(0.0, ""), (-0.0, "x" * 99), (float("nan"), "x" * 99), (float("nan"), None)]
    spark.createDataFrame(rows, "n double, t string").write.parquet(f"{scratch_dir}/good.parquet")
    schema = spark.createDataFrame(rows, "n double, t string").schema
    for _ in range(2):
        found = profile.snapshot_and_profile(spark, scratch_dir, {"good": schema, "absent": schema}, f"{scratch_dir}/copies")
        assert sorted(map(tuple, found.collect())) == [("good", "n", 1, 4, 0, 2), ("good", "t", 2, 4, 1, 2)]
    records = spark.read.parquet(f"{scratch_dir}/copies/_records").collect()
    assert {r.tabla: r.estatus for r in records} == {"good": "ok", "absent": "error"}


def test_dropping_deletes_only_intermediate_tables(spark, scratch_dir):
    made, kept = (written(spark.range(3), name) for name in ("made", "kept"))
    folder = made.inputFiles()[0].rsplit("/", 1)[0]
    spark.range(2).write.parquet(f"{scratch_dir}/given")
    given = spark.read.parquet(f"{scratch_dir}/given")
    drop(made, given)
    assert not path_exists(spark, folder) and kept.count() == 3 and given.count() == 2
