"""Sinks, sources and the phases of a run: round trips, replacement and failure handling."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pesolens import schemas
from pesolens.operators.runs import run_summary
from pesolens.plans import runs, staging
from pesolens.sources.targets import CatalogTarget
from pesolens.sources.text import read_csv, timestamps_as_dates, write_csv

# Made-up payments with every awkward text value a CSV export must survive.
PAYMENTS = [
    (1, 10, dt.datetime(2022, 1, 3, 14, 5, 0, 123456), 10.5, 'dice "hola", adiós', "007", "aplicado"),
    (2, 10, dt.datetime(2022, 1, 4), None, "línea uno\r\nlínea dos\nfin", None, "pendiente"),
    (3, 11, dt.datetime(2022, 1, 5), 1.23456789e7, "  espacios  ", "", "rechazado"),
    (4, 11, dt.datetime(2022, 1, 6), -0.01, "emoji 🎉, ñ y Á", "000123", "revertido"),
    (5, 12, dt.datetime(2022, 1, 7), 3.0, None, "1", "aplicado"),
    (5, 12, dt.datetime(2022, 1, 7), 3.0, None, "1", "aplicado"),
    (6, 12, dt.datetime(2022, 1, 8), 4.0, "", "\\", "aplicado"),
]


def test_csv_round_trip_is_lossless(spark, scratch_dir):
    df = spark.createDataFrame(PAYMENTS, schemas.PAGOS)
    write_csv(df, f"{scratch_dir}/pagos")
    back = read_csv(spark, f"{scratch_dir}/pagos", schemas.PAGOS)
    assert back.count() == df.count()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_date_only_staging_copy(spark, scratch_dir):
    tx = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2022, 1, 3, 14, 5), float("nan"), "compra", None, None, None, None, None, True,
          dt.datetime(2022, 1, 4, 0, 0, 1))], schemas.TRANSACCIONES)
    from pesolens.sources.text import nan_as_null
    write_csv(nan_as_null(tx), f"{scratch_dir}/tx", dates_only=True)
    row = read_csv(spark, f"{scratch_dir}/tx", timestamps_as_dates(schemas.TRANSACCIONES)).first()
    assert (row.fecha, row.fecha_registro, row.monto) == (dt.date(2022, 1, 3), dt.date(2022, 1, 4), None)


def test_catalog_target_replaces_instead_of_appending(spark, scratch_dir):
    target = CatalogTarget(f"{scratch_dir}/published")
    df = spark.createDataFrame([("2022-01", 3), (None, 1)], "anio_mes string, total_fraudes bigint")
    target.replace(df, "prueba_reemplazo")
    target.replace(df, "prueba_reemplazo")
    assert target.count(spark, "prueba_reemplazo") == 2
    assert sorted(map(tuple, target.read(spark, "prueba_reemplazo").collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_failed_source_is_recorded_and_the_rest_run(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    records = staging.snapshot_tables(spark, data_dir, f"{scratch_dir}/staging", ["clientes", "no_existe"])
    status = {r.tabla: (r.estatus, r.filas, r.error is not None) for r in records}
    assert status["clientes"] == ("ok", 101, False)
    assert status["no_existe"] == ("error", 0, True)
    assert status["tipo_cambio"][0] == "ok"


def test_transform_fails_before_writing_when_an_input_is_missing(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        staging.transform_staged(spark, f"{scratch_dir}/vacio", f"{scratch_dir}/datasets")
    assert not os.path.exists(f"{scratch_dir}/datasets")


def test_pipeline_stops_transform_and_load_after_a_failed_input(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    records = runs.run_pipeline(spark, data_dir, f"{scratch_dir}/etl", tables=["transacciones", "cuentas"])
    by_phase = {}
    for fase, tabla, filas, estatus, _ in records:
        by_phase.setdefault(fase, []).append((tabla, filas, estatus))
    assert {e for _, _, e in by_phase["extraccion"]} == {"ok"}
    assert by_phase["transformacion"] == [(n, 0, "error") for n in schemas.DATASET_TABLES]
    assert all(e == "error" for _, _, e in by_phase["carga"])


def test_pipeline_rerun_gives_the_same_rows(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    first = [r[:4] for r in runs.run_pipeline(spark, data_dir, f"{scratch_dir}/etl")]
    second = [r[:4] for r in runs.run_pipeline(spark, data_dir, f"{scratch_dir}/etl")]
    assert first == second
    loads = [r for r in first if r[0] == "carga"]
    assert len(loads) == 5 and all(r[3] == "ok" for r in loads)


def test_run_summary_counts_and_sorts_failures(spark):
    rows = [("extraccion", "b", 5, "error", 1.0), ("extraccion", "a", 0, "error", 1.0),
            ("extraccion", "c", 7, "ok", 2.0), ("carga", "x", 3, "ok", 0.5)]
    df = spark.createDataFrame(rows, runs.RECORD_SCHEMA)
    got = {r.fase: (r.tablas_ok, r.tablas_total, r.filas_total, r.fallidas) for r in run_summary(df).collect()}
    assert got == {"extraccion": (1, 3, 7, ["a", "b"]), "carga": (1, 1, 3, [])}


def test_alerts_partitioned_by_month_read_back_by_partition(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    counts = staging.alerts_partitioned_by_month(spark, data_dir, f"{scratch_dir}/alerts")
    total = counts.agg(F.sum("filas")).first()[0]
    from pesolens.plans import fraud
    assert total == fraud.fraud_alerts(spark, data_dir).count()
    undated = spark.read.parquet(f"{scratch_dir}/alerts").where("anio_mes IS NULL").count()
    assert undated == counts.where("anio_mes IS NULL").first().filas


def test_original_spelling_and_projection_helpers(spark):
    from pesolens.operators.projection import rename_by_position, tag_source, with_original_spelling

    df = spark.createDataFrame([(2022, "2022-01", 1)], "anio int, anio_mes string, n bigint")
    assert with_original_spelling(df).columns == ["año", "año_mes", "n"]
    assert rename_by_position(df, ["a", "b", "c"]).columns == ["a", "b", "c"]
    assert tag_source(df, "x").first().fuente == "x"


def test_publish_twice_never_doubles_and_verifies(spark, data_root):
    from pesolens.plans import load

    data_dir = os.path.join(data_root, "sf0.001")
    first = {r.tabla: (r.filas, r.estatus, r.filas_en_destino) for r in load.publish_datasets(spark, data_dir).collect()}
    second = {r.tabla: (r.filas, r.estatus, r.filas_en_destino) for r in load.publish_datasets(spark, data_dir).collect()}
    assert first == second
    assert set(first) == set(schemas.DATASET_TABLES.values())
    assert all(e == "ok" and sent == landed for sent, e, landed in first.values())
    checks = load.verify_row_counts(spark, data_dir).collect()
    assert len(checks) == 5 and all(r.coincide for r in checks)


def test_failed_load_is_recorded_and_the_rest_load(spark, scratch_dir):
    from pesolens.plans import load

    class Broken(CatalogTarget):
        def replace(self, df, table):
            if table == "etl_roto":
                raise RuntimeError("made-up failure for the test")
            super().replace(df, table)

    df = spark.createDataFrame([(1,)], "x int")
    records = load.publish(spark, {"roto": df, "bueno": df}, Broken(f"{scratch_dir}/pub"),
                           table_names={"roto": "etl_roto", "bueno": "etl_bueno"})
    got = {r.tabla: (r.estatus, r.filas, r.filas_en_destino) for r in records}
    assert got == {"etl_roto": ("error", 0, None), "etl_bueno": ("ok", 1, 1)}
    assert [r.tabla for r in load.verify_frame(spark, records).collect()] == ["etl_bueno"]


def test_private_use_text_survives_csv(spark, scratch_dir):
    from pesolens.sources.text import read_csv, write_csv

    df = spark.createDataFrame([(1, "\ue000"), (2, ""), (3, None)], "k int, v string")
    write_csv(df, f"{scratch_dir}/csv")
    assert sorted(r.v or repr(r.v) for r in read_csv(spark, f"{scratch_dir}/csv", df.schema).collect()) == ["''", "None", "\ue000"]


def test_unfinished_staging_is_refused(spark, data_root, scratch_dir):
    from pesolens.plans import staging

    for name in staging.TRANSFORM_INPUTS:
        os.makedirs(f"{scratch_dir}/staging/{name}")
    with pytest.raises(FileNotFoundError):
        staging.transform_staged(spark, f"{scratch_dir}/staging", f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out")
