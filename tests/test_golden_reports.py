import datetime as dt

from golden import frames

from pesolens.operators import enrich as E
from pesolens.operators import reports as R


def _enriched(spark):
    tx, cu, ac, ra = frames(spark)
    return E.enrich_transactions(tx, cu, ac, ra, dt.date(2025, 1, 1))


def test_alert_columns_and_values(spark):
    alerts = {r.id_transaccion: r for r in E.fraud_alerts(_enriched(spark)).collect()}
    assert sorted(alerts) == [1, 2, 3, 4, 5, 6, 7]
    expected = {
        1: ("2022-01", 14, "Monday", "Enero", 50.0, "Bajo", 29, "Joven (18-29)", "ahorro"),
        2: ("2022-01", 0, "Tuesday", "Enero", 0.12, "Bajo", 30, "Adulto (30-59)", "nomina"),
        3: ("2022-01", 23, "Saturday", "Enero", None, "Medio", 74, "Senior (60+)", "ahorro"),
        4: ("2022-02", 9, "Tuesday", "Febrero", 250.0, "Alto", None, None, None),
        5: (None, None, None, None, None, "Medio", None, None, "nomina"),
        6: ("2022-02", 10, "Tuesday", "Febrero", None, None, 29, "Joven (18-29)", "ahorro"),
        7: ("2022-01", 12, "Tuesday", "Enero", -2.5, None, 30, "Adulto (30-59)", "nomina"),
    }
    for i, exp in expected.items():
        r = alerts[i]
        got = (r.anio_mes, r.hora, r.dia_semana, r.mes, r.monto_usd, r.nivel_riesgo, r.edad, r.segmento_edad,
               r.tipo_cuenta)
        assert got == exp, (i, got, exp)
    assert len(E.fraud_alerts(_enriched(spark)).columns) == 28


def test_category_report(spark):
    rows = [tuple(r) for r in R.fraud_by_category(_enriched(spark)).orderBy("orden").collect()]
    assert rows == [
        ("super", 3, 962.0, 320.6666666666667, 1),
        ("viajes", 2, 6000.01, 3000.005, 2),
        ("ocio", 1, 0.0, None, 3),
    ]


def test_channel_report_shares_keep_null_rows_in_denominator(spark):
    rows = [tuple(r) for r in R.fraud_by_channel(_enriched(spark)).orderBy("orden").collect()]
    assert rows == [("app", 3, 1002.0, 42.86, 1), ("web", 2, 10000.01, 28.57, 2), ("atm", 1, -40.0, 14.29, 3)]
    assert round(sum(r[3] for r in rows), 2) == 85.72


def test_month_report_null_month_last(spark):
    rows = [tuple(r) for r in R.fraud_by_month(_enriched(spark)).orderBy("orden").collect()]
    assert rows == [("2022-01", 4, 5962.0, 1), ("2022-02", 2, 5000.01, 2), (None, 1, 1000.01, 3)]


def test_summary(spark):
    row = tuple(R.fraud_summary(_enriched(spark)).collect()[0])
    assert row == (9, 7, 77.7778, 11962.02, 297.62, 1993.67, 5000.01)


def test_summary_without_rows_or_flags(spark):
    enriched = _enriched(spark)
    none_flagged = enriched.where("es_fraude_potencial = false")
    row = R.fraud_summary(none_flagged).collect()[0]
    assert (row.total_fraudes, row.tasa_fraude_pct, row.monto_total_fraude, row.monto_total_fraude_usd) == (0, 0.0, 0.0, 0.0)
    assert row.monto_promedio_fraude is None and row.monto_maximo_fraude is None
    empty = R.fraud_summary(enriched.where("1 = 0")).collect()[0]
    assert empty.total_transacciones == 0 and empty.tasa_fraude_pct is None


def test_results_do_not_depend_on_partitioning(spark):
    tx, cu, ac, ra = frames(spark)
    a = R.fraud_by_channel(E.enrich_transactions(tx, cu, ac, ra)).collect()
    b = R.fraud_by_channel(E.enrich_transactions(tx.repartition(7), cu.repartition(3), ac, ra)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_breakdowns_keep_null_groups(spark):
    enriched = _enriched(spark)
    seg = {r.segmento_edad: r.total_fraudes for r in R.fraud_by_age_segment(enriched).collect()}
    assert seg == {"Joven (18-29)": 2, "Adulto (30-59)": 2, "Senior (60+)": 1, None: 2}
    band = {r.nivel_riesgo: (r.total_fraudes, r.monto_maximo) for r in R.fraud_by_risk_band(enriched).collect()}
    assert band["Alto"] == (1, 5000.01) and band[None] == (2, -40.0)
    hours = {r.hora: r.porcentaje for r in R.fraud_by_hour(enriched).collect()}
    assert hours[None] == 14.29


def test_rollup_levels(spark):
    rows = R.fraud_rollup_category_channel(_enriched(spark)).collect()
    levels = {}
    for r in rows:
        levels.setdefault(r.nivel, []).append(r)
    assert len(levels["total"]) == 1 and levels["total"][0].total_fraudes == 7
    cats = {r.categoria: r.total_fraudes for r in levels["categoria"]}
    assert cats == {"super": 3, "viajes": 2, None: 1, "ocio": 1}
    pairs = {(r.categoria, r.canal) for r in levels["categoria_canal"]}
    assert ("viajes", None) in pairs and (None, "web") in pairs


def test_month_over_month_and_cumulative(spark):
    by_month = R.fraud_by_month(_enriched(spark))
    mom = {r.anio_mes: (r.previo, r.cambio_pct) for r in R.fraud_month_over_month(by_month).collect()}
    assert mom == {"2022-01": (0, None), "2022-02": (4, -50.0)}
    cum = [tuple(r) for r in R.fraud_by_month_cumulative(by_month).orderBy("anio_mes").collect()]
    assert cum == [("2022-01", 4, 5962.0, 4, 5962.0), ("2022-02", 2, 5000.01, 6, 10962.01)]


def test_top_merchants_and_pivot(spark):
    enriched = _enriched(spark)
    top = R.top_fraud_merchants(enriched, 20).collect()
    assert [(r.comercio, r.total_fraudes, r.posicion) for r in top] == [("M", 7, 1)]
    pivot = {r.anio_mes: (r.app, r.web, r.atm, r.total) for r in R.fraud_month_channel_pivot(enriched).collect()}
    assert pivot["2022-01"] == (2, 1, 1, 4) and pivot[None] == (0, 0, 0, 1)


def test_explicit_report_sorts(spark):
    enriched = _enriched(spark)
    by_count = [r.categoria for r in R.sort_by_count(R.fraud_by_category(enriched), "categoria").collect()]
    assert by_count == ["super", "viajes", "ocio"]
    months = [r.anio_mes for r in R.sort_by_month(R.fraud_by_month(enriched)).collect()]
    assert months == ["2022-01", "2022-02", None]
    from pesolens.operators.projection import project_columns

    assert project_columns(enriched, ["canal", "monto"]).columns == ["canal", "monto"]
