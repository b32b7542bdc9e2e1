import datetime as dt

from pyspark.sql import functions as F

from pesolens import schemas
from pesolens.operators.enrich import transactions_usd, transactions_usd_asof
from pesolens.operators.rates import normalize_rates, rejected_rate_lines, rates_as_of
from pesolens.sources.rate_files import rate_file_lines

# Made-up rate file: an 18-line preamble with accents, blank lines and a data-like decoy.
PREAMBLE = [
    '"Serie de prueba del tipo de cambio"', '"Pesos por dólar, cotización"', "", '"Fecha de consulta: hoy"',
    '"01/01/2020","99.0"', "", '"Título","Cotización"', '"Unidad","Pesos"', '"Nota","ñandú"', "", "", "",
    '"a","b"', '"c","d"', "", '"e","f"', '"g","h"', '"i","j"',
]
DATA = [
    '"Fecha","SERIE"',
    '"04/01/2022","20.5"',
    '"3/1/2022","20.25"',
    '"05/01/2022","N/E"',
    '"31/02/2022","20.1"',
    '"06/01/2022",',
    "",
    '"04/01/2022","20.75"',
]


def _files(spark):
    content = ("\r\n".join(PREAMBLE + DATA) + "\r\n").encode("iso-8859-1")
    rows = [("tc.csv", dt.datetime(2023, 1, 2, 9, 30), bytearray(content))]
    return spark.createDataFrame(rows, schemas.TIPO_CAMBIO_ARCHIVOS)


def test_clean_series_skips_preamble_and_bad_lines(spark):
    rows = [(r.fecha, r.tipo_cambio_mxn_usd) for r in normalize_rates(_files(spark)).collect()]
    assert sorted(rows) == [(dt.date(2022, 1, 3), 20.25), (dt.date(2022, 1, 4), 20.5), (dt.date(2022, 1, 4), 20.75)]
    assert rows[0][0] == dt.date(2022, 1, 3)


def test_raw_lines_and_rejections_partition_the_data_lines(spark):
    lines = rate_file_lines(_files(spark)).collect()
    assert [r.linea for r in lines] == [20, 21, 22, 23, 24, 26]
    assert lines[4].tipo_cambio_mxn_usd is None and lines[1].fecha == "3/1/2022"
    rejected = {r.linea: r.motivo for r in rejected_rate_lines(_files(spark)).collect()}
    assert rejected == {22: "valor_invalido", 23: "fecha_invalida", 24: "campo_faltante"}
    assert len(lines) == len(rejected) + normalize_rates(_files(spark)).count()


def test_exact_day_and_as_of_conversion(spark):
    rates = normalize_rates(_files(spark))
    tx = spark.createDataFrame(
        [(1, dt.datetime(2022, 1, 4, 10, 0), 41.0), (2, dt.datetime(2022, 1, 9, 1, 0), 20.25),
         (3, None, 1.0), (4, dt.datetime(2021, 12, 31), 5.0)],
        "id_transaccion bigint, fecha timestamp_ntz, monto double",
    )
    exact = sorted((r.id_transaccion, r.monto_usd) for r in transactions_usd(tx, rates).collect())
    assert exact == [(1, 1.98), (1, 2.0), (2, None), (3, None), (4, None)]
    asof = {r.id_transaccion: (r.fecha_tipo_cambio, r.tipo_cambio_mxn_usd) for r in transactions_usd_asof(tx, rates).collect()}
    assert asof[1] == (dt.date(2022, 1, 4), 20.75)
    assert asof[2] == (dt.date(2022, 1, 4), 20.75)
    assert asof[3] == (None, None) and asof[4] == (None, None)


def test_as_of_table_covers_every_day_once(spark):
    daily = rates_as_of(normalize_rates(_files(spark)))
    assert daily.count() == daily.select("fecha_dia").distinct().count() == 2
    assert daily.agg(F.min("fecha_dia")).first()[0] == dt.date(2022, 1, 3)
