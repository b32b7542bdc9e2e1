"""Rate-file jobs: raw lines, the clean series, rejected lines and days without a rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pesolens import schemas
from pesolens.functions import is_true
from pesolens.functions.columns import money_sum
from pesolens.operators import rates as rate_ops
from pesolens.plans import inputs
from pesolens.schemas import TIPO_CAMBIO
from pesolens.session import run_dir
from pesolens.sources.rate_files import rate_file_lines as _rate_file_lines
from pesolens.sources.tables import read_parquet


def rate_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rate lines after each file's preamble and header, split into two unparsed fields."""
    return _rate_file_lines(inputs.rate_files(spark, data_dir))


def normalize_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, date-sorted rate series; written to staging and returned as read back from there."""
    series = rate_ops.normalize_rates(inputs.rate_files(spark, data_dir))
    target = out_dir or run_dir(spark, data_dir, "staging", "tipo_cambio")
    series.write.mode("overwrite").parquet(target)
    return read_parquet(spark, target, TIPO_CAMBIO).orderBy("fecha")


REJECTED_SCHEMA = T.StructType([
    T.StructField("archivo", T.StringType()), T.StructField("linea", T.IntegerType()),
    T.StructField("texto", T.StringType()), T.StructField("motivo", T.StringType()),
])


def rate_rows_rejected(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rate-file data lines the clean series drops, with the reason; written to a quarantine table."""
    rejected = rate_ops.rejected_rate_lines(inputs.rate_files(spark, data_dir))
    target = out_dir or run_dir(spark, data_dir, "quarantine", "tipo_cambio")
    rejected.write.mode("overwrite").parquet(target)
    return read_parquet(spark, target, REJECTED_SCHEMA)


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days with transactions but no rate: rows, flagged rows and exact amount total per day.

    Transactions are aggregated per day first (partial aggregation in every
    task), so only one small row per day and task reaches the shuffle; the
    anti-join then runs against the calendar-bounded rate days.
    """
    tx = inputs.transactions(spark, data_dir).where(F.col("fecha").isNotNull())
    per_day = tx.groupBy(F.to_date("fecha").alias("fecha_dia")).agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(is_true("es_fraude_potencial")).alias("total_fraudes"),
        money_sum("monto").alias("monto_total"),
    )
    rate_days = rate_ops.rates_by_day(inputs.rates(spark, data_dir)).select("fecha_dia")
    return per_day.join(rate_days, "fecha_dia", "left_anti")


# Reference SQL (DuckDB) for the rate jobs, over the raw table tipo_cambio_archivos.
# A BLOB cast to text escapes CR, LF, quotes and non-ASCII bytes as \xNN, which
# keeps the ASCII data lines intact and makes CRLF a plain separator.
RATE_LINES_SQL = r"""
WITH raw AS (
  SELECT archivo, string_split(contenido::VARCHAR, '\x0D\x0A') AS ls FROM tipo_cambio_archivos
), numbered AS (
  SELECT archivo, CAST(generate_subscripts(ls, 1) AS INTEGER) AS linea,
         replace(unnest(ls), '\x22', '"') AS texto
  FROM raw
), lines AS (
  SELECT * FROM numbered WHERE linea >= 20 AND trim(texto) <> ''
), fields AS (
  SELECT archivo, linea, texto,
         regexp_replace(split_part(texto, ',', 1), '^"|"$', '', 'g') AS fecha,
         NULLIF(CASE WHEN len(string_split(texto, ',')) >= 2
                     THEN regexp_replace(split_part(texto, ',', 2), '^"|"$', '', 'g') END, '') AS tipo_cambio_mxn_usd
  FROM lines
), classified AS (
  SELECT *,
    CASE WHEN regexp_full_match(fecha, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE) END AS fecha_valor,
    CASE WHEN regexp_full_match(tipo_cambio_mxn_usd, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
          AND isfinite(TRY_CAST(tipo_cambio_mxn_usd AS DOUBLE))
         THEN TRY_CAST(tipo_cambio_mxn_usd AS DOUBLE) END AS tipo_cambio_valor
  FROM fields
), rated AS (
  SELECT *,
    CASE WHEN fecha IS NULL OR fecha = '' OR tipo_cambio_mxn_usd IS NULL THEN 'campo_faltante'
         WHEN fecha_valor IS NULL THEN 'fecha_invalida'
         WHEN tipo_cambio_valor IS NULL THEN 'valor_invalido' END AS motivo
  FROM classified
), rates AS (
  SELECT fecha_valor AS fecha, tipo_cambio_valor AS tipo_cambio_mxn_usd FROM rated WHERE motivo IS NULL
)
"""

RATE_FILE_LINES_SQL = RATE_LINES_SQL + "SELECT archivo, linea, fecha, tipo_cambio_mxn_usd FROM fields"

NORMALIZED_RATES_SQL = RATE_LINES_SQL + (
    "SELECT fecha, tipo_cambio_mxn_usd, '" + schemas.RATE_SOURCE_LABEL + "' AS fuente FROM rates ORDER BY fecha"
)

RATE_ROWS_REJECTED_SQL = RATE_LINES_SQL + "SELECT archivo, linea, texto, motivo FROM rated WHERE motivo IS NOT NULL"

RATE_COVERAGE_GAPS_SQL = RATE_LINES_SQL + """
SELECT CAST(t.fecha AS DATE) AS fecha_dia, count(*) AS filas,
       count(*) FILTER (WHERE t.es_fraude_potencial) AS total_fraudes,
       coalesce(CAST(sum(CAST(CASE WHEN isnan(t.monto) THEN NULL ELSE t.monto END AS DECIMAL(30,6))) AS DOUBLE), 0.0) AS monto_total
FROM transacciones t
WHERE t.fecha IS NOT NULL AND CAST(t.fecha AS DATE) NOT IN (SELECT fecha FROM rates)
GROUP BY 1
"""
