"""Clean daily rate series from raw rate-file lines, with the reason for every dropped line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesolens import schemas
from pesolens.functions import parse_dmy_date, parse_number
from pesolens.sources.rate_files import file_lines, split_fields


def classify_rate_lines(files: DataFrame) -> DataFrame:
    """Every data line of the rate files with its parsed values and, when it is dropped, why.

    ``motivo`` is the first failing rule: ``campo_faltante`` (a field absent or empty),
    ``fecha_invalida`` (not a real day/month/year date), ``valor_invalido`` (rate not a
    finite number); NULL for a kept line.
    """
    lines = split_fields(file_lines(files))
    fecha = parse_dmy_date(F.col("fecha"))
    rate = parse_number(F.col("tipo_cambio_mxn_usd"))
    missing = F.col("fecha").isNull() | (F.col("fecha") == F.lit("")) | F.col("tipo_cambio_mxn_usd").isNull()
    motivo = (
        F.when(missing, F.lit("campo_faltante"))
        .when(fecha.isNull(), F.lit("fecha_invalida"))
        .when(rate.isNull(), F.lit("valor_invalido"))
    )
    return lines.select(
        "archivo", "linea", "texto",
        fecha.alias("fecha_valor"), rate.alias("tipo_cambio_valor"), motivo.alias("motivo"),
    )


def normalize_rates(files: DataFrame, source_label: str = schemas.RATE_SOURCE_LABEL, sort: bool = True) -> DataFrame:
    """Clean, typed rate series: one row per valid line, sorted by date, tagged with its source.

    Duplicate dates are kept.  Sorting is a range-partitioned sort of a table
    bounded by the calendar (one row per published day).
    """
    kept = classify_rate_lines(files).where(F.col("motivo").isNull())
    out = kept.select(
        F.col("fecha_valor").alias("fecha"),
        F.col("tipo_cambio_valor").alias("tipo_cambio_mxn_usd"),
        F.lit(source_label).alias("fuente"),
    )
    return out.orderBy("fecha") if sort else out


def rejected_rate_lines(files: DataFrame) -> DataFrame:
    """Data lines the clean series drops: archivo, linea, texto and motivo."""
    return (
        classify_rate_lines(files)
        .where(F.col("motivo").isNotNull())
        .select("archivo", "linea", "texto", "motivo")
    )


def rates_by_day(rates: DataFrame) -> DataFrame:
    """Rate rows keyed by their calendar day, for an exact-day join (duplicates kept)."""
    return rates.select(F.col("fecha").alias("fecha_dia"), "tipo_cambio_mxn_usd").where(
        F.col("fecha_dia").isNotNull()
    )


def rates_as_of(rates: DataFrame) -> DataFrame:
    """Rate in force on every calendar day from the first to the last published day.

    Each published day keeps its largest rate and covers the days up to the next
    published day.  The result has one row per calendar day (fecha_dia,
    fecha_tipo_cambio, tipo_cambio_mxn_usd), so an as-of lookup becomes an
    equi-join on the day.  The window runs over the rate series, whose size is
    bounded by the calendar, not by the transaction volume.
    """
    per_day = rates.where(F.col("fecha").isNotNull()).groupBy("fecha").agg(
        F.max("tipo_cambio_mxn_usd").alias("tipo_cambio_mxn_usd")
    )
    nxt = F.lead("fecha").over(Window.orderBy("fecha"))
    spans = per_day.withColumn("hasta", F.coalesce(F.date_sub(nxt, 1), F.col("fecha")))
    return spans.select(
        F.explode(F.sequence(F.col("fecha"), F.col("hasta"))).alias("fecha_dia"),
        F.col("fecha").alias("fecha_tipo_cambio"),
        "tipo_cambio_mxn_usd",
    )
