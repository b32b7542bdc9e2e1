"""Raw daily MXN/USD rate files, as downloaded, turned into text rows.

Each file is one row of a table (file name, download time, bytes).  The bytes
are ISO-8859-1 text with CRLF line ends: an 18-line preamble, a header on line
19, then one ``"dd/mm/yyyy","rate"`` line per published day.  The preamble is
skipped by line position, never by content, because it can hold data-like
lines.  Splitting happens inside Spark: each file becomes an array of lines
that is exploded with its position, so files are processed in parallel and no
file content passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREAMBLE_LINES = 18
HEADER_LINE = PREAMBLE_LINES + 1
ENCODING = "ISO-8859-1"
LINE_END = "\r\n"


def _unquote(field: Column) -> Column:
    """Remove one enclosing pair of double quotes (or a lone leading/trailing one)."""
    return F.regexp_replace(field, r'^"|"$', "")


def file_lines(files: DataFrame, first_data_line: int = HEADER_LINE + 1) -> DataFrame:
    """One row per non-blank line at or after ``first_data_line``: archivo, linea, texto."""
    text = F.decode(F.col("contenido"), ENCODING)
    exploded = files.select(
        F.col("archivo"),
        F.posexplode(F.split(text, LINE_END)).alias("pos", "texto"),
    )
    return exploded.select(
        "archivo",
        (F.col("pos") + F.lit(1)).cast("int").alias("linea"),
        "texto",
    ).where((F.col("linea") >= F.lit(first_data_line)) & (F.trim(F.col("texto")) != F.lit("")))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the two comma-separated fields of each line, quotes removed; an empty rate is NULL."""
    parts = F.split(F.col("texto"), ",")
    rate = _unquote(F.try_element_at(parts, F.lit(2)))
    return lines.withColumns({
        "fecha": _unquote(F.try_element_at(parts, F.lit(1))),
        "tipo_cambio_mxn_usd": F.when(rate != F.lit(""), rate),
    })


def rate_file_lines(files: DataFrame) -> DataFrame:
    """Raw rate lines after the header: archivo, linea, fecha and rate as unparsed text."""
    return split_fields(file_lines(files)).select("archivo", "linea", "fecha", "tipo_cambio_mxn_usd")
