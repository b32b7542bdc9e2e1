"""Delimited text (CSV) exports and imports that round-trip without loss.

Writers use RFC 4180 quoting (quotes doubled, fields quoted when needed), keep
leading and trailing spaces, write NULL as an empty unquoted field and empty
text as ``""``, and write timestamps with microseconds.  Readers always take a
declared schema (nothing is inferred, so ``007`` stays text) and read quoted
line breaks in multi-line mode.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

# Cells that stand for a missing value in text exports of other tools.
MISSING_VALUES = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", dates_only: bool = False) -> None:
    """Write ``df`` as headed UTF-8 CSV part files under ``path`` (replacing it by default).

    ``dates_only`` writes every date-time value as its calendar date (``yyyy-MM-dd``).
    """
    opts = dict(_COMMON)
    if dates_only:
        opts.update(timestampFormat=DATE_FORMAT, timestampNTZFormat=DATE_FORMAT)
    df.write.mode(mode).options(**opts).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read headed UTF-8 CSV with a declared schema; an empty unquoted field is NULL, ``""`` is empty text.

    The parser reports both as empty, so a quoted empty field is first read as a
    marker that is new for every read and turned back into empty text.
    """
    opts = dict(_COMMON)
    empty = f"<{uuid.uuid4().hex}>"
    opts.update(emptyValue=empty, multiLine=str(multi_line).lower(), mode="FAILFAST")
    raw = spark.read.options(**opts).schema(schema).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(empty), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def read_export(spark: SparkSession, path: str, schema: T.StructType, missing: list[str] = MISSING_VALUES) -> DataFrame:
    """Read headed CSV in which a cell equal to one of ``missing`` is NULL, in text columns too.

    Any other cell that does not fit its declared type is an error.
    """
    raw = read_csv(spark, path, T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    cols = []
    for f in schema.fields:
        text = F.col(f.name)
        value = text.try_cast(f.dataType)
        wrong = F.raise_error(F.concat(F.lit(f"{f.name} holds a value that is no {f.dataType.simpleString()}: "), text))
        cell = F.when(text.isNull() | text.isin(missing), None).when(value.isNotNull(), value).otherwise(wrong.cast(f.dataType))
        cols.append(cell.alias(f.name))
    return raw.select(*cols)


def timestamps_as_dates(schema: T.StructType) -> T.StructType:
    """The same schema with every timestamp column declared as DATE."""
    fields = []
    for f in schema.fields:
        t = T.DateType() if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else f.dataType
        fields.append(T.StructField(f.name, t, f.nullable))
    return T.StructType(fields)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column (text exports have no NaN)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
