"""Column selection, renaming and tagging used when datasets leave the pipeline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesolens import schemas


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pick and order columns; a missing name fails at analysis time, before any work runs."""
    return df.select(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by name; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give the columns new names in order (for headerless or badly headed inputs)."""
    return df.toDF(*names)


def with_original_spelling(df: DataFrame) -> DataFrame:
    """Restore the accented year column names (``año``, ``año_mes``) for sinks that expect them."""
    return rename_columns(df, schemas.ORIGINAL_SPELLING)


def tag_source(df: DataFrame, label: str, column: str = "fuente") -> DataFrame:
    """Add a constant provenance column."""
    return df.withColumn(column, F.lit(label))
