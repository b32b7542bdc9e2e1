"""Data-quality checks: incomplete rows, orphan and duplicate keys, repeats, rule failures, anomalies.

Existence checks join the fact table to the *distinct* keys of a dimension, so
a repeated dimension key never repeats a fact row.  Duplicate detection first
groups whole rows (collapsing copies inside each task, spreading one key's
versions by row) and then groups the versions by key, so one key with very
many copies does not land in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesolens.functions import nan_to_null
from pesolens.functions.columns import _as_date, age_years
from pesolens.operators.enrich import lookup


def complete_rows(df: DataFrame, nan_columns: tuple[str, ...] = ()) -> DataFrame:
    """Rows with no NULL in any column (and no NaN in ``nan_columns``)."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
    for c in nan_columns:
        cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)


def key_presence(fact: DataFrame, dim: DataFrame, key: str, flag: str, hot_keys: Sequence | None = None) -> DataFrame:
    """Add boolean ``flag``: True when ``key`` is NULL or has no row in ``dim``."""
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_present", F.lit(True))
    joined = lookup(fact, keys, key, hot_keys)
    return joined.withColumn(flag, F.col("_present").isNull()).drop("_present")


def orphan_transactions(tx: DataFrame, clientes: DataFrame, cuentas: DataFrame,
                        hot_customers: Sequence | None = None, hot_accounts: Sequence | None = None) -> DataFrame:
    """Transactions whose customer or account has no row in the customer or account table."""
    fact = tx.select("id_transaccion", "id_cliente", "num_cuenta")
    fact = key_presence(fact, clientes, "id_cliente", "sin_cliente", hot_customers)
    fact = key_presence(fact, cuentas, "num_cuenta", "sin_cuenta", hot_accounts)
    return fact.where(F.col("sin_cliente") | F.col("sin_cuenta")).select(
        "id_transaccion", "id_cliente", "num_cuenta", "sin_cliente", "sin_cuenta"
    )


def row_versions(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct row of ``df`` with a non-null ``key``, with its number of copies (``_copias``).

    Grouping by the whole row collapses copies inside each task before the
    shuffle, and the shuffle spreads one key's versions by row, so a key with
    very many copies never lands whole in one task.  NaN equals NaN here.
    """
    return df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copias"))


def key_duplicates(df: DataFrame, key: str, table: str) -> DataFrame:
    """Keys stored on more than one row: rows per key and distinct row versions per key."""
    out = row_versions(df, key).groupBy(key).agg(
        F.sum("_copias").alias("filas"),
        F.count(F.lit(1)).alias("versiones"),
    )
    return out.where(F.col("filas") > 1).select(
        F.lit(table).alias("tabla"), F.col(key).cast("bigint").alias("clave"), "filas", "versiones"
    )


def dimension_key_duplicates(clientes: DataFrame, cuentas: DataFrame) -> DataFrame:
    """Customer ids and account numbers stored more than once."""
    return key_duplicates(clientes, "id_cliente", "clientes").unionByName(
        key_duplicates(cuentas, "num_cuenta", "cuentas")
    )


def repeated_transactions(tx: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: rows, distinct versions, first and last posting time."""
    out = row_versions(tx, "id_transaccion").groupBy("id_transaccion").agg(
        F.sum("_copias").alias("filas"),
        F.count(F.lit(1)).alias("versiones"),
        F.min("fecha_registro").alias("primer_registro"),
        F.max("fecha_registro").alias("ultimo_registro"),
    )
    return out.where(F.col("filas") > 1)


# Validation rule names, in the order they are reported (alphabetical).
VALIDATION_RULES = [
    "cliente_desconocido", "cuenta_desconocida", "registro_previo", "sin_bandera", "sin_fecha", "sin_monto",
]


def transaction_rule_failures(tx: DataFrame, clientes: DataFrame, cuentas: DataFrame,
                              hot_customers: Sequence | None = None, hot_accounts: Sequence | None = None) -> DataFrame:
    """Every transaction column plus ``motivos``: the sorted names of the rules it fails."""
    fact = key_presence(tx, clientes, "id_cliente", "_sin_cliente", hot_customers)
    fact = key_presence(fact, cuentas, "num_cuenta", "_sin_cuenta", hot_accounts)
    checks = {
        "cliente_desconocido": F.col("_sin_cliente"),
        "cuenta_desconocida": F.col("_sin_cuenta"),
        "registro_previo": F.coalesce(F.col("fecha_registro") < F.col("fecha"), F.lit(False)),
        "sin_bandera": F.col("es_fraude_potencial").isNull(),
        "sin_fecha": F.col("fecha").isNull(),
        "sin_monto": nan_to_null(F.col("monto")).isNull(),
    }
    motivos = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_RULES]))
    return fact.withColumn("motivos", motivos).drop("_sin_cliente", "_sin_cuenta")


def transaction_validation(tx: DataFrame, clientes: DataFrame, cuentas: DataFrame,
                           hot_customers: Sequence | None = None, hot_accounts: Sequence | None = None) -> DataFrame:
    """Transactions failing at least one rule: id and the sorted list of failed rule names."""
    failures = transaction_rule_failures(tx, clientes, cuentas, hot_customers, hot_accounts)
    return failures.where(F.size("motivos") > 0)


def customer_birth_date_anomalies(clientes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Customer rows whose birth date gives no usable age, with the reason."""
    ref = _as_date(as_of)
    edad = age_years(F.col("fecha_nacimiento"), ref)
    motivo = (
        F.when(F.col("fecha_nacimiento").isNull(), F.lit("sin_fecha"))
        .when((edad < 0) | (F.col("fecha_nacimiento") > F.lit(ref)), F.lit("futura"))
        .when(edad == 0, F.lit("cero"))
        .when(edad > 120, F.lit("mayor_120"))
    )
    return clientes.select("id_cliente", "fecha_nacimiento", edad.alias("edad"), motivo.alias("motivo")).where(
        F.col("motivo").isNotNull()
    )


def account_owner_mismatch(tx: DataFrame, cuentas: DataFrame, hot_accounts: Sequence | None = None) -> DataFrame:
    """Pairs of a transaction and an account row of its number whose holder is another customer."""
    fact = tx.select("id_transaccion", "num_cuenta", "id_cliente")
    acc = cuentas.select("num_cuenta", F.col("id_cliente").alias("titular"), F.lit(True).alias("_cuenta"))
    joined = lookup(fact, acc, "num_cuenta", hot_accounts).where(F.col("_cuenta").isNotNull())
    same = F.coalesce(F.col("id_cliente") == F.col("titular"), F.lit(False))
    return joined.where(~same).select("id_transaccion", "num_cuenta", "id_cliente", "titular")


def late_registered(tx: DataFrame, limit_seconds: float = 3600.0) -> DataFrame:
    """Transactions posted more than ``limit_seconds`` after they happened, with the delay in seconds."""
    micros = F.timestamp_diff("MICROSECOND", F.col("fecha"), F.col("fecha_registro"))
    out = tx.select(
        "id_transaccion", "fecha", "fecha_registro", (micros / F.lit(1e6)).alias("retraso_segundos")
    )
    return out.where(
        F.col("fecha").isNotNull() & F.col("fecha_registro").isNotNull()
        & (micros > F.lit(int(round(limit_seconds * 1e6))))
    )
