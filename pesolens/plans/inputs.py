"""Loading the standard inputs of the fraud jobs from a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pesolens.operators.enrich import DEFAULT_AS_OF, enrich_transactions, enriched_row_counts
from pesolens.operators.rates import normalize_rates
from pesolens.operators.skew import frequent_keys_of
from pesolens.session import stored_bytes, table_version
from pesolens.sources.tables import read_table, table_path

# Join keys of the transactions whose hot values are looked for together.
JOIN_KEYS = ["id_cliente", "num_cuenta"]

# Tables above this stored size take more than the 10 MB in memory up to which Spark broadcasts.
LARGE_TABLE_BYTES = 4 << 20

# Hot keys found per (data folder, version of its transactions, key) in this process.
_HOT_KEYS: dict[tuple[str, str, str], list] = {}


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transacciones")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clientes")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cuentas")


def rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tipo_cambio_archivos")


def rates(spark: SparkSession, data_dir: str, sort: bool = False) -> DataFrame:
    """The clean rate series from the raw rate files (unsorted unless asked: joins do not need order)."""
    return normalize_rates(rate_files(spark, data_dir), sort=sort)


def detect_hot_keys(spark: SparkSession, tx: DataFrame, keys: list[str] = JOIN_KEYS) -> dict[str, list]:
    """Values of each of ``keys`` holding a large share of the rows of ``tx``."""
    return frequent_keys_of(tx, list(keys))


def hot_keys(spark: SparkSession, data_dir: str, key: str) -> list:
    """Values of ``key`` holding a large share of the transactions of ``data_dir``, found once per version of the table.

    Both join keys are looked for in one pass over a sample.
    """
    version = table_version(spark, table_path(data_dir, "transacciones"))
    if (data_dir, version, key) not in _HOT_KEYS:
        keys = JOIN_KEYS if key in JOIN_KEYS else [key]
        for k, values in detect_hot_keys(spark, transactions(spark, data_dir), keys).items():
            _HOT_KEYS[(data_dir, version, k)] = values
    return _HOT_KEYS[(data_dir, version, key)]


def row_counts(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Rows and flagged rows of the enriched transactions per ``keys``, counted before any join."""
    return enriched_row_counts(transactions(spark, data_dir), customers(spark, data_dir), accounts(spark, data_dir),
                               rates(spark, data_dir), keys)


def hashed_if_large(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table to look rows up in.  If it is large, joins hash its part of each partition, so the other side needs no sort."""
    table = read_table(spark, data_dir, name)
    return table.hint("shuffle_hash") if stored_bytes(spark, table_path(data_dir, name)) > LARGE_TABLE_BYTES else table


def enriched(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """All transactions enriched with customer, account, calendar, risk, rate and USD columns.

    Customers and accounts that hold a large share of the transactions are found
    first and joined map-side, so no reduce task receives all of their rows.
    """
    return enrich_transactions(
        transactions(spark, data_dir),
        hashed_if_large(spark, data_dir, "clientes"),
        hashed_if_large(spark, data_dir, "cuentas"),
        rates(spark, data_dir),
        as_of,
        hot_customers=hot_keys(spark, data_dir, "id_cliente"),
        hot_accounts=hot_keys(spark, data_dir, "num_cuenta"),
    )
