"""Transaction enrichment: calendar parts, risk band, customer, account, daily rate and USD amount.

The fact table is joined to three dimensions with single-key left outer
equi-joins.  Null keys never match, a repeated dimension key repeats the fact
row, and an unmatched side leaves its columns NULL.  Derived dimension columns
(age, age segment) are computed once per dimension row, before the join.

Scale notes: the customer and account joins are shuffle joins when those
tables are large; Spark's planner turns them into broadcast joins only when it
has measured (AQE) or estimated the dimension below the broadcast threshold.
A hot key (one customer or account holding a large share of all transactions)
is salted over many reduce tasks when it is passed in ``hot_keys`` (see
:func:`lookup`); AQE's skew-join splitting remains as a backstop.  The rate
series is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pesolens import schemas
from pesolens.functions import (
    age_segment,
    age_years,
    calendar_parts,
    convert_currency,
    nan_to_null,
    risk_band,
)
from pesolens.operators.rates import rates_as_of, rates_by_day

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Salts per hot key: a hot key's rows are shuffled to this many reduce tasks.
DEFAULT_SALT_BUCKETS = 64
SALT = "_salt"

CUSTOMER_COLUMNS = ["nombre", "apellido_paterno", "apellido_materno", "genero", "edad", "segmento_edad"]
ACCOUNT_COLUMNS = ["tipo_cuenta", "saldo", "estatus"]


def customer_ages(clientes: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customer rows with ``edad`` (whole 365-day years at ``as_of``) and ``segmento_edad``."""
    edad = age_years(F.col("fecha_nacimiento"), as_of)
    return clientes.withColumn("edad", edad).withColumn("segmento_edad", age_segment(F.col("edad")))


def customer_dimension(clientes: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The customer columns attached to a transaction, keyed by id_cliente."""
    return customer_ages(clientes, as_of).select("id_cliente", *CUSTOMER_COLUMNS)


def account_dimension(cuentas: DataFrame) -> DataFrame:
    """The account columns attached to a transaction, keyed by num_cuenta."""
    return cuentas.select("num_cuenta", *ACCOUNT_COLUMNS)


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    hot_keys: Sequence | None = None,
    salt_by: Sequence[str] = ("id_transaccion",),
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    match_missing: bool = False,
) -> DataFrame:
    """Left outer equi-join of ``fact`` to ``dim`` on ``key``; a NULL key matches a NULL one only with ``match_missing``.

    Non-key column names of ``dim`` must not already exist in ``fact``; a clash
    would silently shadow a fact column, so it is rejected up front.

    ``hot_keys`` lists key values known to hold a large share of the fact rows.
    Their fact rows are spread over ``salt_buckets`` salts by a hash of the
    ``salt_by`` columns, and only the dimension rows of those keys are
    replicated once per salt; the join then runs on (key, salt).  A hot key's
    rows are thus shuffled to many reduce tasks instead of one, in a single pass
    over the fact table, and the result is the same multiset of rows as the
    plain join.  The salt is a deterministic function of the row, so filters
    still push down through it and a recomputed partition gets the same salts;
    exact copies share a salt, and adaptive skew-join splitting covers floods
    of copies.
    """
    clash = (set(dim.columns) - {key, SALT}) & set(fact.columns)
    if clash:
        raise ValueError(f"dimension columns already present in the fact table: {sorted(clash)}")
    if not hot_keys:
        return _left_join(fact, dim.drop(SALT) if SALT in dim.columns else dim, [key], match_missing)
    salted_dim = dim if SALT in dim.columns else salt_dimension(dim, key, hot_keys, salt_buckets)
    salted_fact = salt_fact(fact, key, hot_keys, salt_by, salt_buckets)
    return _left_join(salted_fact, salted_dim, [key, SALT], match_missing).drop(SALT)


def _left_join(fact: DataFrame, dim: DataFrame, keys: list[str], match_missing: bool) -> DataFrame:
    if not match_missing:
        return fact.join(dim, keys, "left")
    renamed = {k: f"_dim_{k}" for k in keys}
    same = [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()]
    return fact.join(dim.withColumnsRenamed(renamed), same, "left").drop(*renamed.values())


def _is_hot(key: str, hot_keys: Sequence) -> Column:
    hot = F.col(key).isin([k for k in hot_keys if k is not None])
    return F.col(key).isNull() | hot if None in hot_keys else hot


def salt_fact(fact: DataFrame, key: str, hot_keys: Sequence, salt_by: Sequence[str] = ("id_transaccion",),
              salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Add the salt column: a hash of ``salt_by`` in [0, salt_buckets) for hot keys, 0 otherwise."""
    hot = _is_hot(key, hot_keys)
    salt = F.when(hot, F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(int(salt_buckets))))
    return fact.withColumn(SALT, salt.otherwise(F.lit(0)).cast("int"))


def salt_dimension(dim: DataFrame, key: str, hot_keys: Sequence,
                   salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Add the salt column: hot keys' rows once per salt, every other row once with salt 0.

    A dimension salted once can be kept (for example partitioned by key and salt)
    and joined by :func:`lookup` with the same ``hot_keys`` many times.
    """
    hot = _is_hot(key, hot_keys)
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(int(salt_buckets) - 1))).otherwise(F.array(F.lit(0)))
    return dim.withColumn(SALT, F.explode(salts))


def prepare_transactions(tx: DataFrame) -> DataFrame:
    """Transaction columns plus calendar parts and risk band; NaN amounts become NULL."""
    parts = calendar_parts(F.col("fecha"))
    return tx.withColumn("monto", nan_to_null(F.col("monto"))).withColumns({
        **parts,
        "nivel_riesgo": risk_band(F.col("monto")),
    })


def enrich_transactions(
    tx: DataFrame,
    clientes: DataFrame,
    cuentas: DataFrame,
    rates: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    hot_customers: Sequence | None = None,
    hot_accounts: Sequence | None = None,
    match_missing_customers: bool = False,
) -> DataFrame:
    """Every transaction with calendar, risk, customer, account, daily-rate and USD columns.

    ``rates`` is the clean rate series (fecha, tipo_cambio_mxn_usd, ...); the rate
    joined is the one published for exactly the transaction's calendar day, with
    no carrying forward.  With ``match_missing_customers``, transactions without a
    customer id get the customer row without one.  Columns follow ``schemas.ENRICHED_COLUMNS``.
    """
    return enrich_with_dimensions(
        tx, customer_dimension(clientes, as_of), account_dimension(cuentas), rates_by_day(rates),
        hot_customers, hot_accounts, match_missing_customers,
    )


def enrich_with_dimensions(
    tx: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    day_rates: DataFrame,
    hot_customers: Sequence | None = None,
    hot_accounts: Sequence | None = None,
    match_missing_customers: bool = False,
) -> DataFrame:
    """Enrichment from prepared dimensions (``customer_dimension``, ``account_dimension``, ``rates_by_day``).

    Streaming jobs prepare the dimensions once, partitioned and sorted by key,
    and reuse them for every micro-batch.
    """
    # The narrow side first and derived columns last: they would be shuffled with every transaction.
    joined = lookup(tx, accounts, "num_cuenta", hot_accounts)
    joined = lookup(joined, customers, "id_cliente", hot_customers, match_missing=match_missing_customers)
    joined = lookup(prepare_transactions(joined), day_rates, "fecha_dia")
    joined = joined.withColumn(
        "monto_usd", convert_currency(F.col("monto"), F.col("tipo_cambio_mxn_usd"))
    )
    return joined.select(*schemas.ENRICHED_COLUMNS)


def enriched_row_counts(tx: DataFrame, clientes: DataFrame, cuentas: DataFrame, rates: DataFrame,
                        keys: Sequence[str] = (), match_missing_customers: bool = False) -> DataFrame:
    """Per ``keys`` (one row for all without any): rows and flagged rows that enrichment gives, without enriching.

    Enrichment only changes a count where a dimension key is repeated.  Transactions are
    therefore counted per customer and account first, and these counts multiplied by the
    repeats of the key, so neither join receives the transactions or a hot key's rows.
    """

    def repeats(dim: DataFrame, key: str, name: str) -> DataFrame:
        counted = dim.groupBy(key).agg(F.count(F.lit(1)).alias(name))
        return counted.where(F.col(name) > 1)

    once = F.lit(1)
    names = ["total_transacciones", "total_fraudes"]
    days = repeats(rates_by_day(rates), "fecha_dia", "_tasas")
    fact = tx.select(*keys, "id_cliente", "num_cuenta", "es_fraude_potencial", F.to_date("fecha").alias("fecha_dia"))
    copies = F.coalesce("_tasas", once)
    counts = fact.join(days, "fecha_dia", "left").groupBy(*keys, "id_cliente", "num_cuenta").agg(
        F.sum(copies).alias(names[0]),
        F.sum(F.when(F.col("es_fraude_potencial"), copies).otherwise(F.lit(0))).alias(names[1]),
    )
    counts = lookup(counts, repeats(clientes, "id_cliente", "_clientes"), "id_cliente", match_missing=match_missing_customers)
    counts = counts.join(repeats(cuentas, "num_cuenta", "_cuentas"), "num_cuenta", "left")
    weight = F.coalesce("_clientes", once) * F.coalesce("_cuentas", once)
    return counts.groupBy(*keys).agg(*[F.coalesce(F.sum(F.col(n) * weight), F.lit(0)).alias(n) for n in names])


def flagged(df: DataFrame) -> DataFrame:
    """Rows whose potential-fraud flag is true; false and NULL flags are dropped."""
    return df.where(F.col("es_fraude_potencial"))


def fraud_alerts(enriched: DataFrame) -> DataFrame:
    """Flagged enriched rows in the fixed 28-column alert layout."""
    return flagged(enriched).select(*schemas.ALERT_COLUMNS)


def transactions_usd(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Each transaction with the rate of exactly its calendar day and its USD amount."""
    fact = tx.select(
        "id_transaccion",
        F.to_date("fecha").alias("fecha_dia"),
        nan_to_null(F.col("monto")).alias("monto"),
    )
    joined = lookup(fact, rates_by_day(rates), "fecha_dia")
    return joined.select(
        "id_transaccion", "fecha_dia", "monto", "tipo_cambio_mxn_usd",
        convert_currency(F.col("monto"), F.col("tipo_cambio_mxn_usd")).alias("monto_usd"),
    )


def transactions_usd_asof(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Each transaction with the latest rate published on or before its day (weekends, holidays).

    The rate table is expanded to one row per calendar day between the first and
    last published day; days after the last published day take the last rate,
    found through a scalar subquery.  The as-of lookup is then an equi-join.
    """
    daily = rates_as_of(rates)
    last_day = daily.agg(F.max("fecha_dia")).scalar()
    fact = tx.select(
        "id_transaccion",
        F.to_date("fecha").alias("fecha_dia"),
        nan_to_null(F.col("monto")).alias("monto"),
    ).withColumn("dia_busqueda", F.when(F.col("fecha_dia").isNotNull(), F.least(F.col("fecha_dia"), last_day)))
    joined = fact.join(daily.withColumnRenamed("fecha_dia", "dia_busqueda"), "dia_busqueda", "left")
    return joined.select(
        "id_transaccion", "fecha_dia", "fecha_tipo_cambio", "monto", "tipo_cambio_mxn_usd",
        convert_currency(F.col("monto"), F.col("tipo_cambio_mxn_usd")).alias("monto_usd"),
    )


def transactions_with_customers(tx: DataFrame, clientes: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                                hot_keys: Sequence | None = None) -> DataFrame:
    """Each transaction with the customer's names, gender, age and age segment."""
    fact = tx.select("id_transaccion", "id_cliente")
    return lookup(fact, customer_dimension(clientes, as_of), "id_cliente", hot_keys).select(
        "id_transaccion", "id_cliente", "nombre", "apellido_paterno", "apellido_materno",
        "genero", "edad", "segmento_edad",
    )


def transactions_with_accounts(tx: DataFrame, cuentas: DataFrame, hot_keys: Sequence | None = None) -> DataFrame:
    """Each transaction with the account's type, balance and status."""
    fact = tx.select("id_transaccion", "num_cuenta")
    return lookup(fact, account_dimension(cuentas), "num_cuenta", hot_keys).select(
        "id_transaccion", "num_cuenta", "tipo_cuenta", "saldo", "estatus"
    )


def transaction_calendar_parts(tx: DataFrame) -> DataFrame:
    """Calendar day, month label, year, Spanish month, hour and English weekday of each transaction."""
    parts = calendar_parts(F.col("fecha"))
    return tx.select("id_transaccion", "fecha", *[parts[c].alias(c) for c in
                     ["fecha_dia", "anio_mes", "anio", "mes", "hora", "dia_semana"]])


def transaction_risk_bands(tx: DataFrame) -> DataFrame:
    """Each transaction's amount (NaN as NULL) and its risk band."""
    monto = nan_to_null(F.col("monto"))
    return tx.select("id_transaccion", monto.alias("monto"), risk_band(monto).alias("nivel_riesgo"))


def customer_age_segments(clientes: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each customer row with its age at ``as_of`` and age segment."""
    return customer_ages(clientes, as_of).select("id_cliente", "fecha_nacimiento", "edad", "segmento_edad")
