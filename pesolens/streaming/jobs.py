"""Streaming jobs over the transaction stream.

Each job function takes a streaming transaction DataFrame plus static inputs
and folders, runs until the available input is consumed, and returns the sink
read back as a batch DataFrame.  The ``(spark, data_dir)`` wrappers at the end
stream the ``transacciones`` table of a data folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pesolens import schemas
from pesolens.functions import convert_currency, is_true, nan_to_null
from pesolens.functions.columns import instant_wallclock, money_sum, wallclock_instant
from pesolens.operators import enrich as E
from pesolens.operators import reports as R
from pesolens.operators import upsert as U
from pesolens.operators.rates import rates_by_day
from pesolens.plans import inputs
from pesolens.sources import versioned
from pesolens.sources.tables import table_path
from pesolens.streaming.runner import job_dir, run_available, transaction_stream

LATENESS = "30 days"


def static_side(df: DataFrame, keys: str | list[str], partitions: int | None = None) -> DataFrame:
    """A static join side hash-partitioned and sorted by ``keys`` and kept by the executors.

    A stream-static join re-plans the static side for every micro-batch; kept this
    way, each batch shuffles only its own rows to the matching partitions and joins
    them against the stored, already sorted partitions, instead of re-reading and
    re-shuffling the whole dimension.  Lost blocks are recomputed from the source.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [keys] if isinstance(keys, str) else list(keys)
    return df.repartition(n, *cols).sortWithinPartitions(*cols).persist(StorageLevel.MEMORY_AND_DISK)


class StaticDimensions:
    """Customer and account sides prepared for stream-static joins, released when the stream stops.

    With known hot customers or accounts (for example found in the historical
    table), their dimension rows are salted once here and every micro-batch
    salts its own rows to match, so a hot key is spread over many tasks.
    """

    def __init__(self, clientes: DataFrame, cuentas: DataFrame, rates: DataFrame,
                 as_of: dt.date | str = E.DEFAULT_AS_OF, hot_customers: list | None = None,
                 hot_accounts: list | None = None):
        self.hot_customers, self.hot_accounts = hot_customers or None, hot_accounts or None
        self.customers = self._side(E.customer_dimension(clientes, as_of), "id_cliente", self.hot_customers)
        self.accounts = self._side(E.account_dimension(cuentas), "num_cuenta", self.hot_accounts)
        self.day_rates = rates_by_day(rates)

    @staticmethod
    def _side(dim: DataFrame, key: str, hot: list | None) -> DataFrame:
        if hot:
            return static_side(E.salt_dimension(dim, key, hot), [key, E.SALT])
        return static_side(dim, key)

    def enrich(self, stream: DataFrame) -> DataFrame:
        """Stream-static enrichment: the same columns as the batch enrichment."""
        return E.enrich_with_dimensions(stream, self.customers, self.accounts, self.day_rates,
                                        self.hot_customers, self.hot_accounts)

    def release(self) -> None:
        self.customers.unpersist()
        self.accounts.unpersist()

    def __enter__(self) -> "StaticDimensions":
        return self

    def __exit__(self, *exc) -> None:
        self.release()


def land_stream(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every streamed row unchanged to a Parquet table (exactly once)."""
    run_available(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def alerts_stream(stream: DataFrame, clientes: DataFrame, cuentas: DataFrame, rates: DataFrame,
                  sink: str, checkpoint: str, as_of: dt.date | str = E.DEFAULT_AS_OF) -> None:
    """Append the enriched flagged rows of the stream to the alert table (exactly once)."""
    with StaticDimensions(clientes, cuentas, rates, as_of) as dims:
        alerts = E.fraud_alerts(dims.enrich(stream))
        run_available(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def _versioned_sink(table_dir: str, finish=None):
    """foreachBatch writer: batch ``b`` becomes version ``b + 1`` of the table (replays rewrite it)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        versioned.write_version(out, table_dir, batch_id + 1)

    return write


def complete_aggregate(agg: DataFrame, table_dir: str, checkpoint: str, finish=None) -> None:
    """Maintain a streaming aggregation; each batch writes the complete result as a new version."""
    writer = agg.writeStream.outputMode("complete").foreachBatch(_versioned_sink(table_dir, finish))
    run_available(writer, checkpoint)


def _keyed_upsert(table_dir: str, key: str, schema: T.StructType):
    """foreachBatch writer for update mode: replace the rows of the updated keys, keep the rest."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        current = versioned.latest(spark, table_dir, schema, below=version)
        rows = batch.select(*schema.fieldNames())
        if current is not None:
            rows = current.join(rows.select(key), key, "left_anti").unionByName(rows)
        versioned.write_version(rows, table_dir, version)

    return write


def updated_aggregate(agg: DataFrame, table_dir: str, checkpoint: str, key: str) -> None:
    """Maintain a watermarked aggregation in update mode, upserting changed groups by ``key``."""
    writer = agg.writeStream.outputMode("update").foreachBatch(_keyed_upsert(table_dir, key, agg.schema))
    run_available(writer, checkpoint)


def final_aggregate(agg: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each window of a watermarked aggregation once, when the watermark passes its end.

    For consumers that want only final windows; windows still open when the
    input ends stay in the state until later input moves the watermark.
    """
    run_available(agg.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    df = versioned.latest(spark, table_dir, schema)
    return df if df is not None else spark.createDataFrame([], schema)


# ----------------------------------------------------------------------------- aggregations


def monthly_fraud_aggregate(enriched: DataFrame) -> DataFrame:
    """Per month (NULL month included): flagged count with an id and exact flagged amount."""
    return R.breakdown(E.flagged(enriched), ["anio_mes"])


def channel_fraud_aggregate(enriched: DataFrame) -> DataFrame:
    """Per channel (NULL included, for the share's denominator): flagged counts and amount."""
    return E.flagged(enriched).groupBy("canal").agg(
        R.fraud_count(), R.amount_total(), F.count(F.lit(1)).alias("filas")
    )


def finish_channel_shares(agg: DataFrame) -> DataFrame:
    """From the complete per-channel state: shares of all flagged rows, NULL channel dropped."""
    return R.with_share(agg).where(F.col("canal").isNotNull()).select(
        "canal", "total_fraudes", "monto_total", "porcentaje"
    )


def hourly_windows(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """One-hour event-time windows of all transactions, late rows up to ``lateness`` accepted."""
    timed = (
        stream.where(F.col("fecha").isNotNull())
        .withColumn("_evento", wallclock_instant("fecha"))
        .withWatermark("_evento", lateness)
    )
    agg = timed.groupBy(F.window("_evento", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(is_true("es_fraude_potencial")).alias("total_fraudes"),
        money_sum("monto").alias("monto_total"),
    )
    return agg.select(
        instant_wallclock(F.col("w.start")).alias("ventana_inicio"),
        instant_wallclock(F.col("w.end")).alias("ventana_fin"),
        "filas", "total_fraudes", "monto_total",
    )


def daily_usd_totals(stream: DataFrame, rates: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per calendar day: rows, peso and dollar totals and amounts without a rate for their day."""
    timed = (
        stream.where(F.col("fecha").isNotNull())
        .withColumn("_evento", wallclock_instant("fecha"))
        .withWatermark("_evento", lateness)
    )
    fact = timed.select("_evento", F.to_date("fecha").alias("fecha_dia"), nan_to_null(F.col("monto")).alias("monto"))
    joined = fact.join(rates_by_day(rates), "fecha_dia", "left").withColumn(
        "monto_usd", convert_currency(F.col("monto"), F.col("tipo_cambio_mxn_usd"))
    )
    no_rate = F.col("monto").isNotNull() & F.col("monto_usd").isNull()
    agg = joined.groupBy(F.window("_evento", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("filas"),
        money_sum("monto").alias("monto_total"),
        money_sum("monto_usd").alias("monto_total_usd"),
        F.count_if(no_rate).alias("sin_tipo_cambio"),
    )
    return agg.select(
        F.to_date(instant_wallclock(F.col("w.start"))).alias("fecha_dia"),
        "filas", "monto_total", "monto_total_usd", "sin_tipo_cambio",
    )


# ----------------------------------------------------------------------------- jobs of a data folder


def _stream_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_stream(spark, table_path(data_dir, "transacciones"))


def _dimensions(spark: SparkSession, data_dir: str) -> StaticDimensions:
    """Static sides for a stream over the transactions of ``data_dir``, salted for its hot keys."""
    return StaticDimensions(
        inputs.customers(spark, data_dir), inputs.accounts(spark, data_dir), inputs.rates(spark, data_dir),
        hot_customers=inputs.hot_keys(spark, data_dir, "id_cliente"),
        hot_accounts=inputs.hot_keys(spark, data_dir, "num_cuenta"),
    )


def stream_staging_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the transaction stream in a staging table exactly once, surviving stops and restarts."""
    base = job_dir(spark, "staging_snapshot", data_dir)
    land_stream(_stream_of(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return spark.read.schema(schemas.TRANSACCIONES).parquet(f"{base}/table")


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched fraud alerts appended to a sink as transactions stream in."""
    base = job_dir(spark, "fraud_alerts", data_dir)
    with _dimensions(spark, data_dir) as dims:
        alerts = E.fraud_alerts(dims.enrich(_stream_of(spark, data_dir)))
        run_available(alerts.writeStream.format("parquet").option("path", f"{base}/table").outputMode("append"),
                      f"{base}/checkpoint")
    schema = E.fraud_alerts(inputs.enriched(spark, data_dir)).schema
    return spark.read.schema(schema).parquet(f"{base}/table")


def stream_fraud_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flagged counts and totals kept up to date as transactions stream in."""
    base = job_dir(spark, "fraud_by_month", data_dir)
    with _dimensions(spark, data_dir) as dims:
        agg = monthly_fraud_aggregate(dims.enrich(_stream_of(spark, data_dir)))
        complete_aggregate(agg, f"{base}/table", f"{base}/checkpoint")
    return read_latest(spark, f"{base}/table", agg.schema)


def stream_fraud_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel flagged counts, totals and shares kept up to date as transactions stream in."""
    base = job_dir(spark, "fraud_by_channel", data_dir)
    with _dimensions(spark, data_dir) as dims:
        agg = channel_fraud_aggregate(dims.enrich(_stream_of(spark, data_dir)))
        complete_aggregate(agg, f"{base}/table", f"{base}/checkpoint", finish=finish_channel_shares)
    schema = T.StructType([agg.schema["canal"], agg.schema["total_fraudes"], agg.schema["monto_total"],
                           T.StructField("porcentaje", T.DoubleType())])
    return read_latest(spark, f"{base}/table", schema)


def stream_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline fraud figures kept up to date as transactions stream in."""
    base = job_dir(spark, "fraud_summary", data_dir)
    with _dimensions(spark, data_dir) as dims:
        agg = R.fraud_summary(dims.enrich(_stream_of(spark, data_dir)))
        complete_aggregate(agg, f"{base}/table", f"{base}/checkpoint")
    return read_latest(spark, f"{base}/table", agg.schema)


def with_open_windows(final: DataFrame, tx: DataFrame) -> DataFrame:
    """Emitted hourly windows plus those still open, counted from the transactions after the last emitted one.

    Windows are emitted in time order, so every later window is open and none is counted twice.
    """
    last_end = final.agg(F.max("ventana_fin")).first()[0]
    open_tx = tx if last_end is None else tx.where(F.col("fecha") >= F.lit(last_end).cast("timestamp_ntz"))
    return final.unionByName(hourly_windows(open_tx))


def stream_hourly_flagged_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, flagged rows and amount in one-hour event-time windows, tolerating 30 days of lateness.

    A window is appended to the sink once, when it is final; the result adds the windows still open.
    """
    base = job_dir(spark, "hourly_windows", data_dir)
    agg = hourly_windows(_stream_of(spark, data_dir))
    final_aggregate(agg, f"{base}/table", f"{base}/checkpoint")
    return with_open_windows(spark.read.schema(agg.schema).parquet(f"{base}/table"), inputs.transactions(spark, data_dir))


def stream_daily_usd_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily peso and dollar totals of the stream, converted with each day's static rate."""
    base = job_dir(spark, "daily_usd", data_dir)
    agg = daily_usd_totals(_stream_of(spark, data_dir), inputs.rates(spark, data_dir))
    updated_aggregate(agg, f"{base}/table", f"{base}/checkpoint", "fecha_dia")
    return read_latest(spark, f"{base}/table", agg.schema)


def _upserted(spark: SparkSession, table_dir: str, base: int, upto: int | None = None) -> DataFrame:
    """Current transaction versions: compacted version ``base`` (0: none) with the changes after it."""
    changes = [v for v in versioned.complete_versions(spark, f"{table_dir}/changes")
               if v > base and (upto is None or v <= upto)]
    paths = [versioned.version_path(f"{table_dir}/changes", v) for v in changes]
    if base:
        paths.append(versioned.version_path(f"{table_dir}/compacted", base))
    if not paths:
        return spark.createDataFrame([], schemas.TRANSACCIONES)
    return U.latest_versions(spark.read.schema(schemas.TRANSACCIONES).parquet(*paths))


def upsert_stream(stream: DataFrame, table_dir: str, checkpoint: str, compact_every: int = 50) -> None:
    """Upsert every micro-batch into a staging table keyed by transaction id.

    A batch writes only its own winning rows, under ``changes``; readers pick the winner
    among them and the last compacted table.  Every ``compact_every`` batches the whole
    table is written anew under ``compacted``.  Versions are numbered by batch, so a batch
    replayed after a restart rewrites the same ones.
    """

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        session, version = batch.sparkSession, batch_id + 1
        versioned.write_version(U.latest_versions(batch), f"{table_dir}/changes", version)
        if version % compact_every == 0:
            older = [v for v in versioned.complete_versions(session, f"{table_dir}/compacted") if v < version]
            table = _upserted(session, table_dir, max(older, default=0), version)
            versioned.write_version(table, f"{table_dir}/compacted", version)

    run_available(stream.writeStream.foreachBatch(write_changes), checkpoint)


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table that ``upsert_stream`` keeps: one current row per transaction id."""
    return _upserted(spark, table_dir, max(versioned.complete_versions(spark, f"{table_dir}/compacted"), default=0))


def stream_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A staging table of current transaction versions, upserted batch by batch from the stream."""
    base = job_dir(spark, "upsert", data_dir)
    upsert_stream(_stream_of(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return read_upserted(spark, f"{base}/table")


# Reference SQL (DuckDB) for the streaming jobs: once the whole table has been
# read, each sink equals a batch query over the raw tables.
def _reference_sql():
    from pesolens.plans import fraud, rates, staging

    sql = {
        "stream_staging_snapshot": "SELECT * FROM transacciones",
        "stream_fraud_alerts": fraud.FRAUD_ALERTS_SQL,
        "stream_fraud_by_month": fraud.ENRICHED_SQL + (
            "SELECT anio_mes, count(id_transaccion) AS total_fraudes, "
            + fraud._MONEY.format("monto") + " AS monto_total FROM flagged GROUP BY anio_mes"
        ),
        "stream_fraud_by_channel": fraud.ENRICHED_SQL + (
            "SELECT canal, count(id_transaccion) AS total_fraudes, " + fraud._MONEY.format("monto")
            + " AS monto_total, round_even(count(id_transaccion) * 100.0 / (SELECT count(*) FROM flagged) * 100, 0) / 100"
            " AS porcentaje FROM flagged WHERE canal IS NOT NULL GROUP BY canal"
        ),
        "stream_fraud_summary": fraud.FRAUD_SUMMARY_SQL,
        "stream_upsert_transactions": staging.STAGING_UPSERT_TRANSACTIONS_SQL,
        "stream_hourly_flagged_windows": (
            "SELECT date_trunc('hour', fecha) AS ventana_inicio, date_trunc('hour', fecha) + INTERVAL 1 HOUR AS ventana_fin, "
            "count(*) AS filas, count(*) FILTER (WHERE es_fraude_potencial) AS total_fraudes, "
            + fraud._MONEY.format("CASE WHEN isnan(monto) THEN NULL ELSE monto END")
            + " AS monto_total FROM transacciones WHERE fecha IS NOT NULL GROUP BY 1, 2"
        ),
        "stream_daily_usd_totals": rates.RATE_LINES_SQL.rstrip() + """,
usd AS (
  SELECT CAST(t.fecha AS DATE) AS fecha_dia, CASE WHEN isnan(t.monto) THEN NULL ELSE t.monto END AS monto,
         CASE WHEN r.tipo_cambio_mxn_usd <> 0 AND NOT isnan(t.monto)
              THEN round_even(t.monto / r.tipo_cambio_mxn_usd * 100, 0) / 100 END AS monto_usd
  FROM transacciones t LEFT JOIN rates r ON CAST(t.fecha AS DATE) = r.fecha
  WHERE t.fecha IS NOT NULL
)
SELECT fecha_dia, count(*) AS filas, """ + fraud._MONEY.format("monto") + " AS monto_total, "
        + fraud._MONEY.format("monto_usd") + """ AS monto_total_usd,
       count(*) FILTER (WHERE monto IS NOT NULL AND monto_usd IS NULL) AS sin_tipo_cambio
FROM usd GROUP BY fecha_dia
""",
    }
    return sql


STREAM_REFERENCE_SQL = _reference_sql()
