"""Fraud reports over enriched transactions: breakdowns, shares, rankings and headline figures.

Every breakdown is one hash aggregation with partial (map-side) aggregation,
so a hot group is pre-aggregated inside each task before the shuffle.  Sums of
money are exact (added as decimals).  Positions (``orden``) and shares are
computed on the aggregated rows, whose number is bounded by the distinct group
values, never on the transactions themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pesolens import schemas
from pesolens.functions import is_true, nan_to_null, round_half_even
from pesolens.functions.columns import money_mean, money_sum, year_month
from pesolens.operators.enrich import flagged


def fraud_count() -> Column:
    """Flagged rows with a non-null transaction id."""
    return F.count("id_transaccion").alias("total_fraudes")


def amount_total(col: str = "monto", name: str = "monto_total") -> Column:
    return money_sum(col).alias(name)


def _position(order: Sequence[Column]) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def breakdown(
    rows: DataFrame,
    keys: Sequence[str],
    mean: bool = False,
    maximum: bool = False,
    usd: bool = False,
    keep_null: bool = True,
) -> DataFrame:
    """Count (non-null ids) and exact amount total per group, with optional mean, max and USD total.

    ``keep_null=False`` drops groups whose key is NULL (after aggregation, so the
    rows still exist upstream for any share denominator).
    """
    aggs = [fraud_count(), amount_total()]
    if mean:
        aggs.append(money_mean("monto").alias("monto_promedio"))
    if maximum:
        aggs.append(F.max(nan_to_null("monto")).alias("monto_maximo"))
    if usd:
        aggs.append(round_half_even(money_sum("monto_usd"), 2).alias("monto_total_usd"))
    out = rows.groupBy(*keys).agg(*aggs)
    if not keep_null:
        for k in keys:
            out = out.where(F.col(k).isNotNull())
    return out


def with_share(counts: DataFrame, total_col: str = "filas") -> DataFrame:
    """Add ``porcentaje`` = total_fraudes x 100 / (sum of ``total_col`` over all groups), 2 places."""
    all_rows = F.sum(total_col).over(Window.partitionBy())
    share = F.try_divide(F.col("total_fraudes") * F.lit(100.0), all_rows.cast("double"))
    return counts.withColumn("porcentaje", round_half_even(share, 2))


def sort_by_count(report: DataFrame, key: str) -> DataFrame:
    """Rows by total_fraudes descending, ties by ``key`` ascending (a distributed range sort)."""
    return report.orderBy(F.desc("total_fraudes"), F.asc(key))


def sort_by_month(report: DataFrame) -> DataFrame:
    """Rows in month order ('yyyy-MM' text sorts in time order), the NULL month last."""
    return report.orderBy(F.asc_nulls_last("anio_mes"))


def fraud_by_category(enriched: DataFrame) -> DataFrame:
    """Per non-null category: count, exact total and mean of flagged amounts, ranked by count."""
    out = breakdown(flagged(enriched), ["categoria"], mean=True, keep_null=False)
    out = out.withColumn("orden", _position([F.desc("total_fraudes"), F.asc("categoria")]))
    return out.select("categoria", "total_fraudes", "monto_total", "monto_promedio", "orden")


def fraud_by_channel(enriched: DataFrame) -> DataFrame:
    """Per non-null channel: count and total of flagged rows and share of all flagged rows.

    The share's denominator counts every flagged row, NULL channels and NULL ids
    included, so shares can add up to less than 100.
    """
    rows = flagged(enriched).groupBy("canal").agg(
        fraud_count(), amount_total(), F.count(F.lit(1)).alias("filas")
    )
    out = with_share(rows).where(F.col("canal").isNotNull())
    out = out.withColumn("orden", _position([F.desc("total_fraudes"), F.asc("canal")]))
    return out.select("canal", "total_fraudes", "monto_total", "porcentaje", "orden")


def fraud_by_month(enriched: DataFrame) -> DataFrame:
    """Per calendar month (undated rows as a NULL month): count and total, in month order."""
    out = breakdown(flagged(enriched), ["anio_mes"])
    out = out.withColumn("orden", _position([F.asc_nulls_last("anio_mes")]))
    return out.select("anio_mes", "total_fraudes", "monto_total", "orden")


def fraud_summary(enriched: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Headline figures in one row, from a single aggregation pass.

    With ``counts``, one row of ``enriched_row_counts``, the number of all rows comes from
    there and ``enriched`` needs to hold only the flagged rows.

    total_transacciones counts all rows; total_fraudes the flagged ones;
    tasa_fraude_pct is their ratio in percent (4 places, NULL with no rows).
    Amount figures cover flagged rows and are rounded to 2 places; the USD
    total adds the already rounded USD amounts.
    """
    flag = is_true("es_fraude_potencial")
    monto_f = F.when(flag, nan_to_null("monto"))
    usd_f = F.when(flag, F.col("monto_usd"))
    agg = enriched.agg(
        F.count(F.lit(1)).alias("total_transacciones"),
        F.count_if(flag).alias("total_fraudes"),
        money_sum(monto_f).alias("monto_total_fraude"),
        money_sum(usd_f).alias("monto_total_fraude_usd"),
        money_mean(monto_f).alias("monto_promedio_fraude"),
        F.max(monto_f).alias("monto_maximo_fraude"),
    )
    if counts is not None:
        agg = agg.withColumn("total_transacciones", counts.select("total_transacciones").scalar())
    rate = F.try_divide(F.col("total_fraudes") * F.lit(100.0), F.col("total_transacciones").cast("double"))
    return agg.select(
        "total_transacciones",
        "total_fraudes",
        round_half_even(rate, 4).alias("tasa_fraude_pct"),
        *[round_half_even(c, 2).alias(c) for c in
          ["monto_total_fraude", "monto_total_fraude_usd", "monto_promedio_fraude", "monto_maximo_fraude"]],
    )


def fraud_by_age_segment(enriched: DataFrame) -> DataFrame:
    return breakdown(flagged(enriched), ["segmento_edad"], mean=True)


def fraud_by_risk_band(enriched: DataFrame) -> DataFrame:
    return breakdown(flagged(enriched), ["nivel_riesgo"], maximum=True)


def fraud_by_weekday(enriched: DataFrame) -> DataFrame:
    return breakdown(flagged(enriched), ["dia_semana"])


def fraud_by_hour(enriched: DataFrame) -> DataFrame:
    """Per hour of day (NULL for undated rows): count, total and share of all flagged rows."""
    rows = flagged(enriched).groupBy("hora").agg(
        fraud_count(), amount_total(), F.count(F.lit(1)).alias("filas")
    )
    return with_share(rows).select("hora", "total_fraudes", "monto_total", "porcentaje")


def fraud_by_account_type(enriched: DataFrame) -> DataFrame:
    return breakdown(flagged(enriched), ["tipo_cuenta"], usd=True)


def fraud_by_gender(enriched: DataFrame) -> DataFrame:
    return breakdown(flagged(enriched), ["genero"])


def fraud_by_category_month(enriched: DataFrame) -> DataFrame:
    return breakdown(flagged(enriched), ["categoria", "anio_mes"])


def fraud_usd_by_month(enriched: DataFrame) -> DataFrame:
    """Per month: flagged rows, rounded USD total and flagged amounts that had no rate for their day."""
    no_rate = F.col("monto").isNotNull() & F.col("monto_usd").isNull()
    return flagged(enriched).groupBy("anio_mes").agg(
        F.count(F.lit(1)).alias("filas"),
        round_half_even(money_sum("monto_usd"), 2).alias("monto_total_usd"),
        F.count_if(no_rate).alias("sin_tipo_cambio"),
    )


def with_fraud_rate(counts: DataFrame) -> DataFrame:
    """Add the flagged share of all rows in percent (4 places) to counts of rows and flagged rows."""
    rate = F.try_divide(F.col("total_fraudes") * F.lit(100.0), F.col("total_transacciones").cast("double"))
    return counts.withColumn("tasa_fraude_pct", round_half_even(rate, 4))


def top_fraud_merchants(enriched: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` merchants with the largest flagged amount (ties: more rows, then name).

    The top-n is taken with a distributed take-ordered (per-partition top-n,
    then a merge), so only ``n`` rows per partition move, however many
    merchants there are.
    """
    per = breakdown(flagged(enriched), ["comercio"], keep_null=False)
    order = [F.desc("monto_total"), F.desc("total_fraudes"), F.asc("comercio")]
    top = per.orderBy(*order).limit(n)
    return top.withColumn("posicion", _position(order)).select(
        "comercio", "total_fraudes", "monto_total", "posicion"
    )


def fraud_month_channel_pivot(enriched: DataFrame, channels: Sequence[str] = schemas.STANDARD_CHANNELS) -> DataFrame:
    """Per month: flagged rows of each standard channel (exact text) and of all channels."""
    canal = F.col("canal")
    aggs = [F.count_if(canal == F.lit(ch)).alias(ch) for ch in channels]
    return flagged(enriched).groupBy("anio_mes").agg(*aggs, F.count(F.lit(1)).alias("total"))


def fraud_by_month_cumulative(by_month: DataFrame) -> DataFrame:
    """Monthly counts and totals with running sums from the first month (NULL month left out)."""
    months = by_month.where(F.col("anio_mes").isNotNull())
    w = Window.orderBy("anio_mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "anio_mes", "total_fraudes", "monto_total",
        F.sum("total_fraudes").over(w).alias("fraudes_acumulados"),
        F.sum(F.col("monto_total").cast("decimal(38,6)")).over(w).cast("double").alias("monto_acumulado"),
    )


def fraud_month_over_month(by_month: DataFrame) -> DataFrame:
    """Each month's flagged count against the previous calendar month's (0 when that month is absent)."""
    months = by_month.where(F.col("anio_mes").isNotNull()).select("anio_mes", "total_fraudes")
    prev_key = F.date_format(F.add_months(F.to_date(F.concat(F.col("anio_mes"), F.lit("-01"))), 1), "yyyy-MM")
    previous = months.select(prev_key.alias("anio_mes"), F.col("total_fraudes").alias("previo"))
    joined = months.join(previous, "anio_mes", "left").withColumn(
        "previo", F.coalesce(F.col("previo"), F.lit(0)).cast("bigint")
    )
    change = F.try_divide((F.col("total_fraudes") - F.col("previo")) * F.lit(100.0), F.col("previo").cast("double"))
    return joined.select(
        "anio_mes", "total_fraudes", "previo",
        F.when(F.col("previo") != 0, round_half_even(change, 2)).alias("cambio_pct"),
    )


def fraud_rollup_category_channel(enriched: DataFrame) -> DataFrame:
    """Flagged counts and totals per (category, channel), per category, and in total."""
    rolled = flagged(enriched).rollup("categoria", "canal").agg(
        fraud_count(), amount_total(), F.grouping_id().alias("_gid")
    )
    nivel = (
        F.when(F.col("_gid") == 0, F.lit("categoria_canal"))
        .when(F.col("_gid") == 1, F.lit("categoria"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(nivel.alias("nivel"), "categoria", "canal", "total_fraudes", "monto_total")


def monthly_activity_by_channel(tx: DataFrame) -> DataFrame:
    """All transactions per (month, channel): rows, exact amount total and flagged rows."""
    return tx.groupBy(year_month(F.to_date("fecha")).alias("anio_mes"), "canal").agg(
        F.count(F.lit(1)).alias("filas"),
        amount_total(),
        F.count_if(is_true("es_fraude_potencial")).alias("total_fraudes"),
    )


def customer_fraud_profile(tx: DataFrame) -> DataFrame:
    """Per customer with at least one flagged row: all rows, flagged rows and amount, first and last flagged time."""
    flag = is_true("es_fraude_potencial")
    out = tx.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("total_transacciones"),
        F.count_if(flag).alias("total_fraudes"),
        money_sum(F.when(flag, F.col("monto"))).alias("monto_total_fraude"),
        F.min(F.when(flag, F.col("fecha"))).alias("primera_fraude"),
        F.max(F.when(flag, F.col("fecha"))).alias("ultima_fraude"),
    )
    return out.where(F.col("total_fraudes") > 0)
