"""What happened before a transaction or payment: trailing totals, cases, location jumps.

One customer or account may hold a large share of all rows, so no step puts a key's whole history
in one task.  Time is cut into slots; rows are ordered only within their key and slot, and what a
slot needs from earlier ones comes from one summary row per key and slot.  Totals over a trailing
period are differences or sums of running totals, so their cost does not grow with the period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pesolens.functions.columns import epoch_micros, exact_money, is_true

HOUR = 3_600_000_000
DAY = 24 * HOUR
EARTH_RADIUS_KM = 6371.0


def _slot(micros: Column, width: int) -> Column:
    """Start of the slot of ``width`` microseconds that holds ``micros``."""
    return micros - F.pmod(micros, F.lit(width))


def _micros_between(earlier: Column | str, later: Column | str) -> Column:
    return epoch_micros(later) - epoch_micros(earlier)


def payments_after_fraud(payments: DataFrame, fraud: DataFrame, hours: int = 72) -> DataFrame:
    """Payments with a flagged transaction on the same account at most ``hours`` before, both ends included.

    With slots as long as the period, a payment at time t needs the transactions of its own slot up
    to t and those of the slot before from t minus the period on.  Both are running totals, the
    second one backwards in time, so no payment is paired with single transactions.
    """
    width = hours * HOUR
    at = epoch_micros("fecha")

    def points(forward: Column, backward: Column) -> Column:
        return F.explode(F.array(
            F.struct(F.lit(False).alias("atras"), _slot(forward, width).alias("tramo"), forward.alias("orden")),
            F.struct(F.lit(True).alias("atras"), _slot(backward, width).alias("tramo"), (-backward).alias("orden")),
        )).alias("p")

    pago = F.struct("id_pago", "num_cuenta", "fecha", "monto", "estatus")
    asked = payments.where(F.col("fecha").isNotNull() & F.col("num_cuenta").isNotNull()).select(
        "num_cuenta", points(at, at - width), pago.alias("pago"))
    events = fraud.where(F.col("fecha").isNotNull() & F.col("num_cuenta").isNotNull()).select(
        "num_cuenta", points(at, at), F.col("fecha").alias("fraude"), exact_money("monto").alias("importe"))
    w = Window.partitionBy("num_cuenta", "p.atras", "p.tramo").orderBy("p.orden")
    found = asked.unionByName(events, allowMissingColumns=True).select(
        "pago",
        F.count("fraude").over(w).alias("n"),
        F.sum("importe").over(w).alias("importe"),
        F.max("fraude").over(w).alias("ultimo"),
    ).where(F.col("pago").isNotNull() & (F.col("n") > 0))
    return found.groupBy("pago.id_pago").agg(
        F.first("pago").alias("pago"),
        F.sum("n").alias("fraudes_previos"),
        F.coalesce(F.sum("importe").cast("double"), F.lit(0.0)).alias("monto_fraude"),
        F.max("ultimo").alias("ultimo_fraude"),
    ).select("pago.*", "fraudes_previos", "monto_fraude", "ultimo_fraude")


def case_files(fraud: DataFrame, cards: DataFrame, hours: int = 72) -> DataFrame:
    """Flagged transactions of a customer joined into cases: each at most ``hours`` after the one before.

    Transactions of one slot of ``hours`` always share a case, so they are added up first and cases
    are found among the slots.  Each case lists its accounts and the active cards on them.
    """
    width = hours * HOUR
    slots = fraud.where(F.col("fecha").isNotNull()).groupBy(
        "id_cliente", _slot(epoch_micros("fecha"), width).alias("tramo")
    ).agg(
        F.min("fecha").alias("inicio"), F.max("fecha").alias("fin"), F.count(F.lit(1)).alias("n"),
        F.sum(exact_money("monto")).alias("importe"), F.collect_set("num_cuenta").alias("cuentas"),
    )
    w = Window.partitionBy("id_cliente").orderBy("tramo")
    before = F.lag("fin").over(w)
    opens = before.isNull() | (_micros_between(before, "inicio") > width)
    slots = slots.withColumn("abre", F.when(opens, F.col("inicio")))
    slots = slots.withColumn("caso", F.last("abre", ignorenulls=True).over(w))
    cases = slots.groupBy("id_cliente", F.col("caso").alias("inicio")).agg(
        F.max("fin").alias("fin"),
        F.sum("n").alias("total_fraudes"),
        F.coalesce(F.sum("importe").cast("double"), F.lit(0.0)).alias("monto_total"),
        _merged("cuentas").alias("cuentas"),
    )
    status = F.lower(F.regexp_replace("estatus", r"(?U)^\s+|\s+$", ""))
    active = cards.where(status == "activa").groupBy("num_cuenta").agg(F.collect_set("id_tarjeta").alias("tarjetas"))
    touched = cases.select("id_cliente", "inicio", F.explode("cuentas").alias("num_cuenta")).join(active, "num_cuenta")
    to_block = touched.groupBy("id_cliente", "inicio").agg(_merged("tarjetas").alias("tarjetas_activas"))
    return cases.join(to_block, ["id_cliente", "inicio"], "left").select(
        *cases.columns, F.coalesce("tarjetas_activas", F.array().cast("array<bigint>")).alias("tarjetas_activas"))


def _merged(lists: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(lists))))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two positions with ``latitud`` and ``longitud`` in degrees."""
    lat_a, lat_b = F.radians(a["latitud"]), F.radians(b["latitud"])
    half_lat, half_lon = (lat_b - lat_a) / 2, F.radians(b["longitud"] - a["longitud"]) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lon), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def location_jumps(tx: DataFrame, hours: int = 3, km: float = 300.0) -> DataFrame:
    """Flagged transactions over ``km`` from the customer's previous one, at most ``hours`` before.

    Days are the slots: a day's first transaction takes its predecessor, and the start of the session
    it goes on with, from the summaries of the days before.
    """
    usable = (
        F.col("fecha").isNotNull() & F.col("latitud").isNotNull() & F.col("longitud").isNotNull()
        & ~F.isnan("latitud") & ~F.isnan("longitud") & ((F.col("latitud") != 0) | (F.col("longitud") != 0))
    )
    here = F.struct("fecha", "id_transaccion", "latitud", "longitud")
    width = hours * HOUR

    def apart(before: Column, now: Column) -> Column:
        return before.isNull() | (_micros_between(before["fecha"], now["fecha"]) > width)

    slot = ["id_cliente", "dia"]
    day = Window.partitionBy(*slot).orderBy("aqui")
    rows = tx.where(usable).select(
        "id_cliente", F.to_date("fecha").alias("dia"), here.alias("aqui"), is_true("es_fraude_potencial").alias("fraude"))
    rows = rows.withColumn("antes", F.lag("aqui").over(day))
    rows = rows.withColumn("abre", F.when(
        F.col("antes").isNotNull() & apart(F.col("antes"), F.col("aqui")), F.col("aqui.fecha")))
    rows = rows.withColumn("sesion", F.last("abre", ignorenulls=True).over(day))

    history = Window.partitionBy("id_cliente").orderBy("dia")
    days = rows.groupBy(*slot).agg(
        F.min("aqui").alias("primera"), F.max("aqui").alias("ultima"), F.max("abre").alias("ultima_apertura"))
    days = days.withColumn("previa", F.lag("ultima").over(history))
    days = days.withColumn("abre_dia", F.when(apart(F.col("previa"), F.col("primera")), F.col("primera.fecha")))
    earlier = F.last(F.coalesce("ultima_apertura", "abre_dia"), ignorenulls=True).over(
        history.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*slot, "previa", F.coalesce("abre_dia", earlier).alias("sesion_dia"))

    joined = rows.where("fraude").join(days, slot).withColumn("antes", F.coalesce("antes", "previa"))
    now, before = F.col("aqui"), F.col("antes")
    return joined.where(~apart(before, now)).select(
        now["id_transaccion"].alias("id_transaccion"), "id_cliente", now["fecha"].alias("fecha"),
        before["id_transaccion"].alias("id_anterior"), before["fecha"].alias("fecha_anterior"),
        distance_km(before, now).alias("km"), F.coalesce("sesion", "sesion_dia").alias("sesion_inicio"),
    ).where(F.col("km") > km)


def velocity_features(tx: DataFrame) -> DataFrame:
    """Counts, amounts and times of the customer's strictly earlier transactions, one row per transaction.

    ``tx`` holds one row per transaction id.  Running totals are read at the time of the transaction
    and 1 hour, 24 hours and 30 days before it; each feature is a difference of two of them.
    Slots are 30 days long, so most of these times share one and are added up before they are shuffled.
    """
    at = epoch_micros("fecha")
    tx = tx.where(F.col("fecha").isNotNull())
    points = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horas"), (at - h * HOUR).alias("en")) for h in (0, 1, 24, 720)])).alias("p")
    event = F.col("p.horas") == 0
    rows = tx.select("id_transaccion", "id_cliente", exact_money("monto").alias("monto"), points).select(
        "id_transaccion", "id_cliente", "p.horas", "p.en", _slot(F.col("p.en"), 30 * DAY).alias("tramo"),
        F.when(event, F.col("p.en")).alias("evento"), F.when(event, F.col("monto")).alias("monto"))
    slot = ["id_cliente", "tramo"]
    totals = {"n": F.count("evento"), "con_monto": F.count("monto"), "suma": F.sum("monto"), "ultimo": F.max("evento")}

    before = Window.partitionBy(*slot).orderBy("en").rangeBetween(Window.unboundedPreceding, -1)
    running = rows.select("id_transaccion", *slot, "horas", "en", *[c.over(before).alias(k) for k, c in totals.items()])
    slots = rows.groupBy(*slot).agg(*[c.alias(k) for k, c in totals.items()])
    history = Window.partitionBy("id_cliente").orderBy("tramo").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(*slot, *[
        (F.max(k) if k == "ultimo" else F.sum(k)).over(history).alias(f"{k}_antes") for k in totals])

    zero = F.lit(0)
    joined = running.join(slots, slot).select(
        "id_transaccion", "horas", "en", F.coalesce("ultimo", "ultimo_antes").alias("ultimo"),
        *[(F.coalesce(k, zero) + F.coalesce(f"{k}_antes", zero)).alias(k) for k in ("n", "con_monto", "suma")])

    def at_point(column: str, hours: int) -> Column:
        return F.max(F.when(F.col("horas") == hours, F.col(column)))

    def within(column: str, hours: int) -> Column:
        return at_point(column, 0) - at_point(column, hours)

    features = joined.groupBy("id_transaccion").agg(
        within("n", 1).alias("previas_1h"), within("n", 24).alias("previas_24h"), within("n", 720).alias("previas_30d"),
        within("suma", 24).cast("double").alias("monto_24h"),
        F.try_divide(within("suma", 720).cast("double"), within("con_monto", 720)).alias("monto_medio_30d"),
        ((at_point("en", 0) - at_point("ultimo", 0)) / F.lit(1e6)).alias("segundos_desde_anterior"),
    )
    first_use = tx.where(F.col("comercio").isNotNull()).groupBy("id_cliente", "comercio").agg(F.min("fecha").alias("primera"))
    labelled = tx.select("id_transaccion", "id_cliente", "fecha", "comercio", "es_fraude_potencial").join(
        first_use, ["id_cliente", "comercio"], "left")
    return labelled.join(features, "id_transaccion").select(
        "id_transaccion", "id_cliente", "previas_1h", "previas_24h", "previas_30d", "monto_24h", "monto_medio_30d",
        "segundos_desde_anterior", (F.col("fecha") == F.col("primera")).alias("comercio_nuevo"), "es_fraude_potencial")
