"""How long something lasts, when for many cases the end has not been seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesolens.operators.enrich import flagged


def survival_curve(durations: DataFrame, group: str) -> DataFrame:
    """``dias, en_riesgo, eventos, supervivencia`` per ``group`` and duration with an event.

    ``durations`` has ``group``, ``dias`` and ``evento``: whether the end was seen then, or the case was only
    watched so long.  Cases count as at risk for as long as they were watched (the Kaplan-Meier estimate).
    The windows run over one row per group and duration.
    """
    counts = durations.groupBy(group, "dias").agg(F.count("*").alias("casos"), F.count_if("evento").alias("eventos"))
    longer = Window.partitionBy(group).orderBy(F.desc("dias"))
    at_risk = counts.withColumn("en_riesgo", F.sum("casos").over(longer)).where("eventos > 0")
    lasting = F.product(1 - F.col("eventos") / F.col("en_riesgo")).over(Window.partitionBy(group).orderBy("dias"))
    return at_risk.select(group, "dias", "en_riesgo", "eventos", lasting.alias("supervivencia"))


def time_to_event(cards: DataFrame, tx: DataFrame) -> DataFrame:
    """The survival curve of cards per type, from issue to the first day with a flagged row on their account.

    A card is watched until it expires or the transactions end.  Cards issued before or after the days of
    the transactions are left out, and so are those that expire before their issue.
    """
    day = F.to_date("fecha")
    first, last = tx.agg(F.min(day), F.max(day)).first()
    end = F.least(F.coalesce("fecha_vencimiento", F.lit(last).cast("date")), F.lit(last).cast("date"))
    watched = cards.where(
        F.col("fecha_emision").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        & (F.col("fecha_vencimiento").isNull() | (F.col("fecha_vencimiento") >= F.col("fecha_emision")))
    ).select("id_tarjeta", "tipo_tarjeta", F.col("num_cuenta").alias("cuenta"), "fecha_emision", end.alias("fin"))
    # An account has at most one row a day here, however busy it is.
    days = flagged(tx).where("fecha IS NOT NULL").select("num_cuenta", day.alias("dia")).distinct()
    used = (F.col("cuenta") == F.col("num_cuenta")) & F.col("dia").between(F.col("fecha_emision"), F.col("fin"))
    lasted = watched.join(days, used, "left").groupBy("id_tarjeta", "tipo_tarjeta", "fecha_emision", "fin").agg(
        F.min("dia").alias("dia"))
    return survival_curve(lasted.select(
        "tipo_tarjeta", F.datediff(F.coalesce("dia", "fin"), "fecha_emision").alias("dias"),
        F.col("dia").isNotNull().alias("evento")), "tipo_tarjeta")
