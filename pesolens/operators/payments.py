"""Payment reports: the monthly mix of payment outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesolens.functions import round_half_even
from pesolens.functions.columns import money_sum, year_month


def payment_status_by_month(pagos: DataFrame) -> DataFrame:
    """Per (month, status): payments, exact amount total and share of the month's payments in percent.

    Status text is compared exactly as stored; a NULL month (payment without a
    time) forms its own group.  The share is taken over the aggregated rows of
    each month, never over the payments themselves.
    """
    per = pagos.groupBy(year_month(F.to_date("fecha")).alias("anio_mes"), "estatus").agg(
        F.count(F.lit(1)).alias("filas"),
        money_sum("monto").alias("monto_total"),
    )
    month_rows = F.sum("filas").over(Window.partitionBy("anio_mes"))
    share = F.try_divide(F.col("filas") * F.lit(100.0), month_rows.cast("double"))
    return per.withColumn("porcentaje_mes", round_half_even(share, 4))
