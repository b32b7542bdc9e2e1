"""Positions in the order of a whole table, without one task that sorts it all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pesolens.sources.work_tables import written


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with the column ``name``: their positions from 1 when sorted by ``order``.

    Rows are dealt to tasks by ranges of the order.  Each task numbers its own, starting after the rows of
    the ranges before, of which only the counts are added up in one place.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = written(rows.repartitionByRange(parts, *order).withColumn("_parte", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_parte").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_parte").agg(F.count("*").alias("_filas"))
    starts = starts.select("_parte", F.coalesce(F.sum("_filas").over(before), F.lit(0)).alias("_antes"))
    own = F.row_number().over(Window.partitionBy("_parte").orderBy(*order))
    return dealt.withColumn("_propia", own).join(F.broadcast(starts), "_parte").select(
        *rows.columns, (F.col("_antes") + F.col("_propia")).cast("int").alias(name))
