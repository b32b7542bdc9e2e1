"""Areas where points lie close together, found by density over a grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pesolens.functions.columns import money_sum
from pesolens.operators.components import connected_components
from pesolens.operators.sequences import EARTH_RADIUS_KM, distance_km
from pesolens.sources.work_tables import drop, written

# A full cell is compared with others by one position in each of its parts, so many along each side.
PARTS = 4


def _cell(side: float) -> Column:
    """The cube of ``side`` km, in space around the Earth's centre, that a position lies in."""
    lat, lon = F.radians("latitud"), F.radians("longitud")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return F.struct(*[F.floor(a * EARTH_RADIUS_KM / side).alias(n) for a, n in zip(axes, "xyz", strict=True)])


def _neighbours(cells: DataFrame) -> DataFrame:
    """Pairs ``celda, otra`` of occupied cells that may hold positions in reach, each with itself too."""
    steps = F.array(*[F.lit(i) for i in range(-2, 3)])
    near = cells.select("celda")
    for axis in "xyz":
        near = near.withColumn(f"_{axis}", F.explode(steps))
    near = near.select("celda", F.struct(*[(F.col(f"celda.{a}") + F.col(f"_{a}")).alias(a) for a in "xyz"]).alias("otra"))
    return near.join(cells.select(F.col("celda").alias("otra")), "otra")


def _full_cells_in_reach(full: DataFrame, around: DataFrame, km: float, side: float) -> DataFrame:
    """Pairs ``a, b`` of nodes of full cells with positions at most ``km`` apart.

    One position for each part of a cell settles most pairs.  Of the others, only parts that are near
    enough for another of their positions are compared in full.
    """
    here = F.struct("latitud", "longitud")
    full = full.select("celda", "nodo", here.alias("aqui"), _cell(side / PARTS).alias("parte")).distinct()
    parts = full.groupBy("celda", "nodo", "parte").agg(F.min("aqui").alias("aqui"))

    def pairs(rows: DataFrame) -> DataFrame:
        first = rows.select("celda", F.col("nodo").alias("a"), F.col("parte").alias("parte_a"), F.col("aqui").alias("p"))
        second = rows.select(
            F.col("celda").alias("otra"), F.col("nodo").alias("b"), F.col("parte").alias("parte_b"), F.col("aqui").alias("q"))
        joined = first.join(around, "celda").join(second, "otra").where("a < b")
        return joined.withColumn("km", distance_km(F.col("p"), F.col("q")))

    tested = written(pairs(parts).select("a", "b", "parte_a", "parte_b", "km"), "cell-parts")
    settled = tested.where(F.col("km") <= km).select("a", "b").distinct()
    width = 2 * math.sqrt(3) * side / PARTS
    # Arcs are a little longer than the chords that bound a part.
    open_parts = tested.join(settled, ["a", "b"], "left_anti").where(F.col("km") <= (km + width) * 1.001)
    points = full.select("nodo", "parte", "aqui")
    late = open_parts.drop("km").join(
        points.select(F.col("nodo").alias("a"), F.col("parte").alias("parte_a"), F.col("aqui").alias("p")), ["a", "parte_a"]
    ).join(points.select(F.col("nodo").alias("b"), F.col("parte").alias("parte_b"), F.col("aqui").alias("q")), ["b", "parte_b"])
    late = late.where(distance_km(F.col("p"), F.col("q")) <= km).select("a", "b").distinct()
    return settled.unionByName(late)


def hotspots(fraud: DataFrame, km: float = 5.0, least: int = 10) -> DataFrame:
    """Groups of rows around dense ones: those with at least ``least`` rows, themselves included, within ``km``.

    Dense rows within ``km`` of each other share a hotspot, also through others; rows within ``km`` of a dense
    one belong to its hotspot too, and can belong to several.  Cells of the grid are so small that all rows of
    one are in reach of each other: a cell with ``least`` rows is dense as a whole and needs no comparisons
    inside, and all other cells hold fewer rows than that.  Rows without a usable position are left out.
    """
    usable = ~F.isnan("latitud") & ~F.isnan("longitud") & ((F.col("latitud") != 0) | (F.col("longitud") != 0))
    # Chords of a cell are at most ``km`` long, less what an arc is longer.
    side = km / math.sqrt(3) * 0.999
    points = fraud.where(usable).select("id_transaccion", "monto", "latitud", "longitud", _cell(side).alias("celda"))
    points = written(points.dropna(subset=["latitud", "longitud"]), "positions")
    cells = points.groupBy("celda").agg(F.count("*").alias("filas"), F.min("id_transaccion").alias("primera"))
    around = written(_neighbours(cells), "neighbours")
    full = F.col("filas") >= least
    rows = points.join(cells, "celda").withColumn("llena", full)
    rows = written(rows.withColumn("nodo", F.when(full, F.col("primera")).otherwise(F.col("id_transaccion"))), "nodes")

    here = F.struct("latitud", "longitud")
    alone = rows.where("NOT llena").select("celda", F.col("id_transaccion").alias("id"), here.alias("p"))
    others = rows.select(F.col("celda").alias("otra"), "nodo", "llena", here.alias("q"))
    near = alone.join(around, "celda").join(others, "otra").where(distance_km(F.col("p"), F.col("q")) <= km)
    near = written(near.groupBy("id", "nodo", "llena").agg(F.count("*").alias("filas")), "near-rows")

    dense = near.groupBy("id").agg(F.sum("filas").alias("filas")).where(F.col("filas") >= least).select("id")
    nodes = dense.unionByName(rows.where("llena").select(F.col("nodo").alias("id")).distinct())
    reached = near.select("id", "nodo").join(nodes.withColumnRenamed("id", "nodo"), "nodo")
    links = reached.join(dense, "id").select(F.col("id").alias("a"), F.col("nodo").alias("b"))
    links = links.unionByName(_full_cells_in_reach(rows.where("llena"), around, km, side))
    groups = connected_components(links).withColumnRenamed("id", "nodo")

    members = reached.unionByName(rows.where("llena").select(F.col("id_transaccion").alias("id"), "nodo"))
    members = members.join(groups, "nodo", "left").select(
        F.col("id").alias("id_transaccion"), F.coalesce("component", "nodo").alias("foco")).distinct()
    found = members.join(points, "id_transaccion").groupBy("foco").agg(
        F.count("*").alias("total_fraudes"), money_sum("monto").alias("monto_total"),
        F.min("latitud").alias("latitud_min"), F.max("latitud").alias("latitud_max"),
        F.min("longitud").alias("longitud_min"), F.max("longitud").alias("longitud_max"),
    )
    found = written(found, "hotspots")
    drop(points, around, rows, near)
    return found
