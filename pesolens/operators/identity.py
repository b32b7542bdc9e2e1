"""Customers that belong together: groups tied by shared accounts, and one person under several ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pesolens.functions.columns import is_true
from pesolens.operators.components import connected_components

PLACEHOLDER_BIRTH = "1900-01-01"


def plain_text(text: str) -> str:
    """Lower-case text without accents or other combining marks, words one space apart."""
    letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain_text, na_action="ignore")


def identity_matches(customers: DataFrame) -> DataFrame:
    """Full name and birth date shared by at least two customer ids, with those ids.

    Unicode decomposition has no built-in Spark function, so names pass through an Arrow batch.
    """
    known = customers.where(F.col("fecha_nacimiento") != F.lit(PLACEHOLDER_BIRTH).cast("date"))
    named = known.select(
        _plain(F.concat_ws(" ", "nombre", "apellido_paterno", "apellido_materno")).alias("nombre_completo"),
        "fecha_nacimiento", "id_cliente")
    groups = named.groupBy("nombre_completo", "fecha_nacimiento").agg(F.sort_array(F.collect_set("id_cliente")).alias("ids"))
    return groups.where(F.size("ids") > 1)


def fraud_rings(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers tied by chains of shared accounts, with the flagged transactions of their whole group.

    Every customer of an account is tied to its smallest one, so an account with many customers
    gives one link for each, not one for each pair.
    """
    pair = ["id_cliente", "num_cuenta"]
    uses = tx.select(*pair).unionByName(accounts.select(*pair)).dropna().distinct()
    least = uses.groupBy("num_cuenta").agg(F.min("id_cliente").alias("b"), F.max("id_cliente").alias("_max"))
    links = uses.join(least.where("b < _max"), "num_cuenta").select(F.col("id_cliente").alias("a"), "b")
    members = connected_components(links).select(F.col("id").alias("id_cliente"), F.col("component").alias("anillo"))
    fraud = tx.where(is_true("es_fraude_potencial")).groupBy("id_cliente").agg(F.count(F.lit(1)).alias("n"))
    rings = members.join(fraud, "id_cliente", "left").groupBy("anillo").agg(
        F.count(F.lit(1)).alias("clientes_en_anillo"), F.coalesce(F.sum("n"), F.lit(0)).alias("total_fraudes"))
    return members.join(rings, "anillo").select("id_cliente", "anillo", "clientes_en_anillo", "total_fraudes")
