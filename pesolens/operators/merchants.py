"""Merchants: descriptors that name the same one, and the risk they share through their customers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pesolens.functions.columns import is_true
from pesolens.operators.identity import plain_text
from pesolens.operators.ranking import numbered
from pesolens.sources.work_tables import drop, written

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@F.pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain_text, na_action="ignore")


def shortened_hashes(text: str) -> np.ndarray:
    """Hashes of ``text`` with none, one or two of its characters left out, each once.

    The hash adds up characters times powers of a base, so leaving one out moves the rest by one power.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.multiply.accumulate(np.full(len(codes), _BASE)) if len(codes) else codes
    until = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * codes * powers)])
    whole = until[-1]
    one = until[:-1] + (whole - until[1:]) * _INVERSE
    i, j = np.triu_indices(len(codes), 1)
    two = until[i] + ((until[j] - until[i + 1]) + (whole - until[j + 1]) * _INVERSE) * _INVERSE
    return np.unique(np.concatenate([until[-1:], one, two]))


def _index(names: DataFrame) -> DataFrame:
    """``clave, forma``: every name under the hashes of its shortened forms."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A long name has thousands of keys, so few names are held at a time.
            for at in range(0, batch.num_rows, 100):
                column = batch.column(0).slice(at, 100)
                keys = [shortened_hashes(name) for name in column.to_pylist()]
                rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                hashes = pa.array(np.concatenate(keys).view(np.int64))
                yield pa.RecordBatch.from_arrays([hashes, column.take(pa.array(rows))], ["clave", "forma"])

    return names.select("forma").mapInArrow(index, "clave long, forma string")


def name_variants(tx: DataFrame) -> DataFrame:
    """Pairs of merchant descriptors at most two edits apart, with the rows of each.

    Two names that close become equal when up to two characters are left out of each.  So only names with a
    common shortened form are compared.  Case, accents and white space make no difference; blank names are left out.
    """
    stored = tx.where("comercio IS NOT NULL").groupBy("comercio").agg(F.count("*").alias("filas"))
    stored = written(stored.withColumn("forma", _plain("comercio")).where("forma <> ''"), "merchant-names")
    keys = written(_index(stored.select("forma").distinct()), "shortened-names")
    close = keys.select("clave", F.col("forma").alias("a")).join(keys.select("clave", F.col("forma").alias("b")), "clave")
    close = close.where("a < b").select("a", "b").distinct()
    close = close.withColumn("distancia", F.levenshtein("a", "b", 2)).where("distancia >= 0")
    # Both orders of a pair, and each name with itself: stored descriptors may differ in form only.
    same = stored.select(F.col("forma").alias("a"), F.col("forma").alias("b"), F.lit(0).alias("distancia")).distinct()
    turned = close.select(F.col("b").alias("a"), F.col("a").alias("b"), "distancia")
    forms = close.unionByName(turned).unionByName(same)

    def side(letter: str) -> DataFrame:
        return stored.select(
            F.col("forma").alias(letter), F.col("comercio").alias(f"comercio_{letter}"), F.col("filas").alias(f"filas_{letter}"))

    def digits(name: str):
        return F.regexp_replace(name, "[^0-9]", "")

    pairs = forms.join(side("a"), "a").join(side("b"), "b").where("comercio_a < comercio_b")
    pairs = written(pairs.select(
        "comercio_a", "comercio_b", "distancia", (digits("comercio_a") == digits("comercio_b")).alias("mismos_digitos"),
        "filas_a", "filas_b",
    ), "name-variants")
    drop(stored, keys)
    return pairs


def risk_rank(tx: DataFrame, exact_to: float = 1e-7) -> DataFrame:
    """Merchants by risk: half their share of flagged rows, half the mean risk of the customers on their rows.

    The risk of customers is formed likewise from their merchants.  Starting from nothing, each step adds the
    risk that comes over one more link, a quarter of the step before at most, until no merchant's risk
    grows by more than the share ``exact_to`` of itself.  Rows without a merchant are left out.
    """
    links = tx.where("comercio IS NOT NULL").groupBy("comercio", "id_cliente").agg(
        F.count("*").alias("filas"), F.count_if(is_true("es_fraude_potencial")).alias("fraudes"))
    stored = written(links, "merchant-customers")
    # Dealt out by customer once and kept so: the steps then move no links, only sums.
    parts = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stored.repartition(parts, "id_cliente").persist()

    def own(key: str) -> DataFrame:
        total = links.groupBy(key).agg(F.sum("filas").alias("total"), F.sum("fraudes").alias("fraudes"))
        return total.withColumn("propia", F.col("fraudes") / F.col("total"))

    def passed_on(risks: DataFrame, source: str, target: str, shares: DataFrame) -> DataFrame:
        """The risk of every ``target`` from that of every ``source``."""
        met = links.join(risks.select(source, "riesgo"), source).groupBy(target).agg(
            F.sum(F.col("filas") * F.col("riesgo")).alias("suma"))
        risk = F.col("propia") / 2 + F.col("suma") / F.col("total") / 2
        return shares.join(met, target).select(target, "total", "propia", risk.alias("riesgo"))

    merchants, customers = written(own("comercio"), "own-shares"), own("id_cliente").repartition(parts, "id_cliente").persist()
    now = written(merchants.select("comercio", "total", "propia", (F.col("propia") / 2).alias("riesgo")), "risks")
    while True:
        after = passed_on(passed_on(now, "comercio", "id_cliente", customers), "id_cliente", "comercio", merchants)
        after = written(after.join(now.select("comercio", F.col("riesgo").alias("antes")), "comercio"), "risks")
        drop(now)
        now = after
        growing = F.col("riesgo") - F.col("antes") > exact_to * F.col("riesgo")
        if not now.agg(F.count_if(growing)).first()[0]:
            break
    ranked = now.select("comercio", F.col("total").alias("filas"), F.col("propia").alias("tasa_propia"), "riesgo")
    ranked = written(numbered(ranked, [F.desc("riesgo"), F.asc("comercio")], "posicion"), "merchant-risks")
    customers.unpersist()
    links.unpersist()
    drop(now, stored, merchants)
    return ranked
