"""Finding hot keys and guarding broadcasts.

A join key that holds a large share of the fact rows (one payroll customer,
one aggregator account) would send all of those rows to a single reduce task
in a shuffle join.  ``frequent_keys`` finds such keys from a small random
sample of the key column; ``lookup(..., hot_keys=...)`` then salts their
rows over many reduce tasks, replicating only their few dimension rows.

Only small results ever reach the driver: a row count (answered from Parquet
footers) and the few keys that reach the share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows sampled to estimate key shares; a key above 1% shows up about 1,000 times.
DEFAULT_SAMPLE_ROWS = 100_000


def frequent_keys_of(
    df: DataFrame,
    keys: list[str],
    min_share: float = 0.01,
    sample_rows: int = DEFAULT_SAMPLE_ROWS,
    seed: int = 29,
) -> dict[str, list]:
    """For each column in ``keys``, its values (NULL included) estimated to hold at least ``min_share`` of the rows.

    One row count and one sample serve all columns.  No more than 1 / min_share
    values per column can qualify, so the result is small at any table size.
    """
    total = df.count()
    if total == 0:
        return {k: [] for k in keys}
    fraction = min(1.0, sample_rows / total)
    threshold = max(1, int(min_share * total * fraction))
    sample = df.select(*keys).sample(False, fraction, seed)
    stacked = sample.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("columna"), F.col(k).cast("string").alias("valor")) for k in keys
    ])).alias("kv")).select("kv.columna", "kv.valor")
    counts = stacked.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= threshold)
    found: dict[str, list] = {k: [] for k in keys}
    for r in counts.orderBy(F.desc("n")).collect():
        found[r.columna].append(r.valor)
    types = dict(df.dtypes)
    return {k: [_typed(v, types[k]) for v in vals] for k, vals in found.items()}


def frequent_keys(df: DataFrame, key: str, **options) -> list:
    """Values of ``key`` estimated to hold at least ``min_share`` of the rows of ``df``."""
    return frequent_keys_of(df, [key], **options)[key]


def _typed(value: str | None, dtype: str):
    if value is None:
        return None
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return int(value)
    if dtype in ("double", "float"):
        return float(value)
    return value
