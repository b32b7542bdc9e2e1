"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pyarrow as pa

TABLES = [
    "transacciones", "clientes", "cuentas", "tarjetas", "pagos", "tipo_cambio_archivos",
    "customer", "supplier", "part", "orders", "lineitem", "events", "documents",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(data_dir: str, sql: str) -> pa.Table:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).to_arrow_table()
    finally:
        con.close()


def _norm(v):
    """Comparable form of a value; NaN stays apart from NULL."""
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return "NaN" if math.isnan(v) else round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(table: pa.Table) -> list[tuple]:
    out = [tuple(map(_norm, r)) for r in zip(*[c.to_pylist() for c in table.columns])]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(spark_df, expected: pa.Table, rel: float = 1e-9) -> None:
    """Same column names and the same multiset of rows (floats compared with a tolerance)."""
    got = spark_df.toArrow()
    assert got.column_names == expected.column_names, (got.column_names, expected.column_names)
    a, b = rows(got), rows(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
