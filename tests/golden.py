"""A small hand-worked banking case with every awkward value the jobs must handle (invented data)."""

from __future__ import annotations

import datetime as dt

from pesolens import schemas

D = dt.date
T = dt.datetime

CUSTOMERS = [
    (1, "Ana", "Ruiz", "Soto", "F", D(1995, 1, 10)),
    (2, "Luis", "Peña", "Mora", "M", D(1995, 1, 9)),
    (3, "Eva", "Gil", None, "F", D(1950, 6, 15)),
    (4, "Sol", "Paz", "Rey", "F", None),
]

ACCOUNTS = [
    (101, 1, "ahorro", 1500.5, "activa", D(2020, 1, 1)),
    (102, 2, "nomina", 0.0, "bloqueada", D(2020, 1, 1)),
]

RATES = [
    (D(2022, 1, 3), 20.0, "prueba"),
    (D(2022, 1, 4), 16.0, "prueba"),
    (D(2022, 2, 1), 20.0, "prueba"),
]


def _tx(i, fecha, cliente, cuenta, monto, categoria, canal, flag):
    reg = fecha if fecha is not None else T(2022, 3, 1)
    return (i, cliente, cuenta, fecha, monto, "compra", categoria, "M", canal, 19.4, -99.1, flag, reg)


TRANSACTIONS = [
    _tx(1, T(2022, 1, 3, 14, 5), 1, 101, 1000.00, "super", "app", True),
    _tx(2, T(2022, 1, 4, 0, 0), 2, 102, 2.00, "super", "app", True),
    _tx(3, T(2022, 1, 8, 23, 59, 59), 3, 101, 5000.00, "viajes", "web", True),
    _tx(4, T(2022, 2, 1, 9, 0), 9, 999, 5000.01, None, "web", True),
    _tx(5, None, 4, 102, 1000.01, "viajes", None, True),
    _tx(6, T(2022, 2, 1, 10, 0), 1, 101, None, "ocio", "app", True),
    _tx(7, T(2022, 1, 4, 12, 0), 2, 102, -40.00, "super", "atm", True),
    _tx(8, T(2022, 1, 3, 8, 0), 1, 101, 300.00, "super", "app", False),
    _tx(9, T(2022, 1, 3, 9, 0), 2, 102, 400.00, "super", "web", None),
]


def frames(spark):
    return (
        spark.createDataFrame(TRANSACTIONS, schemas.TRANSACCIONES),
        spark.createDataFrame(CUSTOMERS, schemas.CLIENTES),
        spark.createDataFrame(ACCOUNTS, schemas.CUENTAS),
        spark.createDataFrame(RATES, schemas.TIPO_CAMBIO),
    )
