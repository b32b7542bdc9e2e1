"""Declared schemas, output layouts and the label presets of the fraud reports.

Inputs are always read with these schemas, never inferred, so keys keep their
types across hops and a changed upstream type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _B = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType()
_TS, _DT, _I = T.TimestampNTZType(), T.DateType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRANSACCIONES = _struct(
    ("id_transaccion", _L), ("id_cliente", _L), ("num_cuenta", _L), ("fecha", _TS),
    ("monto", _D), ("tipo", _S), ("categoria", _S), ("comercio", _S), ("canal", _S),
    ("latitud", _D), ("longitud", _D), ("es_fraude_potencial", _B), ("fecha_registro", _TS),
)

CLIENTES = _struct(
    ("id_cliente", _L), ("nombre", _S), ("apellido_paterno", _S), ("apellido_materno", _S),
    ("genero", _S), ("fecha_nacimiento", _DT),
)

CUENTAS = _struct(
    ("num_cuenta", _L), ("id_cliente", _L), ("tipo_cuenta", _S), ("saldo", _D),
    ("estatus", _S), ("fecha_apertura", _DT),
)

TARJETAS = _struct(
    ("id_tarjeta", _L), ("num_cuenta", _L), ("id_cliente", _L), ("numero_enmascarado", _S),
    ("tipo_tarjeta", _S), ("fecha_emision", _DT), ("fecha_vencimiento", _DT), ("estatus", _S),
)

PAGOS = _struct(
    ("id_pago", _L), ("num_cuenta", _L), ("fecha", _TS), ("monto", _D), ("concepto", _S),
    ("referencia", _S), ("estatus", _S),
)

TIPO_CAMBIO_ARCHIVOS = _struct(("archivo", _S), ("descargado", _TS), ("contenido", T.BinaryType()))

# The clean daily rate series produced from the raw rate files.
TIPO_CAMBIO = _struct(("fecha", _DT), ("tipo_cambio_mxn_usd", _D), ("fuente", _S))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "transacciones": TRANSACCIONES,
    "clientes": CLIENTES,
    "cuentas": CUENTAS,
    "tarjetas": TARJETAS,
    "pagos": PAGOS,
    "tipo_cambio_archivos": TIPO_CAMBIO_ARCHIVOS,
    "tipo_cambio": TIPO_CAMBIO,
}

# Tables copied to staging by the extract phase, in the order they are copied.
SNAPSHOT_TABLES = ["transacciones", "clientes", "cuentas", "tarjetas", "pagos"]

# Spanish month names, January first; the `mes` column of enriched transactions.
MONTH_NAMES_ES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

# Age segments: upper-closed intervals (0, 29], (29, 59], (59, 120] and their labels.
AGE_EDGES = [0, 29, 59, 120]
AGE_LABELS = ["Joven (18-29)", "Adulto (30-59)", "Senior (60+)"]

# Risk bands of a peso amount: (0, 1000], (1000, 5000], (5000, inf).
RISK_EDGES = [0.0, 1000.0, 5000.0, float("inf")]
RISK_LABELS = ["Bajo", "Medio", "Alto"]

# Provenance label written with the clean rate series.
RATE_SOURCE_LABEL = "archivo diario MXN/USD"

# The five standard channels, as the pivot report spells its columns.
STANDARD_CHANNELS = ["app", "web", "pos", "atm", "sucursal"]

# Columns of an enriched transaction, in order.
ENRICHED_COLUMNS = [
    "id_transaccion", "fecha", "anio_mes", "hora", "dia_semana", "mes", "anio",
    "monto", "monto_usd", "tipo_cambio_mxn_usd", "nivel_riesgo",
    "tipo", "categoria", "comercio", "canal", "latitud", "longitud",
    "id_cliente", "nombre", "apellido_paterno", "apellido_materno", "genero", "edad", "segmento_edad",
    "num_cuenta", "tipo_cuenta", "saldo", "estatus", "es_fraude_potencial", "fecha_registro",
]

# The 28-column fraud alert layout.
ALERT_COLUMNS = ENRICHED_COLUMNS[:28]

# Dataset name -> target table name used when publishing.
DATASET_TABLES = {
    "alertas_fraude": "etl_alertas_fraude",
    "fraude_por_categoria": "etl_fraude_por_categoria",
    "fraude_por_canal": "etl_fraude_por_canal",
    "fraude_por_mes": "etl_fraude_por_mes",
    "resumen_general": "etl_resumen_general",
}

# Restores the original spelling of the year columns when a sink needs it.
ORIGINAL_SPELLING = {"anio": "año", "anio_mes": "año_mes"}
