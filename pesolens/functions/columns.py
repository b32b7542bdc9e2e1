"""Scalar column expressions used by the enrichment, the reports and the checks.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pesolens import schemas

# A plain decimal number with optional sign and exponent, spaces around allowed.
_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Exact type used to add money: wide enough for any realistic total, exact for cents.
MONEY_DECIMAL = "decimal(30,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """NaN and +/-infinity become NULL."""
    c = nan_to_null(c)
    return F.when(F.abs(c) == F.lit(float("inf")), F.lit(None).cast("double")).otherwise(c)


def is_true(c: Column | str) -> Column:
    """True only for a true flag; false and NULL are both not flagged (never NULL)."""
    return F.coalesce(_col(c) == F.lit(True), F.lit(False))


def parse_dmy_date(c: Column | str) -> Column:
    """Parse day/month/year text where day and month have one or two digits; bad text gives NULL."""
    return F.try_to_date(_col(c), "d/M/yyyy")


def parse_timestamp(c: Column | str, fmt: str | None = None) -> Column:
    """Parse zone-less date-time text row by row (ISO forms, or ``fmt`` when given); bad text gives NULL."""
    c = _col(c)
    if fmt is None:
        return c.try_cast("timestamp_ntz")
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def fill_missing(c: Column | str, value: float = 0.0) -> Column:
    """A missing (NULL or NaN) number replaced by ``value``."""
    return F.coalesce(nan_to_null(c), F.lit(value))


def parse_number(c: Column | str) -> Column:
    """Parse a finite decimal number from text; anything else (``N/E``, empty, NaN, inf) gives NULL."""
    c = _col(c)
    value = F.when(c.rlike(_NUMBER_PATTERN), c.try_cast("double"))
    return finite_or_null(value)


def round_half_even(c: Column | str, places: int) -> Column:
    """Scale by 10^places, round half to even in double arithmetic, scale back (0.125 -> 0.12)."""
    factor = float(10 ** places)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def convert_currency(amount: Column | str, rate: Column | str, places: int = 2) -> Column:
    """Peso amount divided by the pesos-per-dollar rate, rounded half to even; NULL for a 0 or NULL rate."""
    amount, rate = _col(amount), _col(rate)
    return round_half_even(F.try_divide(amount, rate), places)


def money_sum(c: Column | str) -> Column:
    """Exact sum of non-null amounts (added as decimals, returned as double), 0 when there are none.

    Adding in decimal makes the total independent of partitioning and task order,
    which a floating-point sum is not.
    """
    return F.coalesce(_total(nan_to_null(c)), F.lit(0.0))


def exact_money(c: Column | str) -> Column:
    """An amount as a decimal, for totals built in several steps; NaN is NULL, an infinite amount is an error."""
    return nan_to_null(c).cast(MONEY_DECIMAL)


def _total(c: Column) -> Column:
    """Sum of all values: as decimals, plus what those cannot hold (infinite or huge values, digits past the scale)."""
    exact = c.try_cast(MONEY_DECIMAL)
    rest = c - F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)


def money_mean(c: Column | str) -> Column:
    """Mean of non-null amounts from the exact sum; NULL when there are none."""
    c = nan_to_null(c)
    return F.try_divide(_total(c), F.count(c).cast("double"))


def age_years(birth: Column | str, as_of: _dt.date | str | Column) -> Column:
    """Whole 365-day years from ``birth`` to ``as_of`` (floor, so negative for future births)."""
    ref = as_of if isinstance(as_of, Column) else F.lit(_as_date(as_of))
    return F.floor(F.datediff(ref, _col(birth)) / F.lit(365.0)).cast("bigint")


def band(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the interval (edges[i], edges[i+1]] holding ``c``; NULL outside every interval."""
    if len(edges) != len(labels) + 1:
        raise ValueError("band needs exactly one more edge than labels")
    c = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_segment(age: Column | str) -> Column:
    """(0, 29] Joven, (29, 59] Adulto, (59, 120] Senior; NULL otherwise."""
    return band(age, schemas.AGE_EDGES, schemas.AGE_LABELS)


def risk_band(amount: Column | str) -> Column:
    """Risk band of a peso amount, a missing or NaN amount taken as 0 (so it gets no band)."""
    return band(F.coalesce(nan_to_null(amount), F.lit(0.0)), schemas.RISK_EDGES, schemas.RISK_LABELS)


def spanish_month(ts: Column | str) -> Column:
    """Spanish month name of a date or timestamp."""
    names = F.array(*[F.lit(n) for n in schemas.MONTH_NAMES_ES])
    return F.try_element_at(names, F.month(_col(ts)))


# English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES_EN = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def year_month(day: Column | str) -> Column:
    """'yyyy-MM' label of a date, built from its fields so no time zone is involved."""
    day = _col(day)
    return F.when(day.isNotNull(), F.format_string("%04d-%02d", F.year(day), F.month(day)))


def english_weekday(day: Column | str) -> Column:
    """Full English weekday name of a date ('Monday')."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES_EN])
    return F.try_element_at(names, F.dayofweek(_col(day)))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar columns of a zone-less timestamp: all NULL when the timestamp is NULL.

    Every part is derived from the wall-clock fields of the value, so the
    session time zone (and its daylight-saving gaps) never shifts a day or hour.
    """
    ts = _col(ts)
    day = F.to_date(ts)
    return {
        "fecha_dia": day,
        "anio_mes": year_month(day),
        "anio": F.year(day),
        "mes": spanish_month(day),
        "hora": F.hour(ts),
        "dia_semana": english_weekday(day),
    }


def _as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970 to a zone-less timestamp, whatever the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), _col(ts))


def wallclock_instant(ts: Column | str) -> Column:
    """A zone-less timestamp as the TIMESTAMP instant with the same wall clock in UTC.

    Event-time watermarks and windows need TIMESTAMP values; going through epoch
    microseconds keeps the conversion independent of the session time zone, so
    hour and day windows stay aligned to the wall clock.
    """
    return F.timestamp_micros(epoch_micros(ts))


def instant_wallclock(ts: Column | str) -> Column:
    """Inverse of :func:`wallclock_instant`: a TIMESTAMP instant back to its zone-less UTC wall clock."""
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)
