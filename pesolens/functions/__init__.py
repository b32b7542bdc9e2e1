"""Column -> Column helpers; every one is a native Spark expression (no UDFs)."""

from pesolens.functions.columns import (
    age_segment,
    age_years,
    band,
    calendar_parts,
    convert_currency,
    fill_missing,
    finite_or_null,
    is_true,
    money_sum,
    nan_to_null,
    parse_dmy_date,
    parse_number,
    parse_timestamp,
    risk_band,
    round_half_even,
    spanish_month,
)

__all__ = [
    "age_segment", "age_years", "band", "calendar_parts", "convert_currency", "finite_or_null",
    "fill_missing", "is_true", "money_sum", "nan_to_null", "parse_dmy_date", "parse_number", "parse_timestamp",
    "risk_band",
    "round_half_even", "spanish_month",
]
