import datetime as dt

import pytest
from pyspark.sql import functions as F

from pesolens.functions import (
    age_segment,
    age_years,
    calendar_parts,
    convert_currency,
    parse_dmy_date,
    parse_number,
    risk_band,
    round_half_even,
)


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("value,expected", [(None, None), (-1, None), (0, None), (121, None),
                                            (1, "Joven (18-29)"), (17, "Joven (18-29)"), (29, "Joven (18-29)"),
                                            (30, "Adulto (30-59)"), (59, "Adulto (30-59)"),
                                            (60, "Senior (60+)"), (120, "Senior (60+)")])
def test_age_segment_edges(spark, value, expected):
    assert _one(spark, age_segment, value, "bigint") == expected


@pytest.mark.parametrize("value,expected", [(None, None), (float("nan"), None), (-1.0, None), (0.0, None),
                                            (0.01, "Bajo"), (1000.0, "Bajo"), (1000.01, "Medio"),
                                            (5000.0, "Medio"), (5000.01, "Alto")])
def test_risk_band_edges(spark, value, expected):
    assert _one(spark, risk_band, value, "double") == expected


@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (0.375, 0.38), (1.015, 1.01), (0.545, 0.55)])
def test_round_half_even(spark, value, expected):
    assert _one(spark, lambda c: round_half_even(c, 2), value, "double") == expected


def test_age_is_floor_of_365_day_years(spark):
    as_of = dt.date(2025, 1, 1)
    assert _one(spark, lambda c: age_years(c, as_of), dt.date(2025, 1, 2), "date") == -1
    assert _one(spark, lambda c: age_years(c, as_of), dt.date(1995, 1, 9), "date") == 30
    assert _one(spark, lambda c: age_years(c, as_of), dt.date(1995, 1, 10), "date") == 29


def test_currency_conversion_zero_and_null_rate(spark):
    df = spark.createDataFrame([(100.0, 0.0), (100.0, None), (2.0, 16.0)], "m double, r double")
    got = [r.y for r in df.select(convert_currency("m", "r").alias("y")).collect()]
    assert got == [None, None, 0.12]


@pytest.mark.parametrize("text,expected", [("3/1/2022", dt.date(2022, 1, 3)), ("03/01/2022", dt.date(2022, 1, 3)),
                                           ("31/02/2022", None), ("15/13/2022", None), ("", None), (None, None),
                                           (" 3/1/2022", None)])
def test_parse_dmy_date(spark, text, expected):
    assert _one(spark, parse_dmy_date, text, "string") == expected


@pytest.mark.parametrize("text,expected", [("20.5", 20.5), (" 20.5 ", 20.5), ("N/E", None), ("", None),
                                           ("NaN", None), ("Infinity", None), ("1e3", 1000.0), ("1.5d", None)])
def test_parse_number(spark, text, expected):
    assert _one(spark, parse_number, text, "string") == expected


def test_calendar_parts_ignore_session_time_zone(spark):
    ts = dt.datetime(2022, 4, 3, 2, 30)
    df = spark.createDataFrame([(ts,), (None,)], "t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        parts = calendar_parts("t")
        rows = df.select(*[parts[k].alias(k) for k in parts]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(rows[0]) == (dt.date(2022, 4, 3), "2022-04", 2022, "Abril", 2, "Sunday")
    assert all(v is None for v in rows[1])


@pytest.mark.parametrize("text,expected", [("2022-01-03 14:05:00", dt.datetime(2022, 1, 3, 14, 5)),
                                           ("2022-01-03", dt.datetime(2022, 1, 3)), ("03/01/2022", None),
                                           ("no es fecha", None), (None, None)])
def test_parse_timestamp_row_by_row(spark, text, expected):
    from pesolens.functions import parse_timestamp

    assert _one(spark, parse_timestamp, text, "string") == expected


def test_parse_timestamp_with_format_and_fill_missing(spark):
    from pesolens.functions import fill_missing, parse_timestamp

    assert _one(spark, lambda c: parse_timestamp(c, "dd/MM/yyyy HH:mm"), "03/01/2022 14:05", "string") == dt.datetime(2022, 1, 3, 14, 5)
    assert _one(spark, fill_missing, float("nan"), "double") == 0.0
    assert _one(spark, fill_missing, None, "double") == 0.0


def test_money_totals_keep_infinite_and_huge_amounts(spark):
    from pesolens.functions.columns import money_mean, money_sum

    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, None), (2, 1.0), (2, float("inf")), (3, 1e25), (3, 0.1)], "k int, v double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(money_sum("v").alias("s"), money_mean("v").alias("m")).collect()}
    assert got == {1: (4.0, 2.0), 2: (float("inf"), float("inf")), 3: (1e25, 5e24)}
