"""Scalar functions on hand-picked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from encore.functions import (calendar_parts, conform_types, epoch_ms_to_second,
                              epoch_ms_to_timestamp, hash_key, round_to_whole, weekday_as)
from encore.functions.keys import to_whole_number


def test_epoch_conversions_keep_or_drop_milliseconds(spark):
    row = spark.createDataFrame([(1541106106796,)], "ts long").select(
        epoch_ms_to_timestamp("ts").alias("ms"), epoch_ms_to_second("ts").alias("s")).first()
    assert row.ms == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert row.s == dt.datetime(2018, 11, 1, 21, 1, 46)


def test_conversion_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.createDataFrame([(1541106106796,)], "ts long").select(
            F.hour(epoch_ms_to_timestamp("ts")).alias("h")).first()
        assert row.h == 21
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 5, 0),), (dt.datetime(2018, 11, 1, 21, 1),)],
                               "t timestamp_ntz")
    parts = calendar_parts("t")
    rows = df.select(*[parts[k].alias(k) for k in ("hour", "day", "week", "month", "year")]).collect()
    assert tuple(rows[0]) == (5, 31, 1, 12, 2018)
    assert rows[1].week == 44


def test_weekday_styles_for_a_sunday(spark):
    row = spark.createDataFrame([(dt.datetime(2018, 11, 25, 10, 0),)], "t timestamp_ntz").select(
        weekday_as("t", "name").alias("a"), weekday_as("t", "sunday0").alias("b"),
        weekday_as("t", "sunday1").alias("c")).first()
    assert (row.a, row.b, row.c) == ("Sunday", "0", 1)


def test_hash_key_of_session_and_second(spark):
    row = spark.createDataFrame([(139, 1541106106796)], "s long, ts long").select(
        hash_key("s", epoch_ms_to_second("ts")).alias("h"),
        hash_key(F.lit(None).cast("long"), epoch_ms_to_second("ts")).alias("n")).first()
    assert row.h == "e30eb65b5ce5534fed9764a7996916ec"
    assert row.n is None


def test_rounding_halves_away_from_zero(spark):
    rows = spark.createDataFrame([(2.5,), (-2.5,), (1.4999,), (None,)], "x double").select(
        round_to_whole("x").alias("r")).collect()
    assert [r.r for r in rows] == [Decimal(3), Decimal(-3), Decimal(1), None]


def test_conform_blanks_numbers_and_reads_quoted_digits(spark):
    df = spark.createDataFrame([("", "39", "210.5"), ("7", "", None)], "userId string, item string, len string")
    out = conform_types(df, [("userId", "int"), ("item", "int"), ("len", "decimal(18,0)")]).collect()
    assert tuple(out[0]) == (None, 39, Decimal(211))
    assert tuple(out[1]) == (7, None, None)


def test_whole_numbers_from_exponent_text(spark):
    rows = spark.createDataFrame([("1.54103E+12",), ("42",), ("",), ("x",)], "v string").select(
        to_whole_number("v", "bigint").alias("n")).collect()
    assert [r.n for r in rows] == [1541030000000, 42, None, None]


def test_float_length_widens_as_stored(spark):
    row = spark.createDataFrame([("495.3073",)], "v string").select(
        F.col("v").cast("float").cast("double").alias("d")).first()
    assert row.d == 495.30731201171875
