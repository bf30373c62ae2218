"""Byte codecs and time formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickflow.functions.codec import (bytes_to_int, bytes_to_long, int_to_bytes, long_to_bytes,
                                       time_of_day, utf8_text)

EXTREMES = [0, 1, -1, 42, -(1 << 63), (1 << 63) - 1, 1 << 40]


def test_long_round_trip(spark):
    df = spark.createDataFrame([(v,) for v in EXTREMES], "v bigint")
    rows = df.select("v", long_to_bytes(F.col("v")).alias("b")).select(
        "v", "b", bytes_to_long(F.col("b")).alias("back")).collect()
    for r in rows:
        assert bytes(r.b) == r.v.to_bytes(8, "big", signed=True)
        assert r.back == r.v


def test_other_key_lengths_give_null(spark):
    df = spark.createDataFrame([(b"\x01",), (b"\x00" * 9,), (None,)], "b binary")
    assert [r.v for r in df.select(bytes_to_long(F.col("b")).alias("v")).collect()] == [None] * 3


def test_int_bytes(spark):
    assert bytes(spark.range(1).select(int_to_bytes(1).alias("b")).first().b) == b"\x00\x00\x00\x01"


def test_time_of_day(spark):
    base = dt.datetime(1970, 1, 1)
    times = [base + dt.timedelta(milliseconds=ms) for ms in (10000, 10500, 10050, 0, 86399999)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = [r.s for r in df.select(time_of_day(F.col("t")).alias("s")).collect()]
    assert got == ["00:00:10", "00:00:10.5", "00:00:10.05", "00:00:00", "23:59:59.999"]


def test_utf8_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(b"\xff\xfeab",), (b"caf\xc3\xa9",), (None,)], "b binary")
    got = [r.s for r in df.select(utf8_text(F.col("b")).alias("s")).collect()]
    assert got == ["��ab", "café", None]


def test_time_of_day_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 0, 10, 50000),)], "t timestamp")
    before = df.select(time_of_day(F.col("t")).alias("s")).first().s
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = df.select(time_of_day(F.col("t")).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after == "00:00:10.05"


def test_four_bytes_read_back_as_a_signed_integer(spark):
    values = [0, 1, -1, 2**31 - 1, -2**31]
    rows = [(v.to_bytes(4, "big", signed=True),) for v in values] + [(b"\0",), (None,)]
    got = spark.createDataFrame(rows, "b binary").select(bytes_to_int("b")).collect()
    assert [r[0] for r in got] == values + [None, None]
