"""Decoding against a plain-Python statement of the rules, on made-up odd
values and on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import decode_value
from clickflow.functions import payload
from clickflow.operators import decode
from clickflow.sources.topics import ENVELOPE_SCHEMA
from compare import spark_rows

# Made-up payloads covering each decoding rule.
ODD_VALUES = [
    b'{"logger_name":"x.ViewProductEvent","productId":7,"browserHash":"b1","eventId":1}',
    b'{"logger_name":"x.ViewProductEvent","productId":"7","browserHash":"b1","eventId":2}',
    b'{"logger_name":"x.ViewProductEvent","productId":7.9,"browserHash":"b1","eventId":3}',
    b'{"logger_name":"x.ViewProductEvent","productId":-7.9,"eventId":4}',
    b'{"logger_name":"x.ViewProductEvent","productId":"+7","eventId":5}',
    b'{"logger_name":"x.ViewProductEvent","productId":" 7","eventId":6}',
    b'{"logger_name":"x.ViewProductEvent","productId":"7.5","eventId":7}',
    b'{"logger_name":"x.ViewProductEvent","productId":"n/a","eventId":8}',
    b'{"logger_name":"x.ViewProductEvent","productId":null,"browserHash":" B1","eventId":9}',
    b'{"logger_name":"x.ViewProductEvent","productId":true,"eventId":10}',
    b'{"logger_name":"x.ViewProductEvent","productId":99999999999999999999,"eventId":11}',
    b'{"logger_name":"x.ViewProductEvent","productId":{"a":1},"eventId":12}',
    b'{"logger_name":null,"productId":1}',
    b'{"productId":1}',
    b'{"logger_name":"x.ViewProductEvent","eventId":"abc"}',
    b'[1]', b'null', b'oops', b'', None, b'{"logger_name":"x', b'1', b'"text"',
    b'\xff\xfe{"logger_name":"x"}',
    b'{"logger_name":"caf\xc3\xa9 a#b","browserHash":"a#b"}',
    b'  {"logger_name":"x.BrowserCaptchaVerified","browserHash":"b2"}  ',
    b'{"logger_name":"x.ViewProductEventV2 x.BrowserCaptchaVerified","browserHash":"b3"}',
]


def _rows(values):
    base = dt.datetime(2026, 3, 2)
    return [(None, v, "logs", 0, i, base + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]


def _check(spark, rows):
    log = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    decoded = {(r.topic, r.partition, r.offset): r for r in decode.decode_log_records(log).collect()}
    rejected = {(r.topic, r.partition, r.offset): r.reason
                for r in decode.rejected_log_records(log).collect()}
    seen = set()
    for key, value, topic, part, offset, ts, _ in rows:
        record = (topic, part, offset)
        if record in seen:
            continue
        seen.add(record)
        reason, fields = decode_value(value)
        if reason is None:
            assert record in decoded and record not in rejected, (record, value)
            got = decoded[record]
            for name, want in fields.items():
                assert getattr(got, name) == want, (record, value, name)
        else:
            assert rejected.get(record) == reason and record not in decoded, (record, value)
    assert len(decoded) + len(rejected) == len(seen)


def test_odd_values_follow_the_rules(spark):
    _check(spark, _rows(ODD_VALUES))


def test_repeated_rows_count_once(spark):
    rows = _rows(ODD_VALUES[:3])
    log = spark.createDataFrame(rows + rows[:2], ENVELOPE_SCHEMA)
    assert decode.decode_log_records(log).count() == 3


def test_view_and_verification_markers(spark):
    log = spark.createDataFrame(_rows(ODD_VALUES), ENVELOPE_SCHEMA)
    views = {r.offset for r in decode.view_events(log).collect()}
    verifications = {r.offset for r in decode.verification_events(log).collect()}
    assert 26 in views and 26 in verifications
    assert 25 in verifications and 25 not in views


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables_follow_the_rules(spark, data_root, folder):
    path = os.path.join(data_root, folder, "log_records.parquet")
    table = pq.read_table(path).to_pylist()
    rows = [(r["key"], r["value"], r["topic"], r["partition"], r["offset"],
             r["timestamp"].replace(tzinfo=None), r["timestampType"]) for r in table]
    _check(spark, rows)


def test_strict_decoding_fails_naming_a_record(spark):
    log = spark.createDataFrame(_rows(ODD_VALUES), ENVELOPE_SCHEMA)
    with pytest.raises(decode.UndecodableRecordsError, match=r"offset=\d+ .*: (unparseable|no_logger|bad_id)"):
        decode.strict_decode_log_records(log)
    clean = spark.createDataFrame(_rows(ODD_VALUES[:3]), ENVELOPE_SCHEMA)
    assert decode.strict_decode_log_records(clean).count() == 3


def test_a_value_must_be_exactly_one_object(spark):
    # Values made up for the test.
    values = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1} junk}': False, '{"a":1}{"b":2}': False,
              '{"a":1},{"b":2}': False, '{"logger_name":"x"},23]': False, '[1]': False, 'null': False, '': False}
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    got = payload.with_json_value(rows, F.col("v")).select(
        "v", F.schema_of_variant("_json").startswith("OBJECT").alias("ok")).collect()
    assert {r.v: bool(r.ok) for r in got} == values


def test_identifiers_are_cut_not_rounded(spark):
    values = {"7.9999999999999999999": 7, "-7.5": -7, '"7\\n"': None, '"7"': 7, "9007199254740993": 9007199254740993,
              "7." + "9" * 44: 7, "-7." + "9" * 44: -7, "1.5e3": 1500}
    rows = spark.createDataFrame([(v, f'{{"n":{v}}}') for v in values], "v string, text string")
    got = rows.select("v", payload.json_integer(F.parse_json("v"), F.col("text"), "n").alias("n")).collect()
    assert {r.v: r.n for r in got} == values


def test_events_and_rejects_are_written_together(spark, scratch):
    log = spark.createDataFrame(_rows(ODD_VALUES) * 2, ENVELOPE_SCHEMA)
    decode.write_decoded(log, f"{scratch}/log")
    events, rejects = decode.read_decoded(spark, f"{scratch}/log")
    assert spark_rows(events) == spark_rows(decode.decode_log_records(log))
    assert spark_rows(rejects) == spark_rows(decode.rejected_log_records(log))
