"""Generated inputs: random payloads against the plain-Python decoding rules,
and random view logs against a direct running count."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.operators import decode, products
from clickflow.sources.topics import ENVELOPE_SCHEMA
from test_decode import _check

# Made-up payload pieces: every id form the rules distinguish, odd loggers
# and hashes, and broken texts.
IDS = st.one_of(
    st.none(), st.integers(-(1 << 63), (1 << 63) - 1), st.integers(1 << 63, 1 << 70),
    st.floats(-1e6, 1e6, allow_nan=False), st.booleans(),
    st.from_regex(r"[+-]?[0-9]{1,5}", fullmatch=True), st.sampled_from(["n/a", "7.5", " 7", ""]),
    st.just({"a": 1}), st.just([1]),
)
LOGGERS = st.one_of(st.none(), st.sampled_from([
    "x.ViewProductEvent", "x.ViewProductEventV2", "x.legacy.viewproductevent",
    "x.BrowserCaptchaVerified", "x.ViewProductEvent x.BrowserCaptchaVerified", "x.auth.LoginEvent"]))
HASHES = st.one_of(st.none(), st.sampled_from(["abc", "ABC", " abc", "a#b", "café"]))
BROKEN = st.sampled_from([b"", b"oops", b"[1]", b"null", b'{"logger_name":"x', b"\xff\xfe{}", None])


@st.composite
def payloads(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(BROKEN)
    obj = {}
    for field, values in (("logger_name", LOGGERS), ("eventId", IDS), ("productId", IDS),
                          ("browserHash", HASHES)):
        if draw(st.booleans()):
            obj[field] = draw(values)
    return json.dumps(obj).encode()


FAST = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@FAST
@given(st.lists(payloads(), min_size=1, max_size=40))
def test_generated_payloads_follow_the_rules(spark, values):
    base = dt.datetime(2026, 3, 2)
    rows = [(None, v, "logs", i % 3, i // 3, base + dt.timedelta(seconds=i), 0)
            for i, v in enumerate(values)]
    _check(spark, rows)


@FAST
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 120_000)), min_size=1, max_size=60))
def test_generated_changelogs_count_up(spark, views):
    base = dt.datetime(2026, 3, 2)
    rows = [(p, "logs", 0, i, base + dt.timedelta(milliseconds=ms)) for i, (p, ms) in enumerate(views)]
    df = spark.createDataFrame(rows, "product_id long, topic string, partition int, offset long, ts timestamp")
    got = {r.offset: r.view_count for r in products.product_view_count_changelog(df).collect()}
    seen = {}
    for p, _, _, offset, ts in sorted(rows, key=lambda r: (r[4], r[3])):
        seen[p] = seen.get(p, 0) + 1
        assert got[offset] == seen[p]


def test_decoded_rows_schema(spark):
    df = spark.createDataFrame([], ENVELOPE_SCHEMA)
    assert decode.decode_log_records(df).columns == decode.DECODED_COLUMNS
    assert decode.view_events(df).where(F.lit(True)).count() == 0
