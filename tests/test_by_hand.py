"""Small cases, made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from clickflow.operators import catalogue, decode, logs, products, sequences, windows
from clickflow.sources.topics import ENVELOPE_SCHEMA
from golden import VIEW, catalogue_rows, envelope, golden_catalogue, golden_log, golden_rows, ts

DAY = 86_400_000
MINUTE = 60_000


def _view(offset, ms, browser, product=None, **place):
    return envelope(offset, ms, {"logger_name": VIEW, "browserHash": browser, "productId": product}, **place)


def _log(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_sessions_end_with_half_an_hour_of_silence(spark):
    times = [0, 30 * MINUTE - 1, 60 * MINUTE - 1, 61 * MINUTE]  # the third view comes exactly 30 minutes later
    rows = [_view(i, ms, "A", product) for i, (ms, product) in enumerate(zip(times, [1, None, 1, 2], strict=True))]
    rows += [rows[0], _view(9, 5, "a", 1), _view(10, 6, None, 1)]  # a copy, another browser, none
    got = _rows(windows.browser_sessions(decode.view_events(_log(spark, rows))),
                "browser_hash", "session_start", "session_end", "view_count", "product_count")
    assert got == [("A", ts(times[0]), ts(times[1]), 2, 1), ("A", ts(times[2]), ts(times[3]), 2, 2),
                   ("a", ts(5), ts(5), 1, 1)]


def test_lag_counts_from_the_latest_commit(spark):
    records = [_view(offset, 0, "A") for offset in (0, 1, 5, 9, 5)]
    commits = [("replay", "logs", 0, 10, ts(1), None, None), ("replay", "logs", 0, 2, ts(2), None, None),
               ("audit", "logs", 0, 9, ts(3), 1, ""), ("audit", "logs", 0, 10, ts(3), 1, ""),
               ("audit", "logs", 7, 4, ts(3), 1, "")]
    commits = spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, "
                                             "commit_time timestamp, leader_epoch int, metadata string")
    got = _rows(logs.consumer_lag(_log(spark, records), commits), "group_id", "partition", "position",
                "last_commit_time", "end_offset", "offset_lag", "record_lag")
    assert got == [("audit", 0, 10, ts(3), 10, 0, 0), ("audit", 7, 4, ts(3), None, None, 0),
                   ("replay", 0, 2, ts(2), 10, 8, 2)]


def test_late_records_are_measured_within_their_partition(spark):
    times = [2 * DAY, 2 * DAY - 1, 2 * DAY + 5, 2 * DAY + 5, DAY + 5, DAY + 4]
    records = [envelope(i, ms, None) for i, ms in enumerate(times)] + [envelope(6, 0, None, partition=1)]
    got = _rows(logs.late_log_records(_log(spark, [*records, records[1]])), "offset", "lag_ms", "beyond_allowance")
    assert got == [(1, 1, False), (4, DAY, False), (5, DAY + 1, True)]


def test_sequences_keep_repeats_and_missing_products(spark):
    early = _view(20, 20000, "A")
    got = _rows(sequences.browser_product_sequence(decode.view_events(_log(spark, [*golden_rows(), early]))),
                "browser_hash", "product_ids", "view_count", "first_view_ts", "last_view_ts")
    assert got == [("A", [None, 1, 1, 1, 1, 2], 6, ts(20000), ts(36000)),
                   ("B", [1, 2, 2, 2, 2], 5, ts(32000), ts(38300)), ("C", [101] * 6, 6, ts(44000), ts(45400))]


def test_counts_carry_the_name_of_their_time(spark):
    key = catalogue_rows()[0][0]
    changes = [(key, b"pot", "products", 1, 1, ts(31000), 0), (key, None, "products", 1, 2, ts(34999), 0)]
    names = catalogue.catalogue_records(_log(spark, [*catalogue_rows(), *changes]))
    updates = products.named_product_count_updates(decode.view_events(golden_log(spark)), names)
    assert _rows(updates.where("product_id = 1"), "offset", "view_count", "product_name", "label") == [
        (0, 1, "kettle", "Product:kettle=1"), (1, 2, "pot", "Product:pot=2"), (2, 3, "pot", "Product:pot=3"),
        (4, 4, None, "Product:null=4"), (5, 5, None, "Product:null=5")]


def test_windows_of_products_outside_the_catalogue_stay(spark):
    unique = windows.unique_product_views(windows.deduped_views(decode.view_events(golden_log(spark))))
    named = windows.named_unique_product_views(unique, catalogue.catalogue_latest(golden_catalogue(spark)))
    assert _rows(named, "product_id", "window_start", "view_count", "product_name") == [
        (1, ts(30000), 3, "kettle"), (101, ts(30000), 1, None), (101, ts(45000), 1, None), (2, ts(30000), 2, "lamp")]


def test_rejects_are_counted_by_reason(spark):
    bad_id = {"logger_name": VIEW, "browserHash": "A", "productId": "n/a"}
    rows = [_view(0, 0, "A", 1), envelope(1, 0, b"oops"), envelope(2, 0, {"level": "INFO"}), envelope(3, 0, b"[1]"),
            envelope(4, 0, bad_id), envelope(1, 0, b"oops"), _view(0, 0, "A", 1, partition=1)]
    got = _rows(decode.reject_summary(_log(spark, rows)), "partition", "reason", "rejected", "records",
                "first_offset", "last_offset", "share")
    assert got == [(0, "bad_id", 1, 5, 4, 4, 0.2), (0, "no_logger", 1, 5, 2, 2, 0.2), (0, "unparseable", 2, 5, 1, 3, 0.4)]


def test_a_field_is_compared_as_it_stands(spark):
    payloads = [{"level": "ERROR", "message": "down"}, {"level": "error"}, {"level": " ERROR"}, {"level": None}, {},
                b"oops", {"level": "ERROR", "logger_name": "x", "productId": "n/a"}, {"in": {"level": "ERROR"}}]
    rows = [envelope(i, 0, payload) for i, payload in enumerate(payloads)]
    got = _rows(decode.field_filter(_log(spark, [*rows, rows[0]]), "level", decode.level_is_error),
                "offset", "logger_name", "message")
    assert got == [(0, None, "down"), (6, "x", None)]


def test_failed_logins_keep_their_place_in_the_batch(spark):
    fields = {"@timestamp": "string", "@version": "bigint", "HOSTNAME": "string", "appName": "string",
              "appVersion": "string", "host": "string", "level": "string", "logger_name": "string", "message": "string",
              "port": "bigint", "remoteIP": "string", "thread_name": "string"}
    schema = ", ".join(f"`{name}`: {kind}" for name, kind in fields.items())

    def event(time, address):
        return tuple({"@timestamp": time, "remoteIP": address, "port": 22 if address else None}.get(f) for f in fields)

    batches = [("a.json", [event("2026-03-02T01:02:03.004Z", " 10.0.0.1"), None, event("yesterday", None)]),
               ("b.json", []), ("c.json", None)]
    got = _rows(logs.login_batch_events(spark.createDataFrame(
        batches, f"file_name string, loginFailedEvents array<struct<{schema}>>")),
        "file_name", "position", "remote_ip", "event_time", "port")
    assert got == [("a.json", 0, " 10.0.0.1", dt.datetime(2026, 3, 2, 1, 2, 3, 4000), 22), ("a.json", 2, None, None, None)]
