"""Log scans without a reference statement, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from clickflow.plans import batch

def _time_of_day(ts: dt.datetime) -> str:
    text = ts.astimezone(dt.timezone.utc).strftime("%H:%M:%S")
    millis = ts.microsecond // 1000
    return text if millis == 0 else f"{text}.{millis:03d}".rstrip("0")


def _audit_rows(records):
    out = {}
    for r in records:
        key = (r["topic"], r["partition"], r["offset"])
        if key in out:
            continue
        value = r["value"]
        out[key] = (r["timestamp"], _time_of_day(r["timestamp"]),
                    None if value is None else value.decode("utf-8", errors="replace"))
    return out


def _spark_audit(df):
    out = {}
    for r in df.toArrow().to_pylist():
        ts = r["ts"] if r["ts"].tzinfo else r["ts"].replace(tzinfo=dt.timezone.utc)
        out[(r["topic"], r["partition"], r["offset"])] = (ts, r["time_of_day"], r["value_text"])
    return out


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_audit_and_replay(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = _audit_rows(_table(tables, "log_records"))
    assert _spark_audit(batch.log_audit(spark, tables)) == expected
    replay = {k: v for k, v in expected.items() if k[2] >= 2}
    assert _spark_audit(batch.log_replay(spark, tables)) == replay


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_resume_from_commits(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    latest = {}
    for c in _table(tables, "consumer_commits"):
        if c["group_id"] != "log-audit":
            continue
        key = (c["topic"], c["partition"])
        mark = (c["commit_time"], c["committed_offset"])
        if key not in latest or mark > latest[key]:
            latest[key] = mark
    expected = {k: v for k, v in _audit_rows(_table(tables, "log_records")).items()
                if (k[0], k[1]) not in latest or k[2] >= latest[(k[0], k[1])][1]}
    assert _spark_audit(batch.resume_from_commits(spark, tables)) == expected
