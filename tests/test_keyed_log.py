"""The log republished by browser: every event once, each browser in order in one partition."""

from __future__ import annotations

import pytest

from clickflow.plans import batch


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_browsers_keep_their_order(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = batch.browser_keyed_log(spark, tables).collect()
    events = batch.decode_log_records(spark, tables).where("browser_hash is not null and topic in ('logs', 'logs-eu')")
    assert sorted((r.source_topic, r.source_partition, r.source_offset, bytes(r.key).decode()) for r in rows) == sorted(
        tuple(r) for r in events.select("topic", "partition", "offset", "browser_hash").collect())
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    partitions, last = {}, {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.source_topic, r.source_partition, r.source_offset)):
        assert partitions.setdefault(r.key, r.partition) == r.partition
        assert r.offset > last.get(r.key, -1)
        last[r.key] = r.offset
    assert len(set(partitions.values())) > 1
