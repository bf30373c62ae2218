"""Every pipeline on the hand-built log, against results worked out by hand."""

from __future__ import annotations

import pytest

from clickflow.operators import catalogue, decode, products, windows
from golden import golden_catalogue, golden_log


@pytest.fixture(scope="module")
def log(spark):
    return golden_log(spark).cache()


@pytest.fixture(scope="module")
def views(log):
    return decode.view_events(log)


@pytest.fixture(scope="module")
def events(log):
    return decode.browser_events(log)


def seconds(t) -> int:
    return int(t.timestamp()) if t.tzinfo else int((t - t.__class__(1970, 1, 1)).total_seconds())


def test_product_view_counts(views):
    got = {r.product_id: r.view_count for r in products.product_view_counts(views).collect()}
    assert got == {1: 5, 2: 5, 101: 6}


def test_browser_activity(views):
    got = {(r.browser_hash, seconds(r.window_start)): r.view_count
           for r in windows.browser_activity(views).collect()}
    expected = {("A", 26): 1, ("A", 28): 2, ("A", 30): 3, ("A", 32): 3, ("A", 34): 3, ("A", 36): 1,
                ("B", 28): 1, ("B", 30): 1, ("B", 32): 1, ("B", 34): 4, ("B", 36): 4, ("B", 38): 4,
                ("C", 40): 1, ("C", 42): 6, ("C", 44): 6}
    assert got == expected


def test_browser_activity_updates_end_in_window_counts(views):
    updates = windows.browser_activity_updates(views).collect()
    last = {}
    for r in sorted(updates, key=lambda r: r.offset):
        last[(r.browser_hash, seconds(r.window_start))] = r.view_count
    assert last == {(r.browser_hash, seconds(r.window_start)): r.view_count
                    for r in windows.browser_activity(views).collect()}


def test_named_product_counts(spark, views):
    named = products.named_product_counts(
        products.product_view_counts(views), catalogue.catalogue_latest(golden_catalogue(spark)))
    assert sorted(r.label for r in named.collect()) == [
        "Product:kettle=5", "Product:lamp=5", "Product:null=6"]


def test_deduped_and_unique_views(views):
    deduped = windows.deduped_views(views)
    assert sorted(r.offset for r in deduped.collect()) == [0, 2, 5, 6, 8, 12, 13]
    unique = {(r.product_id, seconds(r.window_start)): r.view_count
              for r in windows.unique_product_views(deduped).collect()}
    assert unique == {(1, 30): 3, (2, 30): 2, (101, 30): 1, (101, 45): 1}


def _by_browser(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r.offset):
        out.setdefault(r.browser_hash, []).append((r.offset, r.status))
    return out


def test_product_count_snapshots(log, views):
    snaps = products.product_count_snapshots(log, views, interval_seconds=5).collect()
    got = {}
    for r in snaps:
        got.setdefault(seconds(r.tick), {})[r.product_id] = r.view_count
    full = {1: 5, 2: 5, 101: 6}
    assert got == {35: {1: 4}, 40: {1: 5, 2: 5}, 45: {1: 5, 2: 5, 101: 1}, 50: full, 55: full}


def test_counter_topic_round_trip(log, views):
    snaps = products.product_count_snapshots(log, views)
    back = products.counts_from_counter_topic(products.counter_topic_records(snaps))
    assert sorted(back.collect()) == sorted(snaps.collect())
