"""Funnels, related products, name history and login bursts on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from clickflow.operators import catalogue, decode, logins, shopping
from clickflow.sources.topics import ENVELOPE_SCHEMA
from compare import spark_rows
from golden import VIEW, envelope

CART = "com.shop.events.AddToCartEvent"
CHECKOUT = "com.shop.events.CheckoutStartedEvent"
NAMES = "product_id long, product_name string"


def _events(spark, steps):
    rows = [envelope(i, ms, {"eventId": i, "logger_name": logger, "browserHash": browser, "productId": product})
            for i, (ms, logger, browser, product) in enumerate(steps)]
    return decode.shopping_events(spark.createDataFrame(rows + rows[:3], ENVELOPE_SCHEMA))


def test_funnel_steps_count_only_in_order(spark):
    steps = [
        (1, VIEW, "A", 1), (2, CART, "A", 1), (3, CHECKOUT, "A", None),            # all three steps
        (1, CART, "B", 1), (2, CHECKOUT, "B", None), (3, VIEW, "B", 1),            # in the cart before the view
        (1, VIEW, "C", 1), (2, CHECKOUT, "C", None), (3, CART, "C", 1),            # checkout before the cart
        (4, CART, "D", 1), (5, VIEW, "D", 1), (6, CART, "D", 1), (7, CART, "D", 1), (7, CHECKOUT, "D", None),
        (1, VIEW, "E", 2), (2, CART, "E", 3), (3, CHECKOUT, "E", None),            # another product in the cart
        (5, VIEW + CART, "F", 4), (6, CHECKOUT, "F", None),                        # one record is never two steps
    ]
    funnel = shopping.product_funnel(_events(spark, steps), spark.createDataFrame([(1, "kettle")], NAMES))
    assert sorted(tuple(r) for r in funnel.collect()) == [
        (1, "kettle", 4, 3, 2), (2, None, 1, 0, 0), (4, None, 1, 0, 0)]


@pytest.mark.parametrize("wide", [0, 4, 12, 1000])
def test_related_products_do_not_depend_on_the_limit_for_wide_browsers(spark, wide):
    rng = random.Random(5)
    viewed = {f"b{b}": set(rng.sample(range(40), rng.choice([1, 2, 3, 5, 9, 15]))) for b in range(30)}
    viewed |= {"crawler": set(range(40)), "suspect": set(range(40))}
    rows = [(b, p, True, False) for b, ids in viewed.items() for p in ids for _ in range(2)]
    rows += [(b, None, False, True) for b in viewed if b != "suspect"] + [("b0", None, True, False)]
    events = spark.createDataFrame(rows, "browser_hash string, product_id long, is_view boolean, is_verification boolean")
    live = range(1, 40)
    names = spark.createDataFrame([(p, f"name {p}") for p in live], NAMES)

    shared = defaultdict(int)
    for browser, ids in viewed.items():
        for a in ids if browser != "suspect" else ():
            for b in ids:
                if a != b and a in live and b in live:
                    shared[a, b] += 1
    expected = {(a, rank, b, f"name {b}", n) for a in live for rank, (n, b) in enumerate(sorted(
        ((n, b) for (x, b), n in shared.items() if x == a), key=lambda f: (-f[0], f[1]))[:10], 1)}
    got = shopping.also_viewed_products(events, names, wide=wide).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_history_of_a_renamed_deleted_and_restored_product(spark):
    base = dt.datetime(2026, 3, 1)
    names = [(0, "mug"), (1, "mug"), (2, "Mug"), (3, None), (4, None), (5, "Mug"), (6, "cup"), (6, "mug"), (7, "")]
    rows = [((9).to_bytes(8, "big"), None if name is None else name.encode(), "products", 0, i,
             base + dt.timedelta(hours=hour), 0) for i, (hour, name) in enumerate(names)]
    history = catalogue.catalogue_history(spark.createDataFrame(rows + rows[::2], ENVELOPE_SCHEMA)).collect()
    assert sorted((r.valid_from.hour, r.valid_to and r.valid_to.hour, r.product_name) for r in history) == [
        (0, 2, "mug"), (2, 3, "Mug"), (5, 6, "Mug"), (6, 7, "mug"), (7, None, "")]


def test_bursts_are_half_open_and_untimed_failures_only_count(spark):
    base = dt.datetime(2026, 3, 2)

    def at(seconds):
        return base + dt.timedelta(seconds=seconds)

    logged = spark.createDataFrame([("a", at(0)), ("a", at(299)), ("a", at(300)), ("a", at(300)), (None, at(1))],
                                   "remote_ip string, ts timestamp")
    exported = spark.createDataFrame([("a", at(599)), ("a", None), ("b", None), ("c", at(5))],
                                     "remote_ip string, event_time timestamp")
    found = logins.login_failure_sources(logged, exported)
    expected = spark.createDataFrame(
        [("a", 6, 2, at(0), at(599), 3), ("b", 1, 1, None, None, 0), ("c", 1, 1, at(5), at(5), 1)],
        "remote_ip string, failures long, batch_failures long, first_ts timestamp, last_ts timestamp, peak_failures long")
    assert spark_rows(found) == spark_rows(expected)
    assert [f.dataType for f in found.schema] == [f.dataType for f in expected.schema]
