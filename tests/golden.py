"""A small hand-built log whose results are worked out by hand.

All records are made up for the tests: browsers A to D, products 1, 2 and
101 (101 is not in the catalogue), one partition, times in milliseconds.
"""

from __future__ import annotations

import datetime as dt
import json
import struct

from pyspark.sql import DataFrame, SparkSession

from clickflow.sources.topics import ENVELOPE_SCHEMA

VIEW = "com.shop.events.ViewProductEvent"
CAPTCHA = "com.shop.events.BrowserCaptchaVerified"
LOGIN = "com.shop.auth.LoginEvent"

# (offset, ms, kind, browser, product)
GOLDEN = [
    (0, 30000, "view", "A", 1), (1, 31000, "view", "A", 1), (2, 32000, "view", "B", 1),
    (3, 33000, "captcha", "B", None), (4, 34999, "view", "A", 1), (5, 35000, "view", "A", 1),
    (6, 36000, "view", "A", 2), (7, 37000, "captcha", "A", None), (8, 38000, "view", "B", 2),
    (9, 38100, "view", "B", 2), (10, 38200, "view", "B", 2), (11, 38300, "view", "B", 2),
    (12, 44000, "view", "C", 101), (13, 45000, "view", "C", 101), (14, 45100, "view", "C", 101),
    (15, 45200, "view", "C", 101), (16, 45300, "view", "C", 101), (17, 45400, "view", "C", 101),
    (18, 46000, "captcha", "D", None), (19, 55000, "login", None, None),
]

LOGGERS = {"view": VIEW, "captcha": CAPTCHA, "login": LOGIN}


def ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def envelope(offset: int, ms: int, payload, key: bytes | None = None, topic: str = "logs",
             partition: int = 0) -> tuple:
    value = payload if isinstance(payload, (bytes, type(None))) else json.dumps(payload).encode()
    return (key, value, topic, partition, offset, ts(ms), 0)


def golden_rows() -> list[tuple]:
    rows = []
    for offset, ms, kind, browser, product in GOLDEN:
        payload = {"eventId": offset, "logger_name": LOGGERS[kind], "level": "INFO"}
        if browser is not None:
            payload["browserHash"] = browser
        if product is not None:
            payload["productId"] = product
        rows.append(envelope(offset, ms, payload, browser.encode() if browser else None))
    return rows


def golden_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(golden_rows(), ENVELOPE_SCHEMA)


def catalogue_rows() -> list[tuple]:
    """Product 1 is a kettle and product 2 a lamp."""
    def key(pid: int) -> bytes:
        return struct.pack(">q", pid)
    return [(key(1), b"kettle", "products", 1, 0, ts(1000), 0),
            (key(2), b"lamp", "products", 2, 0, ts(1000), 0)]


def golden_catalogue(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(catalogue_rows(), ENVELOPE_SCHEMA)
