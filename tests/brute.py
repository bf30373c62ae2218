"""Plain-Python statements of the decoding rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import re

_INT_TEXT = re.compile(r"[+-]?[0-9]+")
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1


def _integer(v):
    """(ok, value) under the identifier rules; ``v`` is a decoded JSON value."""
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, int):
        return (LONG_MIN <= v <= LONG_MAX), (v if LONG_MIN <= v <= LONG_MAX else None)
    if isinstance(v, float):
        t = int(v)
        return (LONG_MIN <= t <= LONG_MAX), t
    if isinstance(v, str) and _INT_TEXT.fullmatch(v):
        t = int(v)
        return (LONG_MIN <= t <= LONG_MAX), (t if LONG_MIN <= t <= LONG_MAX else None)
    return False, None


def decode_value(value: bytes | None):
    """(reason, fields) for one record value; reason is None when it decodes."""
    if value is None:
        return "unparseable", None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "unparseable", None
    if not isinstance(obj, dict):
        return "unparseable", None
    logger = obj.get("logger_name")
    if logger is None:
        return "no_logger", None
    ok_e, event_id = _integer(obj.get("eventId"))
    ok_p, product_id = _integer(obj.get("productId"))
    if not (ok_e and ok_p):
        return "bad_id", None
    return None, {"event_id": event_id, "logger_name": _text(logger), "product_id": product_id,
                  "browser_hash": _text(obj.get("browserHash"))}


def _text(x):
    return x if isinstance(x, str) or x is None else json.dumps(x)
