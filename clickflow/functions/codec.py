"""Byte and text codecs for topic keys and values, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(col: Column | str) -> Column:
    """A bigint as 8 big-endian two's-complement bytes (a topic key or value)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))


def bytes_to_long(col: Column | str) -> Column:
    """8 big-endian bytes read back as a signed bigint; null for other lengths."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.octet_length(c) == 8,
                  F.conv(F.hex(c), 16, -10).cast("bigint"))


def int_to_bytes(value: int) -> Column:
    """A constant 32-bit integer as 4 big-endian bytes."""
    return F.unhex(F.lit(f"{value & 0xFFFFFFFF:08X}"))


def bytes_to_int(col: Column | str) -> Column:
    """4 big-endian bytes read back as a signed 32-bit integer; null for other lengths."""
    c = F.col(col) if isinstance(col, str) else col
    unsigned = F.conv(F.hex(c), 16, 10).cast("bigint")
    return F.when(F.octet_length(c) == 4,
                  (unsigned - F.when(unsigned >= 1 << 31, 1 << 32).otherwise(0)).cast("int"))


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid byte replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def time_of_day(ts: Column | str) -> Column:
    """UTC time of day as HH:mm:ss, plus .fraction of milliseconds without
    trailing zeros when they are not all zero (10.5 s gives 00:00:10.5).

    Computed from epoch microseconds, so it does not depend on the session
    time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    millis = F.floor(F.unix_micros(c) / 1000)
    seconds = F.pmod(F.floor(millis / 1000), F.lit(86_400))
    fraction = F.pmod(millis, F.lit(1000))
    clock = F.format_string("%02d:%02d:%02d", (seconds / 3600).cast("int"),
                            F.pmod(F.floor(seconds / 60), F.lit(60)).cast("int"),
                            F.pmod(seconds, F.lit(60)).cast("int"))
    digits = F.regexp_replace(F.lpad(fraction.cast("string"), 3, "0"), "0+$", "")
    return F.when(fraction == 0, clock).otherwise(F.concat(clock, F.lit("."), digits))
