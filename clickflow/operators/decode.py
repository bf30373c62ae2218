"""Decoding the raw log topic into typed events, and quarantining the rest.

Every record lands in exactly one of two tables: decoded events (topic,
partition, offset, ts, event_id, logger_name, product_id, browser_hash) or
rejects (the raw value and the first failed check). The event time ``ts`` is
the record's timestamp, never the payload's ``@timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import payload as P
from ..sources.topics import RECORD_KEY, distinct_records

VIEW_MARKER = "ViewProductEvent"
VERIFICATION_MARKER = "BrowserCaptchaVerified"
CART_MARKER = "AddToCartEvent"
CHECKOUT_MARKER = "CheckoutStartedEvent"
LOGIN_MARKER = "LoginEvent"

DECODED_COLUMNS = ["topic", "partition", "offset", "ts", "event_id", "logger_name",
                   "product_id", "browser_hash"]


WRITTEN_SCHEMA = ("topic string, `partition` int, `offset` bigint, ts timestamp, event_id bigint, "
                  "logger_name string, product_id bigint, browser_hash string, value binary, "
                  "reason string, rejected boolean")


class UndecodableRecordsError(RuntimeError):
    """Raised by strict decoding when at least one record cannot be decoded."""


def parse_records(records: DataFrame, more_fields: tuple[str, ...] = ()) -> DataFrame:
    """Per delivered row: envelope, event time, decoded fields and reject reason.
    ``_payload`` also holds the payload's ``more_fields``.

    No de-duplication happens here; callers filter and project first and then
    de-duplicate the narrow result.
    """
    parsed = P.with_payload(records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "value"), more_fields)
    payload, text = F.col("_payload"), F.col("_text")
    # A generator again, so that filters and projections share the typed fields.
    typed = parsed.select("*", F.inline(F.array(F.struct(
        P.json_integer(payload["eventId"], text, "eventId").alias("event_id"),
        P.json_text(payload["logger_name"]).alias("logger_name"),
        P.json_integer(payload["productId"], text, "productId").alias("product_id"),
        P.json_text(payload["browserHash"]).alias("browser_hash")))))
    return typed.select(
        "topic", "partition", "offset", "ts", "value", "_text", "_payload",
        P.reject_reason(payload, F.col("logger_name"), F.col("event_id"), F.col("product_id")).alias("reason"),
        "event_id", "logger_name", "product_id", "browser_hash")


def decoded_rows(records: DataFrame, where: Column | None = None, keep_positions: bool = False) -> DataFrame:
    """Decoded rows (with repeats) with view and verification flags, optionally filtered.

    With ``keep_positions``, every other record stays too, but only its position and time
    are filled, for jobs that also note how far they have read.
    """
    rows = parse_records(records).withColumns({
        "is_view": F.col("logger_name").contains(VIEW_MARKER),
        "is_verification": F.col("logger_name").contains(VERIFICATION_MARKER)})
    decodes = F.col("reason").isNull()
    wanted = decodes if where is None else decodes & where
    columns = [*DECODED_COLUMNS, "is_view", "is_verification"]
    if keep_positions:
        return rows.select(*[F.col(c) if c in (*RECORD_KEY, "ts") else F.when(wanted, F.col(c)).alias(c)
                             for c in columns])
    return rows.where(wanted).select(*columns)


def decode_log_records(records: DataFrame) -> DataFrame:
    """One typed event row per distinct record that decodes."""
    return distinct_records(decoded_rows(records).select(*DECODED_COLUMNS))


def rejected_log_records(records: DataFrame) -> DataFrame:
    """One row per distinct record that does not decode, with the first failed check."""
    rejects = parse_records(records).where(F.col("reason").isNotNull())
    return distinct_records(rejects.select("topic", "partition", "offset", "ts", "value", "reason"))


def write_decoded(records: DataFrame, folder: str) -> None:
    """Write decoded events and rejected records to a new folder, in one pass over the log.

    The folder is partitioned by ``rejected``; only rejected rows carry their value and reason.
    """
    rejected = F.col("reason").isNotNull()
    rows = parse_records(records).select(
        *DECODED_COLUMNS, F.when(rejected, F.col("value")).alias("value"), "reason",
        rejected.alias("rejected"))
    distinct_records(rows).write.partitionBy("rejected").parquet(folder)


def read_decoded(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The decoded events and the rejected records that write_decoded wrote."""
    rows = spark.read.schema(WRITTEN_SCHEMA).parquet(folder)
    return (rows.where("not rejected").select(*DECODED_COLUMNS),
            rows.where("rejected").select("topic", "partition", "offset", "ts", "value", "reason"))


def strict_decode_log_records(records: DataFrame) -> DataFrame:
    """Decoded events, but only when every record decodes.

    Validation runs as one Spark job before anything is returned; when it
    finds a reject it raises :class:`UndecodableRecordsError` naming one.
    """
    sample = (parse_records(records).where(F.col("reason").isNotNull())
              .select("topic", "partition", "offset", "reason").limit(1).collect())
    if sample:
        r = sample[0]
        raise UndecodableRecordsError(
            f"record topic={r['topic']} partition={r['partition']} offset={r['offset']} "
            f"cannot be decoded: {r['reason']}")
    return decode_log_records(records)


def reject_summary(records: DataFrame) -> DataFrame:
    """Rejected records per (topic, partition, reason) against all records of the partition.

    One aggregation over (topic, partition, reason) covers decoded records too
    (reason null); partition totals are then summed over that small result.
    """
    keys = distinct_records(
        parse_records(records).select("topic", "partition", "offset", "reason"))
    per_reason = keys.groupBy("topic", "partition", "reason").agg(
        F.count("*").alias("rejected"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
    whole_partition = Window.partitionBy("topic", "partition")
    return (per_reason
            .withColumn("records", F.sum("rejected").over(whole_partition))
            .where(F.col("reason").isNotNull())
            .select("topic", "partition", "reason", "rejected", "records",
                    "first_offset", "last_offset",
                    (F.col("rejected") / F.col("records")).cast("double").alias("share")))


def view_events(records: DataFrame) -> DataFrame:
    """Product-view events: decoded records whose logger names ViewProductEvent."""
    rows = decoded_rows(records, F.col("is_view"))
    return distinct_records(rows.select("topic", "partition", "offset", "ts", "event_id",
                                        "product_id", "browser_hash"))


def verification_events(records: DataFrame) -> DataFrame:
    """Captcha verifications: decoded records whose logger names BrowserCaptchaVerified."""
    rows = decoded_rows(records, F.col("is_verification"))
    return distinct_records(rows.select("topic", "partition", "offset", "ts", "event_id",
                                        "browser_hash"))


def browser_events(records: DataFrame) -> DataFrame:
    """Views and verifications with a browser, one row per record, with both flags.

    A record that is both a view and a verification is one row with both flags set.
    """
    rows = decoded_rows(records, (F.col("is_view") | F.col("is_verification"))
                        & F.col("browser_hash").isNotNull())
    return distinct_records(rows.select("topic", "partition", "offset", "ts", "event_id",
                                        "product_id", "browser_hash", "is_view",
                                        "is_verification"))


def shopping_events(records: DataFrame) -> DataFrame:
    """Views, cart events and checkouts with a browser, one row per record, with a flag for each."""
    logger = F.col("logger_name")
    flags = {"is_view": VIEW_MARKER, "is_cart": CART_MARKER, "is_checkout": CHECKOUT_MARKER}
    rows = decoded_rows(records, F.col("browser_hash").isNotNull()).select(
        "topic", "partition", "offset", "ts", "product_id", "browser_hash",
        *[logger.contains(marker).alias(flag) for flag, marker in flags.items()])
    return distinct_records(rows.where("is_view or is_cart or is_checkout"))


def failed_logins(records: DataFrame) -> DataFrame:
    """Failed logins with the address that they came from (null when it wasn't logged)."""
    rows = parse_records(records, ("remoteIP",)).where(
        F.col("reason").isNull() & F.col("logger_name").contains(LOGIN_MARKER))
    return distinct_records(rows.select("topic", "partition", "offset", "ts",
                                        P.json_text(F.col("_payload")["remoteIP"]).alias("remote_ip")))


def browser_keyed_log(records: DataFrame, topics: str, partitions: int,
                      topic: str = "logs-by-browser") -> DataFrame:
    """Events of the listed topics (comma-separated) as records of one topic keyed by browser.

    A browser's records lie in one partition, their offsets ascending in record
    order. Offsets come from one sort of all records by time, spread over many
    tasks, so no task holds a whole browser or partition. They have gaps.
    """
    chosen = records.where(F.col("topic").isin(topics.split(",")))
    events = parse_records(chosen).where(F.col("reason").isNull() & F.col("browser_hash").isNotNull())
    in_order = distinct_records(events.select("topic", "partition", "offset", "ts", "browser_hash", "value")
                                ).orderBy("ts", "topic", "partition", "offset")
    key = F.encode("browser_hash", "UTF-8")
    return in_order.select(
        key.alias("key"), "value", F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.col("ts").alias("timestamp"),
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"))


def field_filter(records: DataFrame, field: str, predicate) -> DataFrame:
    """Records whose payload is a JSON object with a top-level ``field`` whose text
    satisfies ``predicate`` (a function from Column to boolean Column).

    Records rejected for a missing logger or a bad id still qualify; only the
    payload must be an object.
    """
    objects = P.with_json_value(
        records.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "value"),
        F.col("value").cast("string")).where(F.schema_of_variant("_json").startswith("OBJECT"))
    value = F.try_variant_get("_json", f"$['{field}']", "string")
    matched = objects.where(value.isNotNull() & predicate(value)).select(
        "topic", "partition", "offset", "ts",
        F.try_variant_get("_json", "$.logger_name", "string").alias("logger_name"),
        F.try_variant_get("_json", "$.message", "string").alias("message"),
    )
    return distinct_records(matched)


def level_is_error(text: Column) -> Column:
    """The default field_filter predicate: the text equals ERROR exactly."""
    return text == F.lit("ERROR")


__all__ = [
    "RECORD_KEY", "parse_records", "decoded_rows", "decode_log_records",
    "rejected_log_records", "strict_decode_log_records", "reject_summary", "view_events",
    "verification_events", "browser_events", "shopping_events", "failed_logins", "browser_keyed_log", "field_filter", "level_is_error",
    "UndecodableRecordsError",
]
