"""Schema-on-read rules for the JSON payload of a log record.

A value decodes when it is UTF-8 text of exactly one JSON object. Fields are
read from the top level only; a field holding JSON null counts as absent.
Identifier fields accept a JSON integer, a fractional JSON number (truncated
toward zero) or a string holding an optionally signed decimal integer; any
other present value makes the record unusable.

The JSON text is parsed once per record into variants, and every field is
taken from those values, so a record is never parsed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Top-level payload fields the jobs read, each kept as a VARIANT so that its
# JSON type can be checked before it is converted.
PAYLOAD_FIELDS = ("eventId", "productId", "logger_name", "browserHash", "level", "message")

# Reasons a record is quarantined, in the order they are checked.
UNPARSEABLE = "unparseable"
NO_LOGGER = "no_logger"
BAD_ID = "bad_id"

_SIGNED_DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def with_json_value(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``_text`` and ``_json``: the text's JSON value as a variant, null unless
    the whole text is exactly one value.

    Parsing stops after a first value, so the text is read as an element of an
    array, with its hash behind it: anything else in the text shows there. The
    array comes out of a generator, so that the text is parsed once and not
    again for each use of its elements.
    """
    around = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    parsed = rows.select("*", F.inline(F.array(F.struct(text.alias("_text"), around.alias("_around")))))
    alone = ((F.try_variant_get("_around", "$[1]", "bigint") == F.xxhash64("_text"))
             & F.try_variant_get("_around", "$[2]", "variant").isNull())
    value = F.when(F.is_valid_utf8("_text") & alone, F.try_variant_get("_around", "$[0]", "variant"))
    return parsed.select(*rows.columns, "_text", value.alias("_json"))


def with_payload(records: DataFrame, more_fields: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_text`` (the value as text) and ``_payload`` (struct of the payload
    fields, and of any ``more_fields``, as variants; null unless the value is
    UTF-8 text of one JSON object).

    The struct comes out of a generator too, so later filters and projections
    read its fields instead of taking them from the object again.
    """
    fields = ", ".join(f"`{f}`: variant" for f in PAYLOAD_FIELDS + more_fields)
    obj = F.try_variant_get("_json", "$", f"struct<{fields}>")
    parsed = with_json_value(records, F.col("value").cast("string"))
    return parsed.select(*records.columns, "_text", F.inline(F.array(F.struct(obj.alias("_payload")))))


def json_type(field: Column) -> Column:
    """JSON type name of a variant field (BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID for JSON null, OBJECT<...>, ARRAY<...>); null when absent."""
    return F.schema_of_variant(field)


def _cut_number(text: Column, name: str) -> Column:
    """A top-level number as text, with its fraction cut to nine digits before it is parsed."""
    short = F.regexp_replace(text, r"([0-9]\.[0-9]{9})[0-9]+", "$1")
    return F.try_variant_get(F.try_parse_json(short), f"$['{name}']", "string")


def json_integer(field: Column, text: Column, name: str) -> Column:
    """The field as a bigint under the identifier rules; null when absent or unusable.

    ``text`` is the object's JSON text and ``name`` the field's name there. Numbers of many digits are
    parsed as doubles, which may round them up, so their text is cut first.
    """
    kind = json_type(field)
    as_text = F.try_variant_get(field, "$", "string")
    return (
        F.when(kind == "BIGINT", F.try_variant_get(field, "$", "bigint"))
        .when(kind.startswith("DECIMAL"),
              F.regexp_extract(as_text, r"^-?[0-9]+", 0).try_cast("bigint"))  # a cast would round
        .when(kind == "DOUBLE", F.coalesce(
            F.regexp_extract(_cut_number(text, name), r"^(-?[0-9]+)(\.[0-9]+)?$", 1).try_cast("bigint"),
            F.try_variant_get(field, "$", "double").try_cast("bigint")))
        .when((kind == "STRING") & as_text.rlike(_SIGNED_DECIMAL_INTEGER),
              as_text.try_cast("bigint"))
    )


def json_integer_is_bad(field: Column, number: Column) -> Column:
    """True when the field is present, not JSON null, and not a usable integer."""
    return number.isNull() & field.isNotNull() & (json_type(field) != "VOID")


def json_text(field: Column) -> Column:
    """The field as text (strings exactly as sent); null when absent or JSON null."""
    return F.try_variant_get(field, "$", "string")


def reject_reason(payload: Column, logger_name: Column, event_id: Column, product_id: Column) -> Column:
    """First failing check of a record, given its payload and typed fields; null when it decodes."""
    return (
        F.when(payload.isNull(), F.lit(UNPARSEABLE))
        .when(logger_name.isNull(), F.lit(NO_LOGGER))
        .when(json_integer_is_bad(payload["eventId"], event_id) | json_integer_is_bad(payload["productId"], product_id),
              F.lit(BAD_ID))
    )
