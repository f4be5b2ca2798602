"""Deserialization, validation and serialization of order messages.

These transformations never shuffle or drop rows, and work on both batch and streaming DataFrames.
Unparseable values become null. Unrelated columns, such as a message's position, are passed
through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    locate,
    map_keys,
    split,
    unix_micros,
    when,
)

from ordermill.functions import json_text
from ordermill.functions.numbers import (
    finite_or_null,
    is_finite,
    parse_amount,
    parse_truncated_integer,
)
from ordermill.functions.text import is_missing
from ordermill.functions.times import HOUR, micros_between, parse_timestamp
from ordermill.plans.reuse import with_columns_once
from ordermill.schemas import AMOUNT_FIELDS, WIRE_FIELDS

# Fast path: nearly every message has the nine fields in their usual order, each a number, a null
# or a string without escapes or commas. Matching that layout and splitting on commas takes half
# the time of JSON parsing. All other messages fall back to the JSON parser.
_FAST_PATH_VALUE_PATTERN = (
    rf'(?:"[^",\\\x00-\x1f]*+"|{json_text.NUMBER_PATTERN}|null|NaN)'
)
_FAST_PATH_PAYLOAD_PATTERN = (
    r"\A\{"
    + ", ?".join(f'"{name}": ?{_FAST_PATH_VALUE_PATTERN}' for name in WIRE_FIELDS)
    + r"\}\z"
)
_WIRE_FIELDS_DDL = ", ".join(f"{name}: string" for name in WIRE_FIELDS)
_WIRE_SCHEMA = f"struct<{_WIRE_FIELDS_DDL}, {json_text.SENTINEL_FIELD}>"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the payload as UTF-8 into `text`, replacing invalid bytes with U+FFFD."""
    return messages.withColumn("text", json_text.decode_utf8("payload"))


def parse_order_json(messages: DataFrame) -> DataFrame:
    """Add `is_object` and the nine wire fields as strings.

    All fields are null unless the payload is one complete JSON object. Missing fields, JSON null
    and bare NaN become null, unknown fields are ignored, and duplicate keys keep their last value.
    """
    parsed = with_columns_once(
        _with_fast_path_members(messages),
        members=col("plain_members"),
        frame=when(isnull("plain_members"), _parse_payload(_WIRE_SCHEMA)),
    )
    quoted_object, raw_object = (
        json_text.extract_framed_object(col("frame"), 2, index) for index in (0, 1)
    )
    parsed = parsed.withColumns({"object": quoted_object, "sent": raw_object})
    return _flatten_fields(parsed, messages.columns)


def with_field_names(messages: DataFrame) -> DataFrame:
    """Add `field_names`, the payload's distinct top-level keys; null if it is not a JSON object."""
    frame = _parse_payload("map<string, string>")
    is_fast_path = isnotnull("plain_members")
    parsed = with_columns_once(
        _with_fast_path_members(messages),
        is_plain=is_fast_path,
        frame=when(~is_fast_path, frame),
    )
    parsed_keys = array_distinct(
        map_keys(json_text.extract_framed_object(col("frame"), 2))
    )
    field_names = when(col("is_plain"), lit(list(WIRE_FIELDS))).otherwise(parsed_keys)
    return parsed.select(*messages.columns, field_names.alias("field_names"))


def parse_order_time(orders: DataFrame) -> DataFrame:
    """Parse the `created_at` string into a timestamp."""
    return orders.withColumn("created_at", parse_timestamp(col("created_at")))


def cast_order_measures(orders: DataFrame) -> DataFrame:
    """Cast the quantity and amounts to numeric types. The total is never recomputed."""
    amounts = {name: parse_amount(col(name)) for name in AMOUNT_FIELDS}
    return orders.withColumns(
        {"quantity": parse_truncated_integer(col("quantity"), "int"), **amounts}
    )


def type_orders(messages: DataFrame) -> DataFrame:
    """Add `is_object` and the nine typed columns of an order to each message."""
    return cast_order_measures(parse_order_time(parse_order_json(messages)))


def has_order_id() -> Column:
    """Return true if a typed order has an `order_id` usable as a storage key; never null."""
    return ~is_missing(col("order_id"))


def is_on_time() -> Column:
    """Return true if a typed message was sent at most an hour after order creation; never null.

    A watermark would make lateness depend on other messages: a single order dated years ahead
    would cause all subsequent orders to be treated as late.
    """
    return coalesce(micros_between("created_at", "msg_time") <= HOUR, lit(False))


def message_progress_aggs() -> list[Column]:
    """Return aggregates for the count (`messages`) and latest time in microseconds (`newest`)."""
    return [
        count("*").alias("messages"),
        F.max(unix_micros("msg_time")).alias("newest"),
    ]


def with_dead_letter_reason(orders: DataFrame) -> DataFrame:
    """Add `reason`, the first validation failure of each typed message; null if valid."""
    reason = (
        when(coalesce(length("payload"), lit(0)) == 0, "empty payload")
        .when(~col("is_object"), "not an object")
        .when(~has_order_id(), "missing order_id")
        .when(isnull("created_at"), "bad created_at")
        .when(isnull("quantity"), "bad quantity")
        .when(isnull("total") | ~is_finite("total"), "bad total")
        .when(parse_truncated_integer(col("customer_id")).isNull(), "bad customer_id")
    )
    return with_columns_once(orders, reason=reason)


def encode_orders(orders: DataFrame) -> DataFrame:
    """Serialize each order to a JSON `payload`. Fields may be typed or raw strings.

    JSON has no NaN or infinity, so such amounts are sent as null.
    """
    dtypes = dict(orders.dtypes)
    fields = (
        finite_or_null(name).alias(name) if dtypes[name] == "double" else name
        for name in WIRE_FIELDS
    )
    return orders.withColumn("payload", json_text.json_object(*fields))


def _with_fast_path_members(messages: DataFrame) -> DataFrame:
    object_body = expr("string(substr(payload, 2, length(payload) - 2))")
    is_fast_path = col("payload").cast("string").rlike(_FAST_PATH_PAYLOAD_PATTERN)
    return messages.withColumn(
        "plain_members", when(is_fast_path, split(object_body, ","))
    )


def _parse_payload(object_type: str) -> Column:
    """Parse the payload with numbers quoted, and also unquoted if it may have a nested object."""
    text = json_text.nan_as_null(json_text.decode_utf8("payload"))
    may_be_nested = locate("{", json_text.decode_utf8("payload"), 2) > 0
    variants = [
        json_text.quote_numbers(text, WIRE_FIELDS),
        when(may_be_nested, text).otherwise("null"),
    ]
    return json_text.parse_framed("payload", variants, object_type)


def _flatten_fields(parsed: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Extract the wire fields from the fast-path `members`, falling back to the parsed `object`."""
    tokens = (
        f"""ltrim(substr(ltrim(members[{index}]), length('"{name}":') + 1)) AS {name}"""
        for index, name in enumerate(WIRE_FIELDS)
    )
    values = (
        f"""CASE WHEN substr(sent.{name}, 1, 1) IN ('{{', '[') THEN sent.{name}
                 WHEN members IS NULL THEN object.{name}
                 WHEN {name} NOT IN ('null', 'NaN') THEN replace({name}, '"') END AS {name}"""
        for name in WIRE_FIELDS
    )
    is_object = "members IS NOT NULL OR object IS NOT NULL AS is_object"
    return parsed.selectExpr("*", *tokens).selectExpr(
        *passthrough_columns, is_object, *values
    )
