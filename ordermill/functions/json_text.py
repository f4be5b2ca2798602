"""Strict parsing and null-preserving serialization of JSON objects."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    from_json,
    get,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)

from ordermill.functions.times import ISO_INSTANT_OPTIONS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_UP_TO_BARE_NAN = r'(?s)\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_SENTINEL_NAME = "frame_mark"
SENTINEL_FIELD = f"{_SENTINEL_NAME}: string"


def decode_utf8(payload_col: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(col(payload_col).cast("string"))


def nan_as_null(text: Column) -> Column:
    """Replace unquoted NaN, which DataFrame exporters write for missing values, with JSON null."""
    return regexp_replace(text, _UP_TO_BARE_NAN, "$1null")


def quote_numbers(text: Column, field_names: Sequence[str]) -> Column:
    """Quote numeric values in the given fields to preserve their original formatting.

    Spark would otherwise read 12345678.0 into a string as '1.2345678E7'. Matching fields in
    nested objects are quoted too.
    """
    field_pattern = "|".join(map(re.escape, field_names))
    return regexp_replace(
        text, rf'("(?:{field_pattern})"\s*+:\s*+)({NUMBER_PATTERN})', '$1"$2"'
    )


def parse_framed(
    payload_col: str, variants: Sequence[Column], object_type: str
) -> Column:
    """Parse text variants of a payload as JSON objects; unpack with `extract_framed_object`.

    `from_json` stops after the first value and ignores trailing content. To detect this, the
    variants are parsed as one array, delimited by sentinels containing the payload's hash. A
    payload can't contain its own hash, so the sentinels appear at the expected indices only if each
    variant is exactly one value. `object_type` must be a map, or a struct with `SENTINEL_FIELD`.
    """
    digest = md5(payload_col)
    sentinel = concat(lit(f'{{"{_SENTINEL_NAME}":"'), digest, lit('"}'))
    items = (concat(lit(","), text, lit(",")) for text in variants)
    framed = call_function("concat_ws", sentinel, lit('{"items":['), *items, lit("]}"))
    parsed = from_json(
        framed, f"items array<{object_type}>, fault string", _STRICT_JSON_OPTIONS
    )
    return struct(parsed.alias("parsed"), digest.alias("digest"))


def extract_framed_object(
    frame: Column, num_variants: int = 1, index: int = 0
) -> Column:
    """Extract the object at `index` from a `parse_framed` result.

    Returns null unless every variant is exactly one complete object that matches the schema.
    """
    items = frame["parsed"]["items"]
    is_valid = frame["parsed"]["fault"].isNull() & (size(items) == 2 * num_variants + 1)
    for sentinel_index in range(0, 2 * num_variants + 1, 2):
        is_valid &= get(items, sentinel_index)[_SENTINEL_NAME] == frame["digest"]
    return when(is_valid, get(items, 2 * index + 1))


def json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, preserving field order and nulls."""
    return to_json(
        struct(*fields), {"ignoreNullFields": "false", **ISO_INSTANT_OPTIONS}
    )
