"""Log lines made of key=value pairs, such as `level=error msg="invalid id" err=EOF`.

Every repetition in the patterns is possessive, so lines of any length match in linear time and
constant stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    substring,
    when,
)

_KEY = r'[^ ="]++'
_VALUE = r'(?:"(?:[^"\\]++|\\.)*+"|[^ "]*+)'
_PAIR = f"{_KEY}={_VALUE}"
_NEXT_PAIR = rf"(?s)\G({_KEY})=({_VALUE}) ?"
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}


def is_key_value_line(line: Column) -> Column:
    """Check whether the whole line is one or more key=value pairs separated by single spaces."""
    return line.rlike(rf"(?s)\A{_PAIR}(?: {_PAIR})*+\z")


def extract_keys(line: Column) -> Column:
    """Extract the keys from a valid line, in order."""
    return regexp_extract_all(line, lit(_NEXT_PAIR), 1)


def extract_values(line: Column) -> Column:
    """Extract the raw values from a valid line, in order."""
    return regexp_extract_all(line, lit(_NEXT_PAIR), 2)


def last_value(keys: Column, values: Column, key: str) -> Column:
    """Return the raw value for the last occurrence of `key`, or null if it is absent."""
    position_from_end = array_position(reverse(keys), key).cast("int")
    return get(values, size(values) - position_from_end)


def unquote(value: Column) -> Column:
    """Unquote and unescape a double-quoted value, leaving unquoted values unchanged."""
    inner = substring(value, 2, length(value) - 2)
    unescaped = inner
    for letter, control_char in _CONTROL_ESCAPES.items():
        escape_pattern = rf"\G((?:[^\\]++|\\[^{letter}])*+)\\{letter}"
        unescaped = regexp_replace(unescaped, escape_pattern, f"$1{control_char}")
    unescaped = regexp_replace(unescaped, r"(?s)\\(.)", "$1")
    unquoted = when(value.contains("\\"), unescaped).otherwise(inner)
    return when(value.startswith('"'), unquoted).otherwise(value)
