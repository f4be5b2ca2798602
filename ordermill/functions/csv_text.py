"""Validate CSV lines and split them into fields.

`from_csv` silently repairs unclosed quotes, which would let a malformed line be published as an
order, so lines are matched with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# A quoted field with inner quotes doubled, or an unquoted field that doesn't start with a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def has_field_count(line: Column, count: int) -> Column:
    """Check whether the line consists of exactly `count` well-formed fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}+\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    inner = substring(field, 2, length(field) - 2)
    unquoted = when(field.startswith('"'), replace(inner, lit('""'), lit('"')))
    return when(~field.isin("", '""'), unquoted.otherwise(field))
