"""Parse numeric strings and aggregate amounts that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, substring_index, when

_DECIMAL = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
_PADDED_DECIMAL = rf"\A\s*+{_DECIMAL}\s*+\z"
_LEADING_DECIMAL_POINT = r"\A\s*+[+-]?\."
_PADDED_AMOUNT = rf"\A\s*+(?:{_DECIMAL}(?:[eE][+-]?\d++)?|NaN|-?Infinity)\s*+\z"
_INTEGER = r"\A[+-]?\d++\z"


def parse_truncated_integer(text: Column, kind: str = "bigint") -> Column:
    """Parse a decimal and truncate it to an integer: '7', ' 007 ', '7.0' and '7.9' all return 7.

    Exporters write integers as '7.0' when a column has missing values. Returns null for scientific
    notation, non-numeric text and values that overflow the target type `kind`.
    """
    integer_part = substring_index(text, ".", 1).try_cast(kind)
    implicit_zero = when(text.rlike(_LEADING_DECIMAL_POINT), 0)
    return when(text.rlike(_PADDED_DECIMAL), coalesce(integer_part, implicit_zero))


def parse_strict_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if padded or fractional."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse a decimal (exponent optional), NaN or infinity as a double; otherwise return null."""
    return when(text.rlike(_PADDED_AMOUNT), text.try_cast("double"))


def is_finite(amount: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null input."""
    return F.abs(amount) < math.inf


def finite_or_null(amount_col: str) -> Column:
    """Return the amount if it is finite, otherwise null."""
    return when(is_finite(amount_col), col(amount_col))


def finite_or_zero(amount_col: str) -> Column:
    """Return the amount if it is finite, otherwise 0."""
    return finite_or_null(amount_col).otherwise(0.0)


def sum_finite(amount_col: str) -> Column:
    """Sum the amounts, treating null and non-finite values as 0."""
    return F.sum(finite_or_zero(amount_col))
