"""Fixed-point amounts that can be added to and retracted from a sum without rounding error.

Subtracting a double from a floating-point sum doesn't restore the previous sum, and one mistyped
total of 1e20 permanently loses cent precision. To avoid this, every finite double is bucketed by
magnitude into a `band` and scaled to an integer number of `units`. Units sum exactly within a
band. Only the final per-band sums are converted back to doubles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    log10,
    nullif,
    split_part,
    zeroifnull,
)

from ordermill.functions.numbers import finite_or_zero

UNITS_TYPE = "decimal(38,0)"

# A scaled amount has at most 26 digits, so 1e12 amounts can be summed without overflow.
_DIGITS_PER_BAND = 8
_DOUBLE_PRECISION_DIGITS = 18
# Band 0 starts at one cent so that it covers all typical amounts.
_FIRST_EXPONENT = -2


def with_fixed_point_units(df: DataFrame, amount_col: str) -> DataFrame:
    """Add `band` and `units` for a double column, treating null and non-finite values as zero."""
    value = finite_or_zero(amount_col)
    band = zeroifnull(floor((log10(F.abs(value)) - _FIRST_EXPONENT) / _DIGITS_PER_BAND))
    mantissa, exponent = (
        split_part(value.cast("string"), lit("E"), lit(n)) for n in (1, 2)
    )
    shift = zeroifnull(nullif(exponent, lit("")).cast("int")) - _unit_exponent()
    units = concat_ws("E", mantissa, shift).cast(UNITS_TYPE)
    return df.withColumn("band", band.cast("int")).withColumn("units", units)


def to_double(units: Column | str) -> Column:
    """Convert fixed-point units in the row's `band` to the nearest double."""
    return concat_ws("E", units, _unit_exponent()).cast("double")


def _unit_exponent() -> Column:
    return col("band") * _DIGITS_PER_BAND + (_FIRST_EXPONENT - _DOUBLE_PRECISION_DIGITS)
