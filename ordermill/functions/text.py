"""Whitespace trimming and null-or-empty checks for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit

ASCII_WHITE_SPACE = "\t\n\v\f\r "
# Every character with the Unicode White_Space property.
UNICODE_WHITE_SPACE = (
    ASCII_WHITE_SPACE
    + "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_ascii(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace. Spark's built-in `trim` removes only spaces."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def trim_unicode(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(UNICODE_WHITE_SPACE))


def is_missing(text: Column) -> Column:
    """Check whether a string is null or empty. The result is never null."""
    return coalesce(text == "", lit(True))
