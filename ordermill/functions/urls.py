"""URL parsing, validation, normalization and ID generation for the link board."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    substr,
    substring,
    url_decode,
    url_encode,
    when,
)

# Matches any string. The part after the scheme is opaque unless it starts with a slash.
_URL_PATTERN = (
    r"(?s)\A(?:([A-Za-z][A-Za-z0-9+.-]*+:)((?!/)[^?#]*+)?+)?+"
    r"(//[^/?#]*+)?+([^?#]*+)(\?[^#]*+)?+(#.++)?+"
)
_PART_NAMES = ("scheme", "opaque", "host", "path", "query", "fragment")

_CONTROL_BEFORE_FRAGMENT = r"\A[^#\x00-\x1f\x7f]*+[\x00-\x1f\x7f]"
# The port follows the last colon outside the userinfo and any IPv6 address.
_IPV6_ADDRESS = r"(?<=//|@)\[[^\]@]*+\]"
_BAD_PORT = r":\d*+[^:@]++\z"
_BAD_ESCAPE = r"%(?!\p{XDigit}{2})"

_NEEDS_ESCAPE = r'[ "<>\\^`{|}]|[^\x00-\x7f]'
# Percent-encoded forms of the characters matched by _NEEDS_ESCAPE.
_WANTED_ESCAPE = r"%(20|22|3C|3E|5C|5E|60|7B|7C|7D|[89A-F]\p{XDigit})"


def split_url(url: Column) -> Column:
    """Split a URL into a struct of components.

    Components keep their delimiters (':', '//', '?', '#'). Missing components are empty strings.
    """
    return struct(
        *(
            regexp_extract(url, _URL_PATTERN, group).alias(name)
            for group, name in enumerate(_PART_NAMES, start=1)
        )
    )


def is_invalid_url(url: Column, parts: Column) -> Column:
    """Check whether a URL is invalid, given its `parts` from `split_url`."""
    return (
        url.rlike(_CONTROL_BEFORE_FRAGMENT)
        | ((parts["scheme"] == "") & parts["path"].rlike(r"\A[^/:]*+:"))
        | parts["host"].rlike("[ %]")
        | regexp_replace(parts["host"], _IPV6_ADDRESS, "").rlike(_BAD_PORT)
        | parts["path"].rlike(_BAD_ESCAPE)
        | parts["fragment"].rlike(_BAD_ESCAPE)
    )


def normal_url(parts: Column) -> Column:
    """Rebuild a valid URL from its components, keeping an https scheme and otherwise using http."""
    has_location = (
        (parts["scheme"] == "") | (parts["host"] != "") | (parts["path"] != "")
    )
    location = concat(lit("//"), substr(parts["host"], lit(3)), parts["path"])
    return concat(
        when(parts["scheme"].rlike(r"(?i)\Ahttps:"), "https:").otherwise("http:"),
        when(has_location, _escape(location)).otherwise(parts["opaque"]),
        parts["query"],
        _escape(parts["fragment"]),
    )


def link_id(url: Column) -> Column:
    """Compute the link ID (0 to 65535) from the first two bytes of the URL's SHA-1 hash."""
    return conv(substring(sha1(url), 1, 4), 16, 10).cast("bigint")


def _escape(text: Column) -> Column:
    """Percent-encode only spaces, non-ASCII characters and unsafe punctuation.

    Encodes the whole string, double-encodes the escape sequences to keep, then decodes once.
    """
    encoded = replace(url_encode(text), lit("+"), lit("%20"))
    selectively_encoded = url_decode(regexp_replace(encoded, _WANTED_ESCAPE, "%25$1"))
    return when(text.rlike(_NEEDS_ESCAPE), selectively_encoded).otherwise(text)
