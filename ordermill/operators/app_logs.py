"""Parse the link board's application logs, whose lines are key=value pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, transform, when

from ordermill.functions.key_values import (
    is_key_value_line,
    extract_keys,
    last_value,
    unquote,
    extract_values,
)
from ordermill.plans.reuse import with_columns_once

EVENT_KEYS = ("level", "msg", "status", "url", "err", "body")


def parse_app_logs(lines: DataFrame, keys: tuple[str, ...] = EVENT_KEYS) -> DataFrame:
    """Add `is_valid` and the string values of the given keys to each line, batch or streaming.

    A missing key is null, and a duplicate key takes its last value.
    """
    line = col("line")
    tokenised = lines.withColumns(
        {"keys": extract_keys(line), "values": extract_values(line)}
    )
    raw_values = array(*(last_value(col("keys"), col("values"), key) for key in keys))
    parsed = with_columns_once(
        tokenised.withColumn("wanted", raw_values),
        is_valid=is_key_value_line(line),
        texts=transform("wanted", unquote),
    )
    values = (get("texts", index).alias(key) for index, key in enumerate(keys))
    return parsed.select(*lines.columns, "is_valid", *values)


def parse_events(lines: DataFrame) -> DataFrame:
    """Apply `parse_app_logs` and cast `status` to an integer, or null if it isn't three digits."""
    status = when(col("status").rlike(r"\A\d{3}\z"), col("status").try_cast("int"))
    return parse_app_logs(lines).withColumn("status", status)


def error_events(lines: DataFrame) -> DataFrame:
    """Return the valid lines whose level is 'error' (case-insensitive), with their `msg`."""
    parsed = parse_app_logs(lines, ("level", "msg"))
    return parsed.filter(col("is_valid") & col("level").rlike(r"(?i)\Aerror\z"))
