"""Validation and parsing of numbered lines from CSV files with a header row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from ordermill.functions.csv_text import unquote_field, has_field_count, split_fields
from ordermill.plans.reuse import with_columns_once
from ordermill.schemas import LINE_POSITION_COLUMNS


def validate_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop headers and empty lines, and add an `is_well_formed` flag."""
    data_lines = lines.filter((col("line_no") != 1) & (col("line") != ""))
    return data_lines.withColumn(
        "is_well_formed", has_field_count(col("line"), len(fields))
    )


def parse_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse well-formed data lines into string columns (null if empty), keeping line positions."""
    well_formed = validate_lines(lines, fields).filter("is_well_formed")
    tokenized = with_columns_once(well_formed, cells=split_fields(col("line")))
    values = (
        unquote_field(get("cells", index)).alias(name)
        for index, name in enumerate(fields)
    )
    return tokenized.select(*LINE_POSITION_COLUMNS, *values)


def get_malformed_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the data lines with the wrong number of fields or an unclosed quote."""
    return (
        validate_lines(lines, fields)
        .filter("NOT is_well_formed")
        .drop("is_well_formed")
    )
