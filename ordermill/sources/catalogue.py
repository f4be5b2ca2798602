"""Lossless export and import of the product catalogue as CSV files with headers."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.functions.times import ISO_INSTANT_OPTIONS
from ordermill.schemas import PRODUCT_SCHEMA

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_catalogue(products: DataFrame, path: str) -> None:
    """Write the catalogue to a new directory. Nulls are empty fields and empty strings are `""`."""
    columns = StructType.fromDDL(PRODUCT_SCHEMA).names
    writer = products.select(*columns).write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.options(**_CSV_OPTIONS, **ISO_INSTANT_OPTIONS).csv(path)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue with an explicit schema; inference would strip an EAN's leading zeros."""
    # Spark reads `""` as null unless `nullValue` is overridden. Empty fields are still null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(PRODUCT_SCHEMA).options(**_CSV_OPTIONS)
    return reader.options(multiLine=True, nullValue=null_sentinel, timeZone="UTC").csv(
        path
    )
