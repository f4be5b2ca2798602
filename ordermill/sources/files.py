"""Readers for text and CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from ordermill.functions.times import parse_timestamp
from ordermill.plans.joins import join_lookup
from ordermill.plans.reuse import materialize
from ordermill.sources.folders import create_file_stream_reader


def read_lines(spark: SparkSession, path: str, file_format: str = "text") -> DataFrame:
    """Read text files or a table of lines as `file_name`, `line_no` (1-based) and `line`."""
    if file_format == "text":
        return number_lines(_with_file_metadata(spark.read.text(path)))
    return spark.read.format(file_format).load(path)


def stream_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files that are complete on arrival, setting `logged_at` to the processing time.

    Rows have a `file_name` but no `line_no`; call `number_lines` on each micro-batch to add it.
    """
    lines = _with_file_metadata(
        create_file_stream_reader(spark, files_per_batch).text(folder)
    )
    return lines.withColumn("logged_at", current_timestamp())


def number_lines(lines: DataFrame) -> DataFrame:
    """Add `line_no` to each line. The input must contain whole files in their original read order.

    Each task numbers its own file block, then the line counts of preceding blocks are added.
    """
    block_keys = ["file_name", "block_start"]
    indexed_lines = materialize(
        lines.withColumn("serial", monotonically_increasing_id())
    )
    block_stats = indexed_lines.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = block_stats.select(
        *block_keys, (last_line_no - col("last_serial")).alias("shift")
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    lines_with_offsets = join_lookup(indexed_lines, offsets, block_keys, ["serial"])
    return lines_with_offsets.select(
        "file_name", line_no, *lines.drop(*block_keys).columns
    )


def read_customers(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read customers from a table or from CSV files with headers. Columns may be in any order.

    Only `customer_id`, `source` and `state` are required. The id is cast to string so that one
    malformed id can't change how the others are matched.
    """
    reader = spark.read.format(file_format)
    if file_format == "csv":
        reader = reader.options(header=True, escape='"', enforceSchema=False)
    records = reader.load(path)

    dtypes = dict(records.dtypes)
    conformed_columns = {"customer_id": col("customer_id").cast("string")}
    for name, dtype in (("full_name", "string"), ("created_at", "timestamp")):
        if name not in dtypes:
            conformed_columns[name] = lit(None).cast(dtype)
    if dtypes.get("created_at") == "string":
        conformed_columns["created_at"] = parse_timestamp(col("created_at"))
    return records.withColumns(conformed_columns)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
    )
