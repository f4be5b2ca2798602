"""Customer join keys, deduplication and upserts from CSV exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
)

from ordermill.functions.numbers import parse_truncated_integer
from ordermill.functions.times import parse_timestamp
from ordermill.operators.csv_lines import parse_lines
from ordermill.plans.reuse import with_columns_once
from ordermill.schemas import (
    CUSTOMER_DETAIL_COLUMNS,
    CUSTOMER_FILE_FIELDS,
    LINE_POSITION_COLUMNS,
    SALES_GROUP_COLUMNS,
)


def with_customer_number(df: DataFrame) -> DataFrame:
    """Add `customer_number`, normalizing '7', '7.0' and '007' to 7; null for ids like 'guest'."""
    return with_columns_once(
        df, customer_number=parse_truncated_integer(col("customer_id"))
    )


def filter_valid_customer_numbers(df: DataFrame) -> DataFrame:
    """Add `customer_number` to orders or customers and drop the rows where it is null."""
    return with_customer_number(df).filter(isnotnull("customer_number"))


def get_customer_groups(customers: DataFrame) -> DataFrame:
    """Count the records per customer and sales group as `listings`.

    An order counts once per customer record. Weighting by this count gives the same sums as
    joining to the raw records, without the join fan-out.
    """
    return get_customer_groups_by_key(customers, "number").withColumnRenamed(
        "customer_key", "customer_number"
    )


def with_customer_key(df: DataFrame, match_mode: str) -> DataFrame:
    """Add `customer_key`, the join key between orders and customers; null for an unusable id.

    With `match_mode` 'number' the key is the customer number. With 'text' it is the raw id, for
    shops whose ids look like 'C-17'.
    """
    customer_id = col("customer_id")
    key_exprs = {
        "number": parse_truncated_integer(customer_id),
        "text": nullif(customer_id, lit("")),
    }
    if match_mode not in key_exprs:
        raise ValueError(
            f"customer ids can be matched by {' or '.join(key_exprs)}, not by {match_mode}"
        )
    return with_columns_once(df, customer_key=key_exprs[match_mode])


def get_customer_groups_by_key(customers: DataFrame, match_mode: str) -> DataFrame:
    """Count the records per `customer_key` and sales group; see `get_customer_groups`."""
    keyed = with_customer_key(customers, match_mode).filter(isnotnull("customer_key"))
    return keyed.groupBy("customer_key", *SALES_GROUP_COLUMNS).agg(
        count("*").alias("listings")
    )


def parse_customer_exports(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines of customer CSV exports into typed rows, keeping line positions."""
    parsed = with_customer_number(parse_lines(lines, CUSTOMER_FILE_FIELDS))
    typed = parsed.withColumn("created_at", parse_timestamp(col("created_at")))
    return typed.select(
        *LINE_POSITION_COLUMNS,
        "customer_id",
        "customer_number",
        *CUSTOMER_DETAIL_COLUMNS,
    )


def get_latest_export_records(exports: DataFrame) -> DataFrame:
    """Return the last record for each customer number from the latest export containing it."""
    latest = max_by(struct(*CUSTOMER_DETAIL_COLUMNS), struct(*LINE_POSITION_COLUMNS))
    per_customer = exports.filter(isnotnull("customer_number")).groupBy(
        "customer_number"
    )
    return per_customer.agg(latest.alias("latest")).select(
        "customer_number", "latest.*"
    )


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep the latest sign-up per customer number, breaking ties by source, state and name."""
    dedup_window = Window.partitionBy("customer_number").orderBy(
        desc_nulls_last("created_at"),
        *map(asc_nulls_last, ("source", "state", "full_name")),
    )
    # Spark applies the row number limit before the shuffle, which reduces skew from hot keys.
    ranked = filter_valid_customer_numbers(customers).withColumn(
        "choice", row_number().over(dedup_window)
    )
    return ranked.filter(col("choice") == 1).select(
        "customer_number", *CUSTOMER_DETAIL_COLUMNS
    )


def upsert_customers(customers: DataFrame, exports: DataFrame) -> DataFrame:
    """Upsert the latest export records into `customers`, returning one row per customer."""
    updates = get_latest_export_records(exports)
    unchanged = deduplicate_customers(customers).join(
        updates, "customer_number", "anti"
    )
    return updates.unionByName(unchanged)
