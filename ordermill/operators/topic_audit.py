"""Audits of the order topic: field quality, schema drift, offsets, lateness and hot keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    max_by,
    min_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from ordermill.functions.numbers import (
    is_finite,
    parse_amount,
    sum_finite,
    parse_truncated_integer,
)
from ordermill.functions.text import is_missing
from ordermill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    micros_between,
    parse_timestamp,
    utc_date,
)
from ordermill.operators.customers import with_customer_number
from ordermill.operators.orders import parse_order_json, with_field_names
from ordermill.plans.reuse import materialize
from ordermill.schemas import AMOUNT_FIELDS, WIRE_FIELDS

# Inclusive upper bound of each delay band, in microseconds.
DELAY_BANDS = {"early": -1, "minute": MINUTE, "hour": HOUR, "day": DAY}

# Offset ranges are merged within blocks of 2**12, then blocks of 2**36, and finally the whole
# topic partition, which bounds the number of rows any single task has to sort.
_OFFSET_BLOCK_BITS = (12, 36)

# A frequent-items sketch of this size has an error below 0.1% of the message count.
_MAX_TRACKED_KEYS = 3000
_SKETCH_MERGE_TASKS = 256


def profile_field_quality(messages: DataFrame) -> DataFrame:
    """Count missing, unusable and usable values per day and wire field in JSON object messages."""
    parsed = parse_order_json(messages).filter("is_object")
    per_day = parsed.groupBy(utc_date("msg_time").alias("msg_date")).agg(
        count("*").alias("messages"),
        array(
            *(
                struct(
                    lit(name).alias("field_name"),
                    count_if(is_missing(col(name))).alias("missing_count"),
                    count_if(_is_usable(name)).alias("usable_count"),
                )
                for name in WIRE_FIELDS
            )
        ).alias("counts"),
    )
    unusable_count = col("messages") - col("missing_count") - col("usable_count")
    return per_day.select("*", inline("counts")).select(
        "msg_date",
        "field_name",
        "missing_count",
        unusable_count.alias("unusable_count"),
        "usable_count",
    )


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each top-level field's frequency and first and last seen times in JSON object messages."""
    per_schema = materialize(
        with_field_names(messages)
        .filter(isnotnull("field_names"))
        .groupBy("field_names")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    object_count = per_schema.agg(F.sum("messages")).scalar()
    per_field = (
        per_schema.withColumn("field_name", explode("field_names"))
        .groupBy("field_name")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return per_field.select(
        "field_name",
        col("field_name").isin(*WIRE_FIELDS).alias("in_schema"),
        "message_count",
        (col("message_count") / object_count).alias("message_share"),
        "first_seen",
        "last_seen",
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report message volume, offset gaps and out-of-order timestamps per topic partition.

    Each message starts as a single-offset range, and adjacent ranges are merged hierarchically.
    """
    offset_ranges = messages.select(
        "msg_partition",
        lit(1).alias("message_count"),
        coalesce(length("payload"), lit(0)).alias("payload_bytes"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        *(
            lit(0).alias(name)
            for name in ("gap_count", "missing_offsets", "time_reversals")
        ),
        col("msg_time").alias("first_time"),
        col("msg_time").alias("last_time"),
    )
    for bits in _OFFSET_BLOCK_BITS:
        offset_ranges = _merge_offset_ranges(
            offset_ranges.withColumn("block", shiftright("first_offset", bits)), "block"
        )
    return _merge_offset_ranges(offset_ranges).drop("first_time", "last_time")


def profile_lateness(orders: DataFrame) -> DataFrame:
    """Aggregate messages and sales per day, bucketed by the delay from `created_at` to `msg_time`."""
    delay = micros_between("created_at", "msg_time")
    band = when(isnull("created_at"), "undated")
    for name, max_delay in DELAY_BANDS.items():
        band = band.when(delay <= max_delay, name)
    per_band = orders.groupBy(
        utc_date("msg_time").alias("msg_date"),
        band.otherwise("longer").alias("delay_band"),
    ).agg(count("*").alias("message_count"), sum_finite("total").alias("sales_amount"))
    share = col("message_count") / F.sum("message_count").over(
        Window.partitionBy("msg_date")
    )
    return per_band.select(
        "msg_date",
        "delay_band",
        "message_count",
        share.alias("day_share"),
        "sales_amount",
    )


def hot_keys(messages: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the customers and products whose estimated share of messages is at least `min_share`.

    Fixed-size sketches are built in one pass, so shuffle size doesn't grow with key cardinality. The
    default leaves enough error margin to include keys above 1% and exclude keys below 0.5%.
    """
    keyed = with_customer_number(parse_order_json(messages)).select(
        col("customer_number").cast("string").alias("customer"),
        col("product_id").alias("product"),
        (spark_partition_id() % _SKETCH_MERGE_TASKS).alias("merge_task"),
    )
    kinds = ("customer", "product")
    sketches = keyed.groupBy("merge_task").agg(
        count("*").alias("messages"),
        *(
            expr(f"approx_top_k_accumulate({kind}, {_MAX_TRACKED_KEYS}) AS {kind}")
            for kind in kinds
        ),
    )
    per_kind = (
        sketches.unpivot("messages", list(kinds), "key_kind", "sketch")
        .groupBy("key_kind")
        .agg(
            F.sum("messages").alias("messages"),
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS}) AS sketch"),
        )
    )
    estimates = per_kind.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_KEYS}))"
    )
    is_hot = isnotnull("item") & (col("count") >= col("messages") * min_share)
    return estimates.filter(is_hot).select(
        "key_kind",
        col("item").alias("key_value"),
        col("count").alias("approx_messages"),
    )


def _is_usable(field: str) -> Column:
    raw_value = col(field)
    if field in AMOUNT_FIELDS:
        return is_finite(parse_amount(raw_value))
    if field == "created_at":
        return parse_timestamp(raw_value).isNotNull()
    if field == "quantity":
        return parse_truncated_integer(raw_value, "int").isNotNull()
    if field == "customer_id":
        return parse_truncated_integer(raw_value).isNotNull()
    return raw_value != ""


def _merge_offset_ranges(offset_ranges: DataFrame, *block_columns: str) -> DataFrame:
    offset_window = Window.partitionBy("msg_partition", *block_columns).orderBy(
        "first_offset"
    )
    gap_size = col("first_offset") - lag("last_offset").over(offset_window) - 1
    ranges_with_gaps = offset_ranges.withColumns(
        {
            "skipped": coalesce(gap_size, lit(0)),
            "time_falls": col("first_time") < lag("last_time").over(offset_window),
        }
    )
    return ranges_with_gaps.groupBy("msg_partition", *block_columns).agg(
        F.sum("message_count").alias("message_count"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum("gap_count") + count_if(col("skipped") > 0)).alias("gap_count"),
        (F.sum("missing_offsets") + F.sum("skipped")).alias("missing_offsets"),
        (F.sum("time_reversals") + count_if("time_falls")).alias("time_reversals"),
        min_by("first_time", "first_offset").alias("first_time"),
        max_by("last_time", "last_offset").alias("last_time"),
    )
