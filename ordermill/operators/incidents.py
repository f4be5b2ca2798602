"""Detection of outages and log gaps from the site's valid requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from ordermill.functions.times import (
    MINUTE,
    SECOND,
    truncate_timestamp,
    micros_between,
    add_micros,
)
from ordermill.operators.access_logs import failure_rate, request_counts
from ordermill.plans.joins import join_lookup
from ordermill.plans.reuse import materialize
from ordermill.plans.sequences import Sequences, row_number, running_sum
from ordermill.schemas import LINE_POSITION_COLUMNS


def detect_outages(requests: DataFrame, failure_threshold: float = 0.25) -> DataFrame:
    """Find runs of consecutive minutes that each have a failure rate above `failure_threshold`."""
    failing_minutes = (
        requests.groupBy(truncate_timestamp("ts", MINUTE).alias("minute"))
        .agg(*request_counts())
        .filter(failure_rate() > failure_threshold)
    )
    numbered = (
        Sequences.of(failing_minutes, [], ["minute"])
        .with_columns(position=row_number())
        .rows
    )
    # Gaps and islands: the minute minus its row number is constant within a consecutive run.
    run_key = add_micros("minute", -col("position") * MINUTE)
    return (
        numbered.groupBy(run_key.alias("run"))
        .agg(
            F.min("minute").alias("period_start"),
            add_micros(F.max("minute"), MINUTE).alias("period_end"),
            count("*").alias("minute_count"),
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failures"),
            F.max(failure_rate()).alias("peak_failure_share"),
        )
        .drop("run")
    )


def build_incident_reports(
    requests: DataFrame, responses: DataFrame, errors: DataFrame
) -> DataFrame:
    """Summarize the backend `responses` and link board `errors` during each outage.

    Outages span whole minutes, so both inputs are aggregated per minute to avoid a range join.
    """
    periods = materialize(detect_outages(requests))
    minute_offset = explode(sequence(lit(0), col("minute_count") - 1))
    outage_minutes = periods.withColumn("step", minute_offset).select(
        "period_start", add_micros("period_start", col("step") * MINUTE).alias("minute")
    )

    def aggregate_by_outage(
        df: DataFrame, time_col: str, key_col: str, condition: Column
    ) -> DataFrame:
        """Return row count, `condition` matches, and the top key and its matches per outage."""
        per_minute = df.groupBy(
            truncate_timestamp(time_col, MINUTE).alias("minute"), key_col
        ).agg(count("*").alias("rows"), count_if(condition).alias("counted"))
        during_outage = join_lookup(
            materialize(per_minute), outage_minutes, "minute", [key_col]
        )
        per_key = during_outage.groupBy("period_start", key_col).agg(
            F.sum("rows").alias("rows"), F.sum("counted").alias("counted")
        )
        top_key = F.min(when(col("counted") > 0, struct(-col("counted"), key_col)))[
            key_col
        ]
        aggs = F.sum("rows"), F.sum("counted"), top_key, F.max("counted")
        return per_key.groupBy("period_start").agg(*aggs)

    has_failed = isnull("status") | ~col("status").between(200, 299)
    backend_stats = aggregate_by_outage(
        responses, "received_at", "backend", has_failed
    ).toDF(
        "period_start",
        "backend_calls",
        "backend_failures",
        "worst_backend",
        "worst_failures",
    )
    error_stats = aggregate_by_outage(
        errors, "logged_at", "msg", isnotnull("msg")
    ).toDF("period_start", "error_lines", "named_lines", "top_error", "top_error_lines")
    outages = periods.select("period_start", "period_end", "requests", "failures")
    reports = outages.join(backend_stats, "period_start", "left").join(
        error_stats, "period_start", "left"
    )
    return reports.drop("worst_failures", "named_lines").fillna(0)


def detect_log_gaps(
    requests: DataFrame, threshold_micros: int = 5 * MINUTE
) -> DataFrame:
    """Find gaps between a server's requests and count other servers' requests during each gap."""
    bucket = truncate_timestamp("ts", threshold_micros).alias("bucket")
    request_times = materialize(requests.select(*LINE_POSITION_COLUMNS, "ts", bucket))
    gaps = materialize(_find_gaps(request_times, threshold_micros))
    gap_bounds = gaps.select(
        "*", explode(array("silence_start", "silence_end")).alias("ts")
    )
    running_counts = _compute_running_counts(
        request_times, exact_in=gap_bounds.select(bucket).distinct()
    )

    # A server has no requests inside its own gap, so all requests there belong to other servers.
    is_start = col("ts") == col("silence_start")
    signed_count = when(is_start, -col("through")).otherwise(
        col("through") - col("requests")
    )
    per_gap = gap_bounds.join(running_counts, "ts").groupBy(*gaps.columns)
    return per_gap.agg(F.sum(signed_count).alias("other_requests"))


def _find_gaps(request_times: DataFrame, threshold_micros: int) -> DataFrame:
    """Find gaps longer than `threshold_micros` in each log file.

    No such gap fits inside a bucket, so the window needs one row per bucket, not per request.
    """
    buckets = request_times.groupBy("file_name", "bucket").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    file_window = Window.partitionBy("file_name").orderBy("bucket")
    candidate_gaps = buckets.select(
        "file_name",
        lag("last_ts").over(file_window).alias("silence_start"),
        col("first_ts").alias("silence_end"),
    )
    duration = micros_between("silence_start", "silence_end")
    return candidate_gaps.filter(duration > threshold_micros).withColumn(
        "silence_seconds", duration / SECOND
    )


def _compute_running_counts(request_times: DataFrame, exact_in: DataFrame) -> DataFrame:
    """Count `requests` per timestamp and add the inclusive running total as `through`.

    Buckets in `exact_in` keep exact timestamps; all others are collapsed to one row each.
    """
    exact_buckets = exact_in.withColumn("is_exact", lit(True))
    flagged = join_lookup(
        request_times, exact_buckets, "bucket", LINE_POSITION_COLUMNS, "left"
    )
    timestamp = when(col("is_exact"), col("ts")).otherwise(col("bucket"))
    counts = flagged.groupBy(timestamp.alias("ts")).agg(count("*").alias("requests"))
    return (
        Sequences.of(counts, [], ["ts"])
        .with_columns(through=running_sum("requests"))
        .rows
    )
