"""Parse web server logs into requests and compute traffic and latency metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    split,
    struct,
    substring_index,
    try_divide,
    try_element_at,
    when,
)

from ordermill.functions.times import (
    HOUR,
    ISO_DATE,
    MINUTE,
    SECOND,
    truncate_timestamp,
    micros_between,
    add_micros,
)
from ordermill.plans.ranking import compute_exact_percentiles
from ordermill.plans.reuse import materialize, with_columns_once
from ordermill.schemas import LINE_POSITION_COLUMNS

REQUEST_COLUMNS = (
    *LINE_POSITION_COLUMNS,
    "ts",
    "level",
    "method",
    "url",
    "status",
    "duration_ms",
)
LATENCY_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}

# For example: 2025-03-10T12:00:01.25+00:00 level=info method=GET url=/ status=200 duration=87ms
_LINE_PATTERN = (
    rf"\A{ISO_DATE}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?[+-]\d\d:\d\d"
    r" level=[^ ]++ method=[^ ]++ url=[^ ]++ status=\d{3} duration=\d{1,12}ms\z"
)
# An approximate percentile's rank error is at most the request count divided by this value.
_APPROX_PERCENTILE_ACCURACY = 2000


def parse_access_logs(lines: DataFrame) -> DataFrame:
    """Add request fields to each line, batch or streaming; `ts` is null for invalid lines."""
    words = when(col("line").rlike(_LINE_PATTERN), split("line", " "))
    tokenised = lines.withColumn("words", words)
    return with_columns_once(
        tokenised, ts=get("words", 0).try_cast("timestamp")
    ).selectExpr(
        *lines.columns,
        "ts",
        "substr(words[1], length('level=') + 1) AS level",
        "substr(words[2], length('method=') + 1) AS method",
        "substr(words[3], length('url=') + 1) AS url",
        "cast(substr(words[4], length('status=') + 1) AS int) AS status",
        "cast(replace(substr(words[5], length('duration=') + 1), 'ms') AS bigint) AS duration_ms",
    )


def valid_requests(lines: DataFrame) -> DataFrame:
    """Return one typed request per valid line. Identical lines are not deduplicated."""
    return parse_access_logs(lines).filter(isnotnull("ts")).select(*REQUEST_COLUMNS)


def request_counts() -> list[Column]:
    """Return aggregates that count `requests` and `failures` (status 500 or above)."""
    return [
        count("*").alias("requests"),
        count_if(col("status") >= 500).alias("failures"),
    ]


def failure_rate() -> Column:
    """Return the fraction of failed requests from the `request_counts` columns."""
    return col("failures") / col("requests")


def method_profile(requests: DataFrame) -> DataFrame:
    """Compute request share, failure rate, latency and throughput per method over the whole log."""
    per_method = materialize(
        requests.groupBy("method").agg(
            *request_counts(),
            avg("duration_ms").alias("mean_ms"),
            F.min("duration_ms").alias("min_ms"),
            F.max("duration_ms").alias("max_ms"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    total_requests = per_method.agg(F.sum("requests")).scalar()
    seconds = per_method.agg(
        micros_between(F.min("first_ts"), F.max("last_ts")) / SECOND
    ).scalar()
    return per_method.select(
        "method",
        "requests",
        (col("requests") / total_requests).alias("request_share"),
        failure_rate().alias("failure_share"),
        "mean_ms",
        "min_ms",
        "max_ms",
        try_divide("requests", seconds).alias("requests_per_second"),
    )


def minute_series(requests: DataFrame) -> DataFrame:
    """Return each server's metrics for all 60 minutes of every hour in which it had a request."""
    per_minute = requests.groupBy(
        "file_name", truncate_timestamp("ts", MINUTE).alias("minute")
    ).agg(
        struct(
            *request_counts(),
            avg("duration_ms").alias("mean_ms"),
            F.max("duration_ms").alias("max_ms"),
        ).alias("figures")
    )
    # The map holds at most 60 entries.
    per_hour = per_minute.groupBy(
        "file_name", truncate_timestamp("minute", HOUR).alias("hour")
    ).agg(
        map_from_entries(collect_list(struct("minute", "figures"))).alias(
            "busy_minutes"
        )
    )
    minute_start = add_micros("hour", col("offset"))
    offsets = sequence(lit(0), lit(HOUR - MINUTE), lit(MINUTE))
    return (
        per_hour.withColumn("offset", explode(offsets))
        .select(
            "file_name",
            minute_start.alias("minute_start"),
            try_element_at("busy_minutes", minute_start).alias("figures"),
        )
        .select("file_name", "minute_start", "figures.*")
        .fillna({"requests": 0, "failures": 0})
    )


def latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and the maximum latency per method and path."""
    with_path = requests.withColumn("url_path", substring_index("url", "?", 1))
    percentiles = {**LATENCY_PERCENTILES, "max_ms": 100}
    return compute_exact_percentiles(
        with_path, ["method", "url_path"], "duration_ms", percentiles, "requests"
    )


def estimate_hourly_latency(requests: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per hour and method, using mergeable sketches."""
    fractions = [percent / 100 for percent in LATENCY_PERCENTILES.values()]
    estimates = percentile_approx("duration_ms", fractions, _APPROX_PERCENTILE_ACCURACY)
    return requests.groupBy(
        truncate_timestamp("ts", HOUR).alias("hour_start"), "method"
    ).agg(
        count("*").alias("requests"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(LATENCY_PERCENTILES)
        ),
    )
