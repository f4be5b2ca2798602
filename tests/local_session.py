"""Spark session settings for small inputs in local mode, where fixed overhead dominates runtime."""

import sys

_JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:MetaspaceSize=512m",
    # Hadoop runs a shell command for every local file that it writes.
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)

SMALL_DATA_SETTINGS = {
    "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
    "spark.driver.memory": "4g",
    # Each sort and aggregation in every task zeroes a memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "1m",
    # Write one shuffle file per task instead of one per task and partition.
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}
