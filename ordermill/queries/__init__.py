"""Entry points for all jobs and reports: `query(spark, data_dir)` returns a result DataFrame.

`data_dir` holds the input tables, each as `<name>.parquet`. A query that runs a job writes that
job's outputs to a new directory under `spark.checkpoint.dir`. A streaming query replays its tables
in several micro-batches and returns once all available input has been processed.
"""
