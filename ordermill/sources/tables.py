"""Read Parquet tables stored as `<name>.parquet` in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.schemas import INPUT_TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores to parallelize parsing.

    The shuffle is skipped if there are already at least half as many partitions as cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores / 2 else df
    )
