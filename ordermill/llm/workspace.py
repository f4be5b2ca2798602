"""Temporary storage for the intermediate tables of multi-pass operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.reuse import scratch_dir
from ordermill.session import session_settings

Store = Callable[[DataFrame], DataFrame]

# A pass's shuffle files aren't read again once it is stored, so free the disk for the next pass.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to the shared scratch directory and reads it back.

    The tables survive executor loss but are deleted when the `with` block exits, so the operator's
    result must be stored elsewhere before then.
    """
    with scratch_dir(spark, purpose) as directory, session_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):

        def store(df: DataFrame) -> DataFrame:
            path = f"{directory}/{uuid.uuid4().hex}"
            df.write.option("compression", "zstd").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store
