"""Writer ownership checks, so one writer's batch 0 is never mistaken for another writer's retry."""

from pyspark.sql import SparkSession

from ordermill.sources import folders

BATCH_WRITER_ID = "job"


class BatchOrderError(RuntimeError):
    """Raised when writing a batch older than the table's latest batch."""

    def __init__(self, table: str, batch_id: int):
        super().__init__(
            f"{table} is past batch {batch_id}; a new checkpoint needs a new table"
        )


class WriterConflictError(RuntimeError):
    """Raised when writing a batch to a table owned by another writer."""

    def __init__(self, table: str, owner: str):
        super().__init__(
            f"{table} belongs to {owner}; a new checkpoint needs a new table"
        )


def get_current_writer_id(spark: SparkSession) -> str:
    """Return an id based on the checkpointed query id in a micro-batch, else `BATCH_WRITER_ID`."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{query_id}" if query_id else BATCH_WRITER_ID


def claim_directory(spark: SparkSession, path: str) -> None:
    """Register the current writer as the directory's owner, or raise if another writer owns it."""
    marker_path = f"{path}/_writer"
    writer_id = get_current_writer_id(spark)
    folders.write_text_if_absent(spark, marker_path, writer_id)
    if (owner := folders.read_text(spark, marker_path)) != writer_id:
        raise WriterConflictError(path, owner)
