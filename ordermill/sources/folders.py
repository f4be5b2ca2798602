"""File system utilities for any Hadoop-compatible storage that Spark can access."""

import time
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest file first."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a recursive file stream reader with an optional limit on files per micro-batch."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def write_parquet_if_absent(df: DataFrame, folder: str) -> None:
    """Atomically write a DataFrame as Parquet, unless the folder already exists."""
    _write_atomically_if_absent(df.sparkSession, folder, df.write.parquet)


def write_text_if_absent(spark: SparkSession, file: str, text: str) -> None:
    """Atomically write a small text file, unless it already exists."""

    def write(location: str) -> None:
        fs, path = get_hadoop_fs_and_path(spark, location)
        with closing(fs.create(path)) as stream:
            stream.write(text.encode())

    _write_atomically_if_absent(spark, file, write)


def read_text(spark: SparkSession, file: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, path = get_hadoop_fs_and_path(spark, file)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    fs, path = get_hadoop_fs_and_path(spark, location)
    return fs.exists(path)


def create(spark: SparkSession, folder: str) -> None:
    """Create the folder if it does not exist."""
    fs, path = get_hadoop_fs_and_path(spark, folder)
    fs.mkdirs(path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = get_hadoop_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def newest(spark: SparkSession, pattern: str, count: int) -> list[str]:
    """Return the `count` most recently modified paths that match a glob pattern."""
    fs, path = get_hadoop_fs_and_path(spark, pattern)
    statuses = sorted(
        fs.globStatus(path) or (), key=lambda status: status.getModificationTime()
    )
    return [status.getPath().toString() for status in statuses[-count:]]


def scheme(spark: SparkSession, location: str) -> str:
    """Return the URI scheme of a path's file system, such as 'file' or 'hdfs'."""
    fs, _ = get_hadoop_fs_and_path(spark, location)
    return fs.getUri().getScheme()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under the folder."""
    fs, path = get_hadoop_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def set_increasing_mtimes(spark: SparkSession, files: list[str]) -> None:
    """Set increasing modification times so that a file stream reads the files in order."""
    start_seconds = int(time.time()) - len(files)
    for mtime_seconds, file in enumerate(files, start_seconds):
        fs, path = get_hadoop_fs_and_path(spark, file)
        fs.setTimes(path, mtime_seconds * 1000, -1)


def get_hadoop_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path via the JVM, since PySpark has no API for them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _write_atomically_if_absent(
    spark: SparkSession, location: str, write: Callable[[str], None]
) -> None:
    """Write to a hidden temporary path, then rename it so readers never see partial output."""
    fs, path = get_hadoop_fs_and_path(spark, location)
    if not fs.exists(path):
        temp_path = f"{location.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}"
        write(temp_path)
        if not fs.rename(get_hadoop_fs_and_path(spark, temp_path)[1], path):
            raise OSError(f"could not rename {temp_path} to {location}")
