"""File utilities for any file system that Spark is configured to use."""

import secrets
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

# A stream tracks files up to this age, relative to its newest file, and ignores older ones.
FILE_AGE_SETTING = "spark.skyledger.stream.maxFileAge"
_UNLIMITED_FILE_AGE = "36500d"

FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession, files_per_batch: int | None = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that by default reads new files regardless of modification time."""
    reader = spark.readStream.option(
        "maxFileAge", spark.conf.get(FILE_AGE_SETTING, _UNLIMITED_FILE_AGE)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def count_input_files(df: DataFrame) -> int:
    """Count input files, including empty ones, without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_filesystem(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names in a folder, or nothing if it doesn't exist."""
    fs, path = _resolve_filesystem(spark, folder)
    if fs.exists(path):
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def partition_paths(
    spark: SparkSession, root: str, column: str, values: Iterable[str]
) -> list[str]:
    """Return the requested partition paths that exist, so reads can avoid listing the others."""
    folders = (f"{root}/{column}={value}" for value in values)
    return [folder for folder in folders if exists(spark, folder)]


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_filesystem(spark, location)
    fs.mkdirs(path)


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it doesn't exist."""
    fs, path = _resolve_filesystem(spark, location)
    if not fs.exists(path):
        return ""
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    fs, path = _resolve_filesystem(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder hidden from readers of ``parent``. It is deleted only on success."""
    location = f"{parent}/_staging_{uuid.uuid4().hex}"
    fs, path = _resolve_filesystem(spark, location)
    fs.mkdirs(path)
    yield location
    fs.delete(path, True)


@contextmanager
def ordered_delivery(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path, then move its files into ``folder`` one at a time, in task order.

    Streams read files by modification time, but tasks finish in any order, so the files are given
    strictly increasing times. If interrupted, only the first files in that order are published.
    """
    with staging_folder(spark, folder) as staging_dir:
        yield f"{staging_dir}/draft"
        fs, staging_path = _resolve_filesystem(spark, f"{staging_dir}/draft")
        prefix_len = len(fs.makeQualified(staging_path).toString())
        files = [
            (path.getName(), path.toString()[prefix_len:], path)
            for path in _walk_files(fs, staging_path)
        ]
        # Names differ only in their numbers, so sorting by length first gives numeric order.
        for _, relative_path, path in sorted(
            files, key=lambda file: (len(file[0]), *file[:2])
        ):
            _, destination = _resolve_filesystem(spark, folder + relative_path)
            time.sleep(0.001)
            fs.setTimes(path, time.time_ns() // 10**6, -1)
            fs.mkdirs(destination.getParent())
            if not fs.exists(destination) and not fs.rename(path, destination):
                raise OSError(f"Could not deliver {folder}{relative_path}")


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append writer with a random attempt ID to avoid committing stale task output.

    Hadoop's committer publishes all completed tasks under its attempt ID. With the default ID,
    that includes tasks from an earlier job that was killed before it could commit.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def _walk_files(fs: JavaObject, folder: JavaObject) -> Iterator[JavaObject]:
    for entry in fs.listStatus(folder):
        if entry.isDirectory():
            yield from _walk_files(fs, entry.getPath())
        else:
            yield entry.getPath()


def _resolve_filesystem(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
