"""File system utilities built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def join(directory: str, *names: str) -> str:
    return "/".join([str(directory).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the Spark write to `path` was committed."""
    return exists(spark, join(path, COMMIT_MARKER))


def get_commit_time_ms(spark: SparkSession, path: str) -> int:
    """Return the commit time of the write to `path`, in epoch milliseconds."""
    fs, marker_path = _get_filesystem_and_path(spark, join(path, COMMIT_MARKER))
    return fs.getFileStatus(marker_path).getModificationTime()


def create_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def delete_on_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch directory just created by this application for deletion on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)


def delete_directory(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
