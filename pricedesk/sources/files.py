"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _matches(spark: SparkSession, pattern: str):
    file_system, glob = get_fs_and_path(spark, pattern)
    return file_system.globStatus(glob) or []


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    return [status.getPath().toString() for status in _matches(spark, pattern)]


def last_glob_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last ``glob_paths`` match, if any, without fetching the others from the JVM."""
    statuses = _matches(spark, pattern)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that it resolves the same way in every session."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, old: str, new: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    file_system, target = get_fs_and_path(spark, new)
    if file_system.exists(target) or not file_system.rename(
        get_fs_and_path(spark, old)[1], target
    ):
        raise OSError(f"could not move {old} to {new}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory written by this run."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)
