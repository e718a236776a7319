"""Path utilities built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

import uuid

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"

_temp_dirs: set[str] = set()


def join(root: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def get_extension(path: str) -> str:
    """Return the lowercase extension of the last path segment, without the dot; '' if there is none."""
    _, dot, extension = str(path).rstrip("/").rpartition("/")[2].rpartition(".")
    return extension.lower() if dot else ""


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file, a directory or at least one glob match exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def require_exists(spark: SparkSession, path: str) -> str:
    """Return the path as a string, or raise FileNotFoundError if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing to read at {path}")
    return str(path)


def commit(spark: SparkSession, directory: str) -> None:
    """Mark a directory as completely written. Spark's _SUCCESS marker is not used, since clusters often disable it."""
    touch(spark, join(directory, COMMIT_MARKER))


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the marker written by :func:`commit`."""
    return exists(spark, join(directory, COMMIT_MARKER))


def all_entries_match(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether a directory is missing or all its direct children match a glob. The listing stays in the JVM."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return not fs.exists(hadoop_path) or len(fs.listStatus(hadoop_path)) == len(
        fs.listStatus(hadoop_path, glob_filter)
    )


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of everything under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, along with any missing parent directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    directory = join(parent, f"tablewright-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temp_dirs.add(directory)
    return directory


def remove_temp_dir(spark: SparkSession, directory: str) -> None:
    """Delete a directory early. Its parent must have been created by :func:`create_temp_dir` in this process."""
    if directory.rpartition("/")[0] not in _temp_dirs:
        raise ValueError(f"{directory} is not a scratch folder of this application")
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
