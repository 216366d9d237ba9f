"""File system operations that the DataFrame API lacks. They work on any path Spark can read."""

import hashlib
from collections.abc import Iterator

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join path segments onto ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def marker_name(label: str, settings: object) -> str:
    """Return a marker file name containing a hash of ``settings``. Spark's readers ignore it."""
    return f"_{label}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories; fail if the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory to ``new_path``, which should not exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def publish(spark: SparkSession, staging_dir: str, path: str) -> bool:
    """Atomically rename the completed ``staging_dir`` to ``path``; return False if ``path`` exists.

    Only one concurrent writer succeeds. This requires atomic directory renames, as on HDFS and
    local file systems. These move a losing writer's directory inside the winner's, so the staging
    directory's name must be unique and start with ``_`` to stay hidden from readers.
    """
    if exists(spark, path):
        return False
    rename(spark, staging_dir, path)
    return not exists(spark, join_path(path, staging_dir.rpartition("/")[2]))


def pin_settings(spark: SparkSession, output: str, **settings: object) -> None:
    """Refuse to continue in ``output`` with other settings, which would mix two results."""
    settings_dir = join_path(output, "_settings")
    marker = marker_name("STARTED", settings)
    existing_markers = list(list_names(spark, settings_dir))
    if not existing_markers:
        create_empty_file(spark, join_path(settings_dir, marker))
    elif marker not in existing_markers:
        raise ValueError(f"{output} was started with other settings than {settings}")


def list_names(
    spark: SparkSession, directory: str, pattern: str = "[^.]*"
) -> Iterator[str]:
    """Yield the names in ``directory`` that match a glob, in descending order.

    A missing directory yields nothing. Names are fetched lazily from the JVM, so reading the first
    few of a large listing is fast.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, join_path(directory, pattern))
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
