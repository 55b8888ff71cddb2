"""Path operations that Spark's readers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as the fully qualified URI that Spark would resolve it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, so that a long job fails fast instead of at write time."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def list_committed_dirs(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the directories in ``parent_dir`` that have a ``_SUCCESS`` marker."""
    fs, success_glob = _get_fs_and_path(spark, f"{parent_dir}/*/_SUCCESS")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(success_glob) or ()
    )
