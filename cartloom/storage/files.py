"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import re

from pyspark.sql import SparkSession


def join(base_dir: str, *names: str) -> str:
    return "/".join([str(base_dir).rstrip("/"), *names])


def base_name(path: str) -> str:
    return str(path).rstrip("/").rsplit("/", 1)[-1]


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the paths under ``base_dir`` that match a glob pattern. A missing directory yields an empty list."""
    file_system, hadoop_path = resolve_path(spark, join(escape_glob(base_dir), pattern))
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)
