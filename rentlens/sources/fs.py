"""Path checks and markers through the cluster's Hadoop filesystem (local, HDFS or object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``; one that is there already stays."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        fs.create(jpath).close()


def child_paths(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the entries directly inside ``path`` (empty if it is missing)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(jpath))
