"""Small file-system queries through Spark's Hadoop client, so they work on any shared store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when the folder does not exist."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hadoop_path))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The file itself, or the data files directly inside a folder that a job wrote."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.getFileStatus(hadoop_path).isDirectory():
        return [path]
    return [f"{path}/{name}" for name in child_names(spark, path) if not name.startswith(("_", "."))]


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, read without the rest of it; None for an empty file."""
    fs, hadoop_path = _fs(spark, path)
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()
