"""Folders that a run makes for itself in the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never a folder given by the caller)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
