"""Reading the store's Parquet tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one store table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_pattern(data_dir: str, name: str) -> str:
    """A pattern that matches just one table, be it a file or a folder of part files.

    A stream takes a folder's path or a pattern, never a single file's path.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


class Store:
    """Lazy accessor for the tables of one data folder: ``Store(spark, d).invoice``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
