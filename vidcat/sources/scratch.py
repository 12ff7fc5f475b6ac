"""Intermediate tables in the folder that all executors share.

A job that must not compute a step twice writes it here and reads it back,
which also cuts the plan's lineage and survives a lost executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vidcat.session import checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path, used by nothing else, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads exists."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


class ScratchTable:
    """A DataFrame written to the shared folder once, to be read any number of times."""

    def __init__(self, df: DataFrame, label: str = "table", compression: str | None = None):
        self.spark = df.sparkSession
        self.path = scratch_path(self.spark, label)
        df.write.parquet(self.path, compression=compression)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Remove the table's own files; nothing may read `df` afterwards."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
