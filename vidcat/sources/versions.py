"""Tables that are changed in parts and switched to their new state at one moment.

A table's rows lie in buckets by the hash of their key.  A change writes the
buckets that it touches, and only those, into a new folder `version=<n>`.
Spark marks the folder with `_SUCCESS` once it is whole, and from then on
readers take these buckets from it and all others from where they were.  A
change that is stopped half-way leaves no trace for readers and can be run
again.  Files of older versions stay; `BucketedTable.replaced_folders` lists
those that no reader needs any more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a pattern, on any file system that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = at.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(at)
    return sorted(str(f.getPath().toString()) for f in found or [])


def whole_folders(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """Folders `<name>=<number>` below `path` that Spark has finished writing, by number."""
    done = [p.rsplit("/", 1)[0] for p in list_paths(spark, f"{path}/{name}=*/_SUCCESS")]
    return {int(p.rsplit("=", 1)[1]): p for p in done}


class BucketedTable:
    """A table with one row or group of rows per `key`, whose changes rewrite only the buckets they touch.

    `buckets` counts for a new table; a stored one keeps its own number.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), key, schema
        stored = next(iter(self._folders().values()), None)
        self.buckets = int(stored.rsplit("-of-", 1)[1]) if stored else buckets

    def version(self) -> int:
        """Number of the latest whole version, -1 for a table that isn't there yet."""
        return max(whole_folders(self.spark, self.path, "version"), default=-1)

    def _folders(self) -> dict[str, str]:
        """Where each bucket's current rows lie."""
        whole, folders = whole_folders(self.spark, self.path, "version"), {}
        for number in sorted(whole):
            folders |= {p.rsplit("bucket=", 1)[1]: p for p in list_paths(self.spark, f"{whole[number]}/bucket=*")}
        return folders

    def replaced_folders(self) -> list[str]:
        """Folders of whole versions that hold only rows since replaced."""
        return sorted(set(list_paths(self.spark, f"{self.path}/version=*/bucket=*")) - set(self._folders().values()))

    def _bucket(self) -> Column:
        return F.concat(F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("string"), F.lit(f"-of-{self.buckets}"))

    def read(self, buckets: Iterable[str] | None = None) -> DataFrame:
        """The current rows of all buckets or of those named, as they stand now."""
        folders = self._folders()
        paths = [folders[b] for b in (folders if buckets is None else buckets) if b in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, version: int) -> None:
        dealt = rows.withColumn("bucket", self._bucket()).repartition("bucket")
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/version={version}")

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None) -> int:
        """Replace the touched buckets by `combine(their current rows, updates)`; returns how many they are.

        `combine` must keep the rows of keys without updates.
        """
        touched = [r["bucket"] for r in updates.select(self._bucket().alias("bucket")).distinct().collect()]
        following = self.version() + 1 if version is None else version
        self._write(combine(self.read(touched), updates).select(*self.read([]).columns), following)
        return len(touched)
