"""The change log that streaming micro-batches write, its folding and its current view.

A batch's changed rows lie in `changes/batch_id=<n>`.  Reading them all gets
slower with every batch, so `fold_changes` merges finished batches into a
bucketed table beside them, at any time, also while the stream runs.  The
table's version is the last batch in it: readers take the latest whole version
and only the batches after it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vidcat.operators.cleaning import best_per_key
from vidcat.sources.versions import BucketedTable, whole_folders

CHANGES = "changes"
FOLDED = "folded"


def changes_path(table_dir: str) -> str:
    return os.path.join(table_dir, CHANGES)


def batch_writer(table_dir: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function writing a batch's rows under `batch_id=<id>`.

    A batch that Spark repeats after a failure has the same rows again.  It is
    skipped if it was written whole, and replaces what there is of it if not.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in whole_folders(batch.sparkSession, changes_path(table_dir), "batch_id"):
            rows = prepare(batch, batch_id) if prepare else batch
            rows.write.mode("overwrite").parquet(os.path.join(changes_path(table_dir), f"batch_id={batch_id}"))

    return write


def read_changes(spark: SparkSession, table_dir: str, schema: str, after: int = -1) -> DataFrame:
    """The rows of all finished batches after batch `after`, with their `batch_id`."""
    finished = whole_folders(spark, changes_path(table_dir), "batch_id")
    paths = [finished[n] for n in sorted(finished) if n > after]
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch_id INT")
    return spark.read.schema(f"{schema}, batch_id INT").option("basePath", changes_path(table_dir)).parquet(*paths)


def _folded(spark: SparkSession, table_dir: str, schema: str, key: str) -> BucketedTable:
    return BucketedTable(spark, os.path.join(table_dir, FOLDED), key, f"{schema}, batch_id INT")


def _best(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    return best_per_key(rows, [key], list(order), rows.columns)


def fold_changes(spark: SparkSession, table_dir: str, schema: str, key: str, order: Sequence[str]) -> int:
    """Merge the finished batches since the last folding into the folded table; returns how many they were.

    Per key the row with the greatest `order` stays.  Folding may stop at any
    point, run again or run while the stream writes: readers see its result
    at once or not at all.
    """
    table = _folded(spark, table_dir, schema, key)
    since = table.version()
    new = [n for n in whole_folders(spark, changes_path(table_dir), "batch_id") if n > since]
    if new:
        changes = read_changes(spark, table_dir, schema, since).filter(f"batch_id <= {max(new)}")
        table.merge(changes, lambda old, fresh: _best(old.unionByName(fresh), key, order), version=max(new))
    return len(new)


def current_rows(spark: SparkSession, table_dir: str, schema: str, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest `order` after all finished batches."""
    table = _folded(spark, table_dir, schema, key)
    # The version is read first: a folding that ends in between only brings rows that the batches hold as well.
    since = table.version()
    rows = table.read().unionByName(read_changes(spark, table_dir, schema, since))
    return _best(rows, key, order).select(*columns)
