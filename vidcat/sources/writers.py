"""Writing tables, text and reports, replacing only the named output."""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidcat.sources.versions import list_paths


def _qualified(path: str) -> tuple[str, str]:
    """(file system, absolute path); a path without a scheme belongs to the session's default file system.

    Ports are left out, so one server named with and without its port is one.
    """
    parsed = urlparse(path)
    if not parsed.scheme:
        spark = SparkSession.getActiveSession()
        default = spark._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///") if spark else "file:///"
        parsed = urlparse(default)._replace(path=path)
    name = os.path.realpath(parsed.path) if parsed.scheme == "file" else os.path.normpath("/" + parsed.path.lstrip("/"))
    return f"{parsed.scheme}://{parsed.hostname or ''}", name.rstrip("/") + "/"


def check_output(output: str, *inputs: str) -> None:
    """Refuse an output that is an input, lies inside one, or contains one.

    Overwriting such a path would delete the data the job reads.
    """
    system, out = _qualified(output)
    for src in inputs:
        other, inp = _qualified(src)
        if system != other:
            continue
        if out == inp or out.startswith(inp) or inp.startswith(out):
            raise ValueError(f"output {output!r} overlaps input {src!r}")


def write_table(df: DataFrame, path: str, *inputs: str) -> None:
    check_output(path, *inputs)
    df.write.mode("overwrite").parquet(path)


def write_lines(df: DataFrame, path: str, *inputs: str, single_file: bool = False, column: str = "value") -> None:
    """Text lines of `column`, replacing only `path`; one file for small ordered results."""
    check_output(path, *inputs)
    out = df.select(column)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("lineSep", "\n").text(path)


def write_partitioned_lines(df: DataFrame, path: str, by: str, column: str = "value", *inputs: str) -> None:
    """One folder of text per value of `by`; `/` and `&` in values survive the round trip."""
    check_output(path, *inputs)
    df.select(by, column).repartition(by).write.mode("overwrite").partitionBy(by).text(path)


def in_line_order(lines: DataFrame) -> DataFrame:
    """`lines` with `at`, their number in the order in which Spark reads them, from 0.

    Each task counts its own lines; one row per task then tells where it starts.
    """
    own = lines.withColumns({"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    tasks = own.groupBy("_task").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    starts = tasks.withColumn("_start", F.sum("_n").over(Window.orderBy("_task")) - F.col("_n") - F.col("_first"))
    return own.join(F.broadcast(starts.drop("_n", "_first")), "_task").withColumn("at", F.col("_id") + F.col("_start")).drop("_task", "_id", "_start")


def compact(lines: DataFrame, path: str, num_files: int, *inputs: str) -> None:
    """Writes exactly `num_files` files of about equal size, holding every line once per occurrence.

    Lines of one file stay in order and next to each other.

    Raises ValueError, and leaves `path` as it is, if there are too few lines
    to give every file one.
    """
    check_output(path, *inputs)
    total = lines.count()
    if total < num_files:
        raise ValueError(f"{total} lines are too few for {num_files} files")
    dealt = in_line_order(lines.select("value")).repartitionById(num_files, F.expr(f"CAST(at * {num_files} DIV {total} AS INT)"))
    dealt.sortWithinPartitions("at").select("value").write.mode("overwrite").option("lineSep", "\n").text(path)


# Characters that a file name can't hold, or that end the name when it is read, and how they are written.
NAME_CODES = (("%", "%25"), ("/", "%2F"), (".", "%2E"))


def write_named_files(df: DataFrame, path: str, by: str, column: str, *inputs: str) -> str | None:
    """One text file `<value of by>.txt` per value, its lines in ascending order, published all at once.

    The files are written beside `path` and moved there together.  A folder
    that was at `path` before is kept next to it under a hidden name, which is
    returned.  One task writes each file.
    """
    check_output(path, *inputs)
    spark = df.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    parts, new, old = (f"{parent}/_{name}-{step}-{uuid.uuid4().hex}" for step in ("parts", "new", "replaced"))
    file = F.col(by)
    for character, code in NAME_CODES:
        file = F.replace(file, F.lit(character), F.lit(code))
    rows = df.select(file.alias("file"), F.col(column).alias("value")).repartition("file").sortWithinPartitions("file", "value")
    rows.write.partitionBy("file").option("lineSep", "\n").text(parts)

    at = spark._jvm.org.apache.hadoop.fs.Path
    system = at(parts).getFileSystem(spark._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        if not system.rename(at(source), at(target)):
            raise OSError(f"can't move {source!r} to {target!r}")

    system.mkdirs(at(new))
    for written in list_paths(spark, f"{parts}/file=*/part-*"):
        move(written, f"{new}/{unquote(written.rsplit('/', 2)[1].removeprefix('file='))}.txt")
    system.delete(at(parts), True)
    replaced = old if system.exists(at(path)) else None
    if replaced:
        move(path, old)
    move(new, path)
    return replaced


def tsv_key_value(key: str, value: str) -> F.Column:
    return F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
