"""Raw text folders as the catalogue's jobs receive them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidcat.sources.writers import NAME_CODES


def _plain(path: Column) -> Column:
    """A path as people write it: spaces, `&`, `+` and accents instead of their codes."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str, recursive: bool = True, glob_filter: str | None = None) -> DataFrame:
    """Every line of every text file under `path`, with the file it came from.

    Lines end at `\\n` only, so carriage returns and quotes stay data.
    Subfolders are read too unless `recursive=False`.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob_filter:
        reader = reader.option("pathGlobFilter", glob_filter)
    lines = reader.text(path)
    return lines.select("value", _plain(F.col("_metadata.file_path")).alias("file_name"), F.col("_metadata.file_block_start").alias("block_start"))


def read_video_lines(spark: SparkSession, path: str) -> DataFrame:
    """Merged TSV video files under a folder and all its subfolders."""
    return read_lines(spark, path, recursive=True).drop("block_start")


def first_lines(spark: SparkSession, path: str, n: int) -> DataFrame:
    """The first `n` lines by file name and position, in that order."""
    lines = read_lines(spark, path).withColumn("at", F.monotonically_increasing_id())
    return lines.orderBy("file_name", "block_start", "at").limit(n).select("value", "file_name")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file and its `line_no` there, from 1.

    A file read by several tasks is numbered from the line counts of its
    blocks, one small row each.
    """
    lines = read_lines(spark, path).withColumn("at", F.monotonically_increasing_id())
    blocks = lines.groupBy("file_name", "block_start").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("block_start")) - F.col("n")
    numbered = lines.join(blocks.withColumn("before", before), ["file_name", "block_start"])
    return numbered.select("value", "file_name", (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"))


def read_id_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Id-list files (names containing `txt`) as (file_name, value, vertical) rows.

    Lists written in a folder per vertical or per id file belong to that
    vertical; for other files it is the name up to its first `.`, in which the
    codes of `write_named_files` stand for their characters.
    """
    lines = read_lines(spark, path, recursive=True, glob_filter="*txt*")
    written = _plain(F.regexp_extract("file_name", r"/vertical=([^/]*)/part-[^/]*$", 1))
    listed = F.substring_index(_plain(F.regexp_extract("file_name", r"/id_file=([^/]*)/part-[^/]*$", 1)), "/", -1)
    named = F.substring_index(F.substring_index("file_name", "/", -1), ".", 1)
    for character, code in reversed(NAME_CODES):
        named = F.replace(named, F.lit(code), F.lit(character))
    vertical = F.when(written != "", written).when(listed != "", F.substring_index(listed, ".", 1)).otherwise(named)
    return lines.select("value", "file_name", vertical.alias("vertical"))
