"""Joining what several sources know about the same videos."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidcat.functions.fields import field_at, split_fields
from vidcat.functions.payloads import video_items
from vidcat.operators.cleaning import VIDEO_COLUMNS, filter_exact_arity, parse_lines
from vidcat.operators.ingest import listed_ids

# Where a listed id was lost, by the last step that it reached.
FATES = ("kept", "not_merged", "unknown_category", "gone", "request_failed")


def line_snapshots(lines: DataFrame) -> DataFrame:
    """The records of seven-field lines, as seen when their file was written."""
    return parse_lines(filter_exact_arity(lines), keep=("file_modified",)).withColumnRenamed("file_modified", "seen_at")


def newest_known(snapshots: DataFrame) -> DataFrame:
    """Per video, the newest known value of each field, and when it was last seen.

    A missing value never replaces a known one; of equally late values the
    greatest counts.  All fields come from one aggregation, which Spark starts
    before the shuffle, so a video that is in most files costs no more.
    """
    def newest(field: str) -> Column:
        return F.max(F.when(F.col(field).isNotNull(), F.struct("seen_at", field)))[field].alias(field)

    known = snapshots.filter("video_id IS NOT NULL")
    return known.groupBy("video_id").agg(*map(newest, VIDEO_COLUMNS[1:]), F.max("seen_at").alias("last_seen"))


def trace_ids(id_lines: DataFrame, lines: DataFrame, responses: DataFrame, items: DataFrame, titled: DataFrame) -> DataFrame:
    """(video_id, fate, n_requests) of every listed id.

    Each source tells which ids it saw.  One aggregation over them all gives
    the furthest step of every id, without a join.
    """
    fields = filter_exact_arity(lines).select(field_at(split_fields("value"), 0).alias("video_id"))
    requests = responses.select(
        F.explode(F.array_distinct(F.split("requested", ","))).alias("video_id"),
        F.when(video_items("body").isNotNull(), FATES.index("gone")).otherwise(FATES.index("request_failed")).alias("step"),
    )
    seen = [
        listed_ids(id_lines).select("video_id", F.lit(len(FATES)).alias("step"), F.lit(True).alias("listed"), F.lit(0).alias("n")),
        requests.select("video_id", "step", F.lit(False).alias("listed"), F.lit(1).alias("n")),
    ]
    for step, ids in (("kept", fields), ("not_merged", titled), ("unknown_category", items)):
        seen.append(ids.select("video_id", F.lit(FATES.index(step)).alias("step"), F.lit(False).alias("listed"), F.lit(0).alias("n")))
    ids = reduce(DataFrame.unionByName, seen).groupBy("video_id").agg(
        F.min("step").alias("step"), F.max("listed").alias("listed"), F.sum("n").alias("n_requests")
    )
    fate = F.coalesce(F.get(F.array(*map(F.lit, FATES)), F.col("step")), F.lit("not_requested"))
    return ids.filter("listed").select("video_id", fate.alias("fate"), "n_requests")
