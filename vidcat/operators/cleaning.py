"""Typing, filtering and deduplicating raw video lines.

Input is a table of raw lines with a `value` column (and, when it comes
from the catalogue tables, `file_name` and `line_no`).  Output is the video
table: one row per video id with seven typed columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidcat.functions.fields import (
    COUNTERS,
    field_at,
    field_count,
    parse_count,
    parse_published_at,
    split_fields,
)

VIDEO_COLUMNS = ("video_id", "views", "likes", "dislikes", "comments", "category", "published_at")

# Order in which two rows of one video compete: the greatest wins.
SURVIVOR_ORDER = ("views", "likes", "dislikes", "comments", "category", "published_at")

VIDEO_SCHEMA = (
    "video_id STRING, views BIGINT, likes BIGINT, dislikes BIGINT, comments BIGINT, "
    "category STRING, published_at TIMESTAMP_NTZ"
)


def with_field_count(lines: DataFrame, name: str = "n_fields") -> DataFrame:
    return lines.withColumn(name, field_count("value"))


def filter_exact_arity(lines: DataFrame, n: int = 7) -> DataFrame:
    """Lines with exactly `n` tab-separated fields, trailing tabs ignored."""
    return lines.filter(field_count("value") == n)


def filter_min_arity(lines: DataFrame, n: int = 7) -> DataFrame:
    """Lines with `n` or more tab-separated fields (eight-field and fused lines stay)."""
    return lines.filter(field_count("value") >= n)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text, compared exactly."""
    return lines.select("value").distinct()


def typed_fields(fields: Column, on_error: str = "null") -> list[Column]:
    """The seven typed columns of a split line; later fields are ignored."""
    return [
        field_at(fields, 0).alias("video_id"),
        parse_count(field_at(fields, 1), on_error, "views").alias("views"),
        parse_count(field_at(fields, 2), on_error, "likes").alias("likes"),
        parse_count(field_at(fields, 3), on_error, "dislikes").alias("dislikes"),
        parse_count(field_at(fields, 4), on_error, "comments").alias("comments"),
        field_at(fields, 5).alias("category"),
        parse_published_at(field_at(fields, 6), on_error).alias("published_at"),
    ]


def parse_lines(lines: DataFrame, on_error: str = "null", keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Type every line's fields by position; one output row per input row.

    Missing or malformed fields are NULL.  With `on_error='fail'` the first
    malformed field that a query reads fails the job instead; fields that a
    query does not select are pruned and never checked.
    """
    kept = [c for c in keep if c in lines.columns]
    split = lines.select(*kept, split_fields("value").alias("_fields"))
    return split.select(*kept, *typed_fields(F.col("_fields"), on_error))


def fill_null_counts(videos: DataFrame, value: int = 0) -> DataFrame:
    """Missing counters become `value`, so those videos count in sums and means."""
    return videos.fillna(value, subset=list(COUNTERS))


def best_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest `order` tuple (NULL lowest).

    This is an aggregation of `max(struct(order))`, so Spark combines rows
    map-side before the shuffle: a key holding a large share of the rows is
    reduced to one row per input partition and never gathered in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order)
    rest = [c for c in (columns or df.columns) if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    out_cols = [c for c in (columns or df.columns)]
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in out_cols if c not in keys])


# Where a record starts: an id, then four counters, each with its tab.
RECORD_START = r"(?=[A-Za-z0-9_-]{11}\t(?:(?:null|[0-9]+)\t){4})"


def cut_fused_records(lines: DataFrame) -> DataFrame:
    """Lines with every record on its own, also where a newline between two was lost.

    What stands before a line's first record becomes a line as well; no
    character is lost.
    """
    return lines.select(F.explode(F.split("value", RECORD_START)).alias("value"))


def best_line_per_video(videos: DataFrame) -> DataFrame:
    """One row per video id: the greatest (views, likes, dislikes, comments, category, published_at)."""
    return best_per_key(videos, "video_id", SURVIVOR_ORDER, VIDEO_COLUMNS)


def clean_lines(lines: DataFrame, last: str = SURVIVOR_ORDER[-1]) -> DataFrame:
    """Raw lines to the clean video table, with its columns up to `last`.

    Keeps seven-field lines, types them, turns non-integer counters into 0
    and keeps one row per video id.  Exact copies need no separate
    `distinct`: the per-id aggregation already collapses them, which saves
    a shuffle.  Columns compete in order, so the survivor's values up to
    `last` follow without parsing or comparing any later column.
    """
    order = SURVIVOR_ORDER[: SURVIVOR_ORDER.index(last) + 1]
    seven = filter_exact_arity(lines.select("value"))
    typed = fill_null_counts(parse_lines(seven, keep=()))
    return best_per_key(typed.select("video_id", *order), "video_id", order)


def clean_views(lines: DataFrame) -> DataFrame:
    """(video_id, views) of the clean table, without building whole survivor rows.

    Views is the first key of the survivor order, so the survivor of an id
    always carries the id's largest views.  `max(views)` is a fixed-width
    hash aggregate, much cheaper than the struct aggregate of the full
    table, and gives exactly the clean table's views.
    """
    seven = filter_exact_arity(lines.select("value"))
    typed = parse_lines(seven, keep=()).select("video_id", F.coalesce("views", F.lit(0)).alias("views"))
    return typed.groupBy("video_id").agg(F.max("views").alias("views"))


def clean_counter(lines: DataFrame, metric: str) -> DataFrame:
    """(video_id, metric) of the clean table for one counter, from the narrowest aggregate.

    The survivor of an id is the greatest row in SURVIVOR_ORDER, so its
    value of `metric` is that of the greatest prefix of the order up to
    `metric`.  Views needs a plain hash `max`; the other counters aggregate a
    struct of a few longs instead of whole rows with strings and times.
    """
    if metric == "views":
        return clean_views(lines)
    prefix = list(SURVIVOR_ORDER[: SURVIVOR_ORDER.index(metric) + 1])
    seven = filter_exact_arity(lines.select("value"))
    typed = parse_lines(seven, keep=()).select("video_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in prefix])
    best = typed.groupBy("video_id").agg(F.max(F.struct(*prefix)).alias("_b"))
    return best.select("video_id", F.col(f"_b.{metric}").alias(metric))


def head_lines(lines: DataFrame, n: int = 100, ordered: bool = True) -> DataFrame:
    """The first `n` raw lines, unfiltered: by file name then line number when ordered."""
    if ordered:
        return lines.orderBy("file_name", "line_no").limit(n)
    return lines.limit(n)
