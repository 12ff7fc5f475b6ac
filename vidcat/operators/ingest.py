"""Turning stored service answers and id lists into the video table.

The stored answers replace the live service calls of a fetcher: flattening
a video answer gives the items it returned, the latest non-empty category
answer gives the id-to-title dimension, and joins with the id lists and the
dimension give the seven-column video table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidcat.functions.fields import parse_count, parse_published_at
from vidcat.functions.payloads import category_items, video_items
from vidcat.operators.cleaning import SURVIVOR_ORDER, VIDEO_COLUMNS, best_per_key, fill_null_counts

ITEM_COLUMNS = (
    "file_no", "fetched_at", "video_id", "views", "likes", "dislikes", "comments", "category_id", "published_at",
)

CATEGORY_REGION = "US"

# White space trimmed around listed ids: spaces, tabs, carriage returns, newlines.
_EDGE_SPACE = r"^\s+|\s+\z"


def flatten_video_responses(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per item of every stored video answer, with the answer's columns `keep`.

    NULL, invalid, error and item-less bodies give no rows; absent counters
    stay NULL and unknown category ids are kept.
    """
    exploded = responses.select("file_no", "fetched_at", *keep, F.explode(video_items("body")).alias("it"))
    it = F.col("it")
    stats = it.getField("statistics")
    snippet = it.getField("snippet")
    return exploded.select(
        "file_no",
        "fetched_at",
        it.getField("id").alias("video_id"),
        parse_count(stats.getField("viewCount")).alias("views"),
        parse_count(stats.getField("likeCount")).alias("likes"),
        parse_count(stats.getField("dislikeCount")).alias("dislikes"),
        parse_count(stats.getField("commentCount")).alias("comments"),
        snippet.getField("categoryId").alias("category_id"),
        parse_published_at(snippet.getField("publishedAt")).alias("published_at"),
        *keep,
    )


def latest_category_answer(category_responses: DataFrame, region: str = CATEGORY_REGION) -> DataFrame:
    """The one answer for `region` (exact case) with the greatest fetch time among non-empty ones."""
    answers = category_responses.filter(F.col("region_code") == region).select(
        "fetched_at", category_items("body").alias("items")
    )
    return answers.filter(F.size("items") > 0).orderBy(F.desc("fetched_at")).limit(1)


def flatten_categories(category_responses: DataFrame, region: str = CATEGORY_REGION) -> DataFrame:
    """The category id to title dimension of the latest non-empty answer.

    The last entry of an id in item order wins; an id whose last title is
    NULL is unknown and left out.  The dimension comes from a single stored
    answer, so its size is bounded by one row and it is safe to broadcast.
    """
    answer = latest_category_answer(category_responses, region)
    entries = answer.select(F.posexplode("items").alias("pos", "it")).select(
        "pos", F.col("it.id").alias("category_id"), F.col("it.snippet.title").alias("category")
    )
    last = entries.groupBy("category_id").agg(F.max_by("category", "pos").alias("category"))
    return last.filter(F.col("category").isNotNull() & F.col("category_id").isNotNull())


def attach_category(items: DataFrame, categories: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Items with their category title in place of the id; items without a title are dropped."""
    joined = items.join(F.broadcast(categories), "category_id", "inner")
    return joined.select(*keep, *VIDEO_COLUMNS)


def unknown_category_items(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Items whose category id is NULL or has no title."""
    return items.join(F.broadcast(categories.select("category_id")), "category_id", "left_anti")


def count_unknown_category(items: DataFrame, categories: DataFrame) -> DataFrame:
    return unknown_category_items(items, categories).agg(F.count(F.lit(1)).alias("n_unknown"))


def trimmed_id(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(value, _EDGE_SPACE, "")


def file_base_name(path: Column | str) -> Column:
    """The last `/`-segment of a path."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def read_id_lists(id_lines: DataFrame) -> DataFrame:
    """(file_name, line_no, vertical, video_id) of id-list files whose name contains `txt`.

    The vertical is the file name up to its first `.`, unless a column
    `vertical` gives it; ids are trimmed and
    empty ones dropped; repeats are kept.
    """
    base = file_base_name("file_name")
    named = F.substring_index(base, ".", 1)
    listed = id_lines.filter(base.contains("txt")).select(
        "file_name", "line_no",
        (F.coalesce("vertical", named) if "vertical" in id_lines.columns else named).alias("vertical"),
        trimmed_id("value").alias("video_id"),
    )
    return listed.filter(F.col("video_id") != "")


def listed_ids(id_lines: DataFrame) -> DataFrame:
    """Distinct listed ids: one row per id however often it is listed."""
    return read_id_lists(id_lines).select("video_id").distinct()


def answered_ids(items: DataFrame) -> DataFrame:
    return items.select("video_id").filter(F.col("video_id").isNotNull()).distinct()


def lookup_videos(items: DataFrame, id_lines: DataFrame) -> DataFrame:
    """Items whose id is listed, each once however often the id is listed.

    The listed ids are made distinct first (a map-side-combined aggregate),
    so the semi-join's build side holds one row per id.
    """
    return items.join(listed_ids(id_lines), "video_id", "left_semi").select(*ITEM_COLUMNS)


def ingest(items: DataFrame, id_lines: DataFrame, categories: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The seven-column table of listed items with a known category, one row per item."""
    return attach_category(lookup_videos(items, id_lines), categories, keep)


def build_videos(ingested: DataFrame) -> DataFrame:
    """Clean table from ingested items: counters 0-filled, one row per id."""
    return best_per_key(fill_null_counts(ingested), "video_id", SURVIVOR_ORDER, VIDEO_COLUMNS)


def latest_per_video(rows: DataFrame) -> DataFrame:
    """Per id, the row with the greatest fetch time; ties to the greatest video columns.

    Rows with a NULL fetch time lose to any fetched row, which lets an
    existing table and fresh updates be merged in one aggregation.
    """
    order = ("fetched_at", *SURVIVOR_ORDER)
    return best_per_key(rows, "video_id", order, ("video_id", "fetched_at", *VIDEO_COLUMNS[1:])).select(*VIDEO_COLUMNS)


def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates (with `fetched_at`) into a video table: latest update wins, others keep their row."""
    base = target.select(F.lit(None).cast("timestamp").alias("fetched_at"), *VIDEO_COLUMNS)
    fresh = fill_null_counts(updates).select("fetched_at", *VIDEO_COLUMNS)
    return latest_per_video(base.unionByName(fresh))
