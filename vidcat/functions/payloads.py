"""Schemas and parsing of stored service payloads (JSON text in a `body` column)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Video-details answer.  Counters arrive as JSON strings ("12"); reading them
# as BIGINT straight from JSON would give NULL, so they are declared STRING
# and converted afterwards.
VIDEO_RESPONSE_SCHEMA = (
    "items ARRAY<STRUCT<id: STRING, "
    "snippet: STRUCT<publishedAt: STRING, categoryId: STRING>, "
    "statistics: STRUCT<viewCount: STRING, likeCount: STRING, dislikeCount: STRING, commentCount: STRING>>>"
)

# Category answer: ids with a title.
CATEGORY_RESPONSE_SCHEMA = "items ARRAY<STRUCT<id: STRING, snippet: STRUCT<title: STRING>>>"

# Manifest: vertical key (with a one-character prefix) to a list of block paths.
MANIFEST_SCHEMA = "MAP<STRING, ARRAY<STRING>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only_value(body: Column | str, schema: str) -> Column:
    """The body as one JSON value of `schema`; NULL if text follows the value."""
    parsed = F.from_json(F.concat(F.lit("["), _col(body), F.lit("]")), f"ARRAY<{schema}>", {"mode": "PERMISSIVE"})
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def top_level_keys(body: Column | str) -> Column:
    """Keys of a JSON object body; NULL when the body is NULL, not JSON or not an object."""
    return F.json_object_keys(_col(body))


def has_items_key(body: Column | str) -> Column:
    """The body parses as a JSON object with an `items` key."""
    whole = _only_value(body, "MAP<STRING, STRING>").isNotNull()
    return whole & F.coalesce(F.array_contains(top_level_keys(body), "items"), F.lit(False))


def _items(body: Column | str, schema: str) -> Column:
    return _only_value(body, f"STRUCT<{schema.replace('items ', 'items: ', 1)}>").getField("items")


def video_items(body: Column | str) -> Column:
    """The `items` array of a video answer; NULL for NULL, invalid or item-less bodies."""
    return _items(body, VIDEO_RESPONSE_SCHEMA)


def category_items(body: Column | str) -> Column:
    """The `items` array of a category answer; NULL for NULL, invalid or item-less bodies."""
    return _items(body, CATEGORY_RESPONSE_SCHEMA)


def title_map(items: Column) -> Column:
    """Category id to title of one answer's items: the last entry of an id counts, even if its title is NULL."""
    ids = F.transform(items, lambda it: it["id"])
    last = F.filter(items, lambda it, i: it["id"].isNotNull() & ~F.array_contains(F.slice(ids, i + 2, F.size(ids)), it["id"]).eqNullSafe(True))
    return F.map_from_entries(F.transform(last, lambda it: F.struct(it["id"], it["snippet"]["title"])))


def manifest_map(body: Column | str) -> Column:
    """The manifest as a map; NULL unless the body is one JSON object whose values are all lists of strings."""
    values = F.map_values(_only_value(body, "MAP<STRING, VARIANT>"))
    text_lists = F.forall(values, lambda v: F.schema_of_variant(v).isin("ARRAY<STRING>", "ARRAY<VOID>"))
    return F.when(text_lists, _only_value(body, MANIFEST_SCHEMA))
