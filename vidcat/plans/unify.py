"""Queries that bring raw lines, fetched lines and stored answers together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidcat.operators import ingest as ing
from vidcat.operators import unify as un
from vidcat.plans.responses import CATEGORIES_CTE, ITEMS_CTE, LISTED_CTE, _with
from vidcat.plans.sql_fragments import PARSED_SEVEN_FIELD_LINES_CTE
from vidcat.sources import tables, writers


def _titled_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = ing.flatten_video_responses(tables.video_responses(spark, data_dir))
    return ing.attach_category(items, ing.flatten_categories(tables.category_responses(spark, data_dir)), keep=("fetched_at",))


def unify_video_sources(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One record per video, each field with its newest known value from any source; stored if `output_dir` is given."""
    lines = tables.video_lines(spark, data_dir).select("value", "file_modified")
    lines = lines.unionByName(tables.read_table(spark, data_dir, "fetched_lines").select("value", "file_modified"))
    items = _titled_items(spark, data_dir).withColumnRenamed("fetched_at", "seen_at")
    found = un.newest_known(un.line_snapshots(lines).unionByName(items))
    if output_dir is None:
        return found
    writers.write_table(found, output_dir, data_dir)
    return spark.read.parquet(output_dir)


_SEVEN_FIELDS = PARSED_SEVEN_FIELD_LINES_CTE.replace("AS fl\n  FROM video_lines", "AS fl, file_modified\n  FROM all_lines").replace(
    "AS published_at\n", "AS published_at, file_modified AS seen_at\n")

UNIFY_VIDEO_SOURCES_SQL = _with(
    ITEMS_CTE, CATEGORIES_CTE,
    "all_lines AS (SELECT value, file_modified FROM video_lines UNION ALL SELECT value, file_modified FROM fetched_lines)",
    _SEVEN_FIELDS,
    """
snapshots AS (
  SELECT video_id, views, likes, dislikes, comments, category, published_at, seen_at FROM parsed_seven
  UNION ALL SELECT video_id, views, likes, dislikes, comments, category, published_at, fetched_at FROM items JOIN categories USING (category_id)
)""",
) + "SELECT video_id, " + ", ".join(
    f"arg_max({c}, (seen_at, {c})) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in ("views", "likes", "dislikes", "comments", "category", "published_at")
) + ", max(seen_at) AS last_seen FROM snapshots WHERE video_id IS NOT NULL GROUP BY video_id"


def trace_listed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each listed id was lost on its way into the catalogue, and how often it was requested."""
    responses = tables.video_responses(spark, data_dir)
    items = ing.flatten_video_responses(responses)
    return un.trace_ids(
        tables.id_lines(spark, data_dir), tables.video_lines(spark, data_dir), responses, items, _titled_items(spark, data_dir)
    )


TRACE_LISTED_IDS_SQL = _with(ITEMS_CTE, CATEGORIES_CTE, LISTED_CTE, PARSED_SEVEN_FIELD_LINES_CTE, """
requests AS (
  SELECT DISTINCT file_no, unnest(string_split(requested, ',')) AS video_id,
    body IS NOT NULL AND json_valid(body) AND coalesce(json_type(body, '$.items') = 'ARRAY', false) AS answered
  FROM video_responses
),
requested AS (SELECT video_id, count(*) AS n, bool_or(answered) AS answered FROM requests GROUP BY 1)
""") + """
SELECT l.video_id, CASE
    WHEN l.video_id IN (SELECT video_id FROM parsed_seven) THEN 'kept'
    WHEN l.video_id IN (SELECT video_id FROM items JOIN categories USING (category_id) WHERE video_id IS NOT NULL) THEN 'not_merged'
    WHEN l.video_id IN (SELECT video_id FROM items WHERE video_id IS NOT NULL) THEN 'unknown_category'
    WHEN r.answered THEN 'gone' WHEN r.n > 0 THEN 'request_failed' ELSE 'not_requested' END AS fate,
  coalesce(r.n, 0) AS n_requests
FROM (SELECT DISTINCT video_id FROM listed) l LEFT JOIN requested r USING (video_id)
"""
