"""Queries over stored service answers and id lists: ingestion and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidcat.functions.payloads import has_items_key, video_items
from vidcat.operators import ingest as ing
from vidcat.operators.cleaning import VIDEO_COLUMNS
from vidcat.plans import reports
from vidcat.plans.sql_fragments import CLEAN_VIDEOS_CTE
from vidcat.sources import tables

# --- reference SQL building blocks (DuckDB) ----------------------------------------

ITEMS_CTE = r"""
parsed_responses AS (
  SELECT file_no, fetched_at,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN from_json(body,
      '{"items":[{"id":"VARCHAR","snippet":{"publishedAt":"VARCHAR","categoryId":"VARCHAR"},"statistics":{"viewCount":"VARCHAR","likeCount":"VARCHAR","dislikeCount":"VARCHAR","commentCount":"VARCHAR"}}]}'
    ).items END AS items
  FROM video_responses
),
raw_items AS (SELECT file_no, fetched_at, unnest(items) AS it FROM parsed_responses WHERE items IS NOT NULL),
items AS (
  SELECT file_no, fetched_at, it.id AS video_id,
    CASE WHEN regexp_full_match(it.statistics.viewCount, '-?[0-9]+') THEN TRY_CAST(it.statistics.viewCount AS BIGINT) END AS views,
    CASE WHEN regexp_full_match(it.statistics.likeCount, '-?[0-9]+') THEN TRY_CAST(it.statistics.likeCount AS BIGINT) END AS likes,
    CASE WHEN regexp_full_match(it.statistics.dislikeCount, '-?[0-9]+') THEN TRY_CAST(it.statistics.dislikeCount AS BIGINT) END AS dislikes,
    CASE WHEN regexp_full_match(it.statistics.commentCount, '-?[0-9]+') THEN TRY_CAST(it.statistics.commentCount AS BIGINT) END AS comments,
    it.snippet.categoryId AS category_id,
    CASE WHEN regexp_full_match(it.snippet.publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?(Z|[+-][0-9]{2}:[0-9]{2})')
              AND substr(it.snippet.publishedAt, 12, 2) < '24'
         THEN TRY_CAST(regexp_extract(it.snippet.publishedAt, '^[0-9-]+T[0-9:]+(\.[0-9]{3})?') AS TIMESTAMP) END AS published_at
  FROM raw_items
)
"""

CATEGORIES_CTE = r"""
cat_answer AS (
  SELECT fetched_at, from_json(body, '{"items":[{"id":"VARCHAR","snippet":{"title":"VARCHAR"}}]}').items AS items
  FROM category_responses WHERE region_code = 'US' AND body IS NOT NULL AND json_valid(body)
),
latest_answer AS (SELECT items FROM cat_answer WHERE len(items) > 0 ORDER BY fetched_at DESC LIMIT 1),
cat_entries AS (
  SELECT u.it.id AS category_id, u.it.snippet.title AS category, u.pos
  FROM (SELECT unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM latest_answer) u
),
categories AS (
  SELECT category_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY pos DESC) AS rn FROM cat_entries)
  WHERE rn = 1 AND category IS NOT NULL AND category_id IS NOT NULL
)
"""

LISTED_CTE = r"""
listed_rows AS (
  SELECT file_name, line_no, split_part(regexp_extract(file_name, '[^/]*$'), '.', 1) AS vertical,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS video_id
  FROM id_lines WHERE contains(regexp_extract(file_name, '[^/]*$'), 'txt')
),
listed AS (SELECT * FROM listed_rows WHERE video_id <> '')
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


INGESTED_CTE = r"""
ingested AS (
  SELECT i.video_id, i.views, i.likes, i.dislikes, i.comments, c.category, i.published_at, i.fetched_at
  FROM items i JOIN categories c ON c.category_id = i.category_id
  WHERE i.video_id IN (SELECT video_id FROM listed)
)
"""

# --- shared plan pieces ------------------------------------------------------------


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.flatten_video_responses(tables.video_responses(spark, data_dir))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.flatten_categories(tables.category_responses(spark, data_dir))


def ingested(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ing.ingest(items(spark, data_dir), tables.id_lines(spark, data_dir), categories(spark, data_dir), keep)


# --- queries ----------------------------------------------------------------------------

def flatten_video_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per item of every stored video answer."""
    return items(spark, data_dir)


FLATTEN_VIDEO_RESPONSES_SQL = _with(ITEMS_CTE) + "SELECT * FROM items"


def flatten_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category id to title from the latest non-empty US answer."""
    return categories(spark, data_dir)


FLATTEN_CATEGORIES_SQL = _with(CATEGORIES_CTE) + "SELECT category_id, category FROM categories"


def attach_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with their category title; items of unknown category dropped."""
    return ing.attach_category(items(spark, data_dir), categories(spark, data_dir))


ATTACH_CATEGORY_SQL = _with(ITEMS_CTE, CATEGORIES_CTE) + (
    "SELECT i.video_id, i.views, i.likes, i.dislikes, i.comments, c.category, i.published_at "
    "FROM items i JOIN categories c ON c.category_id = i.category_id"
)


def count_unknown_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items dropped because their category has no title."""
    return ing.count_unknown_category(items(spark, data_dir), categories(spark, data_dir))


COUNT_UNKNOWN_CATEGORY_SQL = _with(ITEMS_CTE, CATEGORIES_CTE) + (
    "SELECT count(*) AS n_unknown FROM items i WHERE i.category_id IS NULL "
    "OR i.category_id NOT IN (SELECT category_id FROM categories)"
)


def lookup_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored items of the ids named in the id lists, each item once."""
    return ing.lookup_videos(items(spark, data_dir), tables.id_lines(spark, data_dir))


LOOKUP_VIDEOS_SQL = _with(ITEMS_CTE, LISTED_CTE) + "SELECT * FROM items WHERE video_id IN (SELECT video_id FROM listed)"


def read_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, line_no, vertical, video_id) of the id-list files."""
    return ing.read_id_lists(tables.id_lines(spark, data_dir))


READ_ID_LISTS_SQL = _with(LISTED_CTE) + "SELECT file_name, line_no, vertical, video_id FROM listed"


def ingest_video_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-column video table from id lists, stored answers and the category answer."""
    return ingested(spark, data_dir)


INGEST_VIDEO_RESPONSES_SQL = _with(ITEMS_CTE, CATEGORIES_CTE, LISTED_CTE, INGESTED_CTE) + (
    "SELECT video_id, views, likes, dislikes, comments, category, published_at FROM ingested"
)

_BUILT_CTE = r"""
built AS (
  SELECT video_id, views, likes, dislikes, comments, category, published_at FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST,
      dislikes DESC NULLS LAST, comments DESC NULLS LAST, category DESC NULLS LAST, published_at DESC NULLS LAST) AS rn
    FROM (SELECT video_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, coalesce(dislikes, 0) AS dislikes,
                 coalesce(comments, 0) AS comments, category, published_at FROM ingested))
  WHERE rn = 1
)
"""


def build_video_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean one-row-per-video table built from stored answers end to end."""
    return ing.build_videos(ingested(spark, data_dir))


BUILD_VIDEO_TABLE_SQL = _with(ITEMS_CTE, CATEGORIES_CTE, LISTED_CTE, INGESTED_CTE, _BUILT_CTE) + "SELECT * FROM built"


def upsert_videos_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of raw lines after merging in the latest fetched statistics."""
    target = reports.clean_videos(spark, data_dir)
    updates = ingested(spark, data_dir, keep=("fetched_at",))
    return ing.upsert(target, updates)


UPSERT_VIDEOS_FROM_RESPONSES_SQL = "WITH " + CLEAN_VIDEOS_CTE + ",\n" + ",\n".join(
    c.strip() for c in (ITEMS_CTE, CATEGORIES_CTE, LISTED_CTE, INGESTED_CTE)
) + r""",
candidates AS (
  SELECT NULL::TIMESTAMPTZ AS fetched_at, video_id, views, likes, dislikes, comments, category, published_at FROM videos
  UNION ALL
  SELECT fetched_at, video_id, coalesce(views, 0), coalesce(likes, 0), coalesce(dislikes, 0), coalesce(comments, 0),
         category, published_at FROM ingested
)
SELECT video_id, views, likes, dislikes, comments, category, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC NULLS LAST, views DESC NULLS LAST,
    likes DESC NULLS LAST, dislikes DESC NULLS LAST, comments DESC NULLS LAST, category DESC NULLS LAST,
    published_at DESC NULLS LAST) AS rn FROM candidates) WHERE rn = 1
"""


def refetch_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id_file, video_id) pairs listed but never answered, to fetch again."""
    listed = ing.read_id_lists(tables.id_lines(spark, data_dir)).select(F.col("file_name").alias("id_file"), "video_id")
    answered = ing.answered_ids(items(spark, data_dir))
    return listed.distinct().join(answered, "video_id", "left_anti").select("id_file", "video_id")


REFETCH_MISSING_IDS_SQL = _with(ITEMS_CTE, LISTED_CTE) + (
    "SELECT DISTINCT file_name AS id_file, video_id FROM listed "
    "WHERE video_id NOT IN (SELECT video_id FROM items WHERE video_id IS NOT NULL)"
)


def id_coverage_by_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertical: distinct listed ids, how many were answered, how many are missing."""
    listed = ing.read_id_lists(tables.id_lines(spark, data_dir)).select("vertical", "video_id").distinct()
    answered = ing.answered_ids(items(spark, data_dir)).withColumn("_answered", F.lit(1))
    flagged = listed.join(answered, "video_id", "left")
    return flagged.groupBy("vertical").agg(
        F.count(F.lit(1)).alias("listed_ids"),
        F.count("_answered").alias("answered_ids"),
        F.count(F.when(F.col("_answered").isNull(), 1)).alias("missing_ids"),
    )


ID_COVERAGE_BY_VERTICAL_SQL = _with(ITEMS_CTE, LISTED_CTE) + (
    "SELECT vertical, count(*) AS listed_ids, count(*) FILTER (WHERE answered) AS answered_ids,"
    " count(*) FILTER (WHERE NOT answered) AS missing_ids FROM ("
    " SELECT DISTINCT vertical, video_id, video_id IN (SELECT video_id FROM items WHERE video_id IS NOT NULL) AS answered"
    " FROM listed) GROUP BY vertical"
)


def unknown_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category ids of items without a title, with the items and videos each affects."""
    unknown = ing.unknown_category_items(items(spark, data_dir), categories(spark, data_dir))
    return unknown.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("video_id").alias("n_videos")
    )


UNKNOWN_CATEGORY_IDS_SQL = _with(ITEMS_CTE, CATEGORIES_CTE) + (
    "SELECT category_id, count(*) AS n_items, count(DISTINCT video_id) AS n_videos FROM items "
    "WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM categories) GROUP BY category_id"
)


def reconcile_lines_and_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video by video: is the row built from raw lines the same as the one built from answers?"""
    a = reports.clean_videos(spark, data_dir)
    b = build_video_table(spark, data_dir)
    a_cols = [F.col(c).alias(f"a_{c}") for c in VIDEO_COLUMNS[1:]]
    b_cols = [F.col(c).alias(f"b_{c}") for c in VIDEO_COLUMNS[1:]]
    joined = a.select("video_id", F.lit(True).alias("_in_a"), *a_cols).join(
        b.select("video_id", F.lit(True).alias("_in_b"), *b_cols), "video_id", "full_outer"
    )
    same = None
    for c in VIDEO_COLUMNS[1:]:
        eq = F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        same = eq if same is None else same & eq
    status = (
        F.when(F.col("_in_b").isNull(), "lines_only")
        .when(F.col("_in_a").isNull(), "responses_only")
        .when(same, "same")
        .otherwise("differ")
    )
    return joined.select("video_id", status.alias("status"), F.col("a_views").alias("views_lines"), F.col("b_views").alias("views_responses"))


RECONCILE_LINES_AND_RESPONSES_SQL = "WITH " + CLEAN_VIDEOS_CTE + ",\n" + ",\n".join(
    c.strip() for c in (ITEMS_CTE, CATEGORIES_CTE, LISTED_CTE, INGESTED_CTE, _BUILT_CTE)
) + r"""
SELECT coalesce(a.video_id, b.video_id) AS video_id,
  CASE WHEN b.video_id IS NULL THEN 'lines_only' WHEN a.video_id IS NULL THEN 'responses_only'
       WHEN a.views IS NOT DISTINCT FROM b.views AND a.likes IS NOT DISTINCT FROM b.likes
        AND a.dislikes IS NOT DISTINCT FROM b.dislikes AND a.comments IS NOT DISTINCT FROM b.comments
        AND a.category IS NOT DISTINCT FROM b.category AND a.published_at IS NOT DISTINCT FROM b.published_at
       THEN 'same' ELSE 'differ' END AS status,
  a.views AS views_lines, b.views AS views_responses
FROM videos a FULL OUTER JOIN built b ON a.video_id = b.video_id
"""


def videos_per_vertical_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed verticals against categories of the clean videos: distinct ids per pair."""
    pairs = ing.read_id_lists(tables.id_lines(spark, data_dir)).select("vertical", "video_id").distinct()
    videos = reports.clean_videos(spark, data_dir).select("video_id", "category")
    return pairs.join(videos, "video_id").groupBy("vertical", "category").agg(F.count(F.lit(1)).alias("n_videos"))


VIDEOS_PER_VERTICAL_CATEGORY_SQL = "WITH " + CLEAN_VIDEOS_CTE + ",\n" + LISTED_CTE.strip() + r"""
SELECT l.vertical, v.category, count(DISTINCT l.video_id) AS n_videos
FROM listed l JOIN videos v ON v.video_id = l.video_id GROUP BY 1, 2
"""


def fetch_progress_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of fetch time: answers, items, failed answers and items so far.

    The running total is a window over the per-hour table, whose size is the
    number of crawl hours, not the number of answers.
    """
    r = tables.video_responses(spark, data_dir)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    per_hour = r.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.coalesce(F.sum(F.size(F.coalesce(video_items("body"), F.array()))), F.lit(0)).cast("bigint").alias("n_items"),
        F.count(F.when(~has_items_key("body"), 1)).alias("n_failed"),
    )
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.withColumn("items_to_date", F.sum("n_items").over(running).cast("bigint"))


FETCH_PROGRESS_BY_HOUR_SQL = r"""
WITH r AS (
  SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour, body,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN json_exists(body, '$.items') ELSE false END AS has_items
  FROM video_responses
),
h AS (
  SELECT hour, count(*) AS n_responses,
    coalesce(sum(CASE WHEN has_items AND json_type(json_extract(body, '$.items')) = 'ARRAY'
                 THEN json_array_length(json_extract(body, '$.items')) ELSE 0 END), 0)::BIGINT AS n_items,
    count(*) FILTER (WHERE NOT has_items) AS n_failed
  FROM r GROUP BY hour
)
SELECT hour, n_responses, n_items, n_failed, (sum(n_items) OVER (ORDER BY hour))::BIGINT AS items_to_date FROM h
"""


def retried_requests_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests stored more than once, with how far apart the attempts were."""
    r = tables.video_responses(spark, data_dir)
    groups = r.groupBy("requested").agg(
        F.min("file_no").alias("first_file_no"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.when(has_items_key("body"), 1)).alias("n_with_items"),
    )
    return groups.filter(F.col("n_attempts") >= 2).drop("requested")


RETRIED_REQUESTS_AUDIT_SQL = r"""
SELECT min(file_no) AS first_file_no, count(*) AS n_attempts, min(fetched_at) AS first_fetched_at,
  max(fetched_at) AS last_fetched_at,
  count(*) FILTER (WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_exists(body, '$.items')) AS n_with_items
FROM video_responses GROUP BY requested HAVING count(*) >= 2
"""


def _growth(it: DataFrame) -> DataFrame:
    """First and last known views of every video fetched at two or more instants, with its last category id.

    One aggregation per id finds both: the least (fetched_at, -views) and the
    greatest (fetched_at, views, category_id), which pick the largest views
    when one instant has several items.
    """
    known = it.filter(F.col("views").isNotNull() & F.col("video_id").isNotNull())
    per_id = known.groupBy("video_id").agg(
        F.min(F.struct("fetched_at", (-F.col("views")).alias("neg_views"))).alias("first"),
        F.max(F.struct("fetched_at", "views", "category_id")).alias("last"),
    )
    spread = per_id.filter(F.col("first.fetched_at") < F.col("last.fetched_at"))
    hours = (F.unix_micros(F.col("last.fetched_at")) - F.unix_micros(F.col("first.fetched_at"))).cast("double") / 3.6e9
    return spread.select(
        "video_id",
        (-F.col("first.neg_views")).alias("first_views"),
        F.col("last.views").alias("last_views"),
        hours.alias("hours_between"),
        "last.category_id",
    )


def view_growth_between_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views gained per hour for videos fetched at two or more instants."""
    gained = (F.col("last_views") - F.col("first_views")).cast("double")
    return _growth(items(spark, data_dir)).drop("category_id").withColumn("views_per_hour", gained / F.col("hours_between"))


VIEW_GROWTH_BETWEEN_FETCHES_SQL = _with(ITEMS_CTE) + r"""
, v AS (SELECT video_id, fetched_at, max(views) AS views FROM items
        WHERE views IS NOT NULL AND video_id IS NOT NULL GROUP BY 1, 2),
e AS (SELECT video_id, min(fetched_at) AS t0, max(fetched_at) AS t1 FROM v GROUP BY 1 HAVING min(fetched_at) < max(fetched_at))
SELECT e.video_id, a.views AS first_views, b.views AS last_views,
  (epoch_us(e.t1) - epoch_us(e.t0)) / 3.6e9 AS hours_between,
  CAST(b.views - a.views AS DOUBLE) / ((epoch_us(e.t1) - epoch_us(e.t0)) / 3.6e9) AS views_per_hour
FROM e JOIN v a ON a.video_id = e.video_id AND a.fetched_at = e.t0
       JOIN v b ON b.video_id = e.video_id AND b.fetched_at = e.t1
"""


def views_growth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories are growing: views gained per hour between fetches, over all their videos together."""
    grown = _growth(items(spark, data_dir)).join(ing.flatten_categories(tables.category_responses(spark, data_dir)), "category_id")
    gained = F.sum(F.col("last_views") - F.col("first_views"))
    return grown.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_videos"), gained.alias("views_gained"), (gained.cast("double") / F.sum("hours_between")).alias("avg_views_per_hour")
    )


VIEWS_GROWTH_BY_CATEGORY_SQL = _with(CATEGORIES_CTE) + ", g AS (" + VIEW_GROWTH_BETWEEN_FETCHES_SQL + r"""),
last_category AS (
  SELECT i.video_id, max(i.category_id) AS category_id FROM (""" + _with(ITEMS_CTE) + r"""SELECT * FROM items) i
  JOIN g ON g.video_id = i.video_id AND g.last_views = i.views
  WHERE i.fetched_at = (SELECT max(fetched_at) FROM (""" + _with(ITEMS_CTE) + r"""SELECT * FROM items) m WHERE m.video_id = i.video_id AND m.views IS NOT NULL)
  GROUP BY 1
)
SELECT category, count(*) AS n_videos, CAST(sum(last_views - first_views) AS BIGINT) AS views_gained,
  CAST(sum(last_views - first_views) AS DOUBLE) / sum(hours_between) AS avg_views_per_hour
FROM g JOIN last_category USING (video_id) JOIN categories USING (category_id) GROUP BY category
"""
