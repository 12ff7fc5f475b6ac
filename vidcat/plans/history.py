"""Queries about the past: titles and statistics as they were at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcat.operators import history as hist
from vidcat.operators.ingest import attach_category, flatten_video_responses
from vidcat.plans.responses import CATEGORIES_CTE, ITEMS_CTE, _with, categories, items
from vidcat.sources.tables import read_table, video_responses


def title_at_fetch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched item with the title that its category had when it was fetched.

    Titles get renamed.  Matching each stored answer with the category answer
    of its time keeps old items under their old names.  The join is made per
    stored answer, before its up to fifty items are unpacked.
    """
    responses = video_responses(spark, data_dir).select("file_no", "fetched_at", "body")
    answers = hist.category_answers(read_table(spark, data_dir, "category_refreshes"))
    matched = hist.join_as_of(responses, answers, "fetched_at", "answered_at", "replaced_at")
    titled = flatten_video_responses(matched, keep=("titles", "answered_at"))
    return titled.select("file_no", "fetched_at", "video_id", "category_id", F.col("titles")[F.col("category_id")].alias("category"), "answered_at")


TITLE_AT_FETCH_TIME_SQL = _with(ITEMS_CTE, r"""
answers AS (
  SELECT DISTINCT fetched_at AS answered_at, from_json(body, '{"items":[{"id":"VARCHAR","snippet":{"title":"VARCHAR"}}]}').items AS items
  FROM category_refreshes WHERE region_code = 'US' AND body IS NOT NULL AND json_valid(body)
),
filled AS (SELECT * FROM answers WHERE len(items) > 0),
entries AS (
  SELECT answered_at, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM filled
),
titles AS (
  SELECT answered_at, it.id AS category_id, it.snippet.title AS category FROM entries
  QUALIFY row_number() OVER (PARTITION BY answered_at, it.id ORDER BY pos DESC) = 1
),
dated AS (SELECT i.*, (SELECT max(answered_at) FROM filled f WHERE f.answered_at <= i.fetched_at) AS answered_at FROM items i)
""") + """
SELECT d.file_no, d.fetched_at, d.video_id, d.category_id, t.category, d.answered_at
FROM dated d LEFT JOIN titles t ON t.answered_at = d.answered_at AND t.category_id = d.category_id
"""


def build_video_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's fetched statistics as validity intervals, to look up any past moment."""
    states = hist.states_over_time(flatten_video_responses(video_responses(spark, data_dir)))
    return hist.history(hist.mark_changes(states))


BUILD_VIDEO_HISTORY_SQL = _with(ITEMS_CTE, r"""
states AS (
  SELECT video_id, fetched_at, views, likes, dislikes, comments FROM items WHERE video_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST,
    dislikes DESC NULLS LAST, comments DESC NULLS LAST) = 1
),
changes AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at)
  QUALIFY row_number() OVER w = 1 OR lag({'v': views, 'l': likes, 'd': dislikes, 'c': comments}) OVER w
    IS DISTINCT FROM {'v': views, 'l': likes, 'd': dislikes, 'c': comments}
)
""") + """
SELECT video_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY video_id ORDER BY fetched_at) AS valid_to,
  views, likes, dislikes, comments
FROM changes
"""


def category_views_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each category's views grew from day to day, by newly fetched and by known videos."""
    snapshots = attach_category(items(spark, data_dir), categories(spark, data_dir), keep=("fetched_at",))
    return hist.views_by_day(snapshots.select("video_id", "fetched_at", "views", "category").dropna())


CATEGORY_VIEWS_BY_DAY_SQL = _with(ITEMS_CTE, CATEGORIES_CTE, """
snapshots AS (
  SELECT video_id, fetched_at, CAST(fetched_at AS DATE) AS day, views, category FROM items JOIN categories USING (category_id)
  WHERE video_id IS NOT NULL AND views IS NOT NULL
),
videos AS (
  SELECT video_id, min(day) AS first_day, max({'at': fetched_at, 'category': category}).category AS category FROM snapshots GROUP BY 1
),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM snapshots),
held AS (
  SELECT v.category, v.video_id, v.first_day, d.day, max({'at': s.fetched_at, 'views': s.views}).views AS views
  FROM videos v JOIN days d ON d.day >= v.first_day JOIN snapshots s ON s.video_id = v.video_id AND s.day <= d.day
  GROUP BY ALL
),
compared AS (SELECT *, lag(views) OVER (PARTITION BY video_id ORDER BY day) AS before FROM held)
""") + """
SELECT category, day, count(*) AS n_videos, CAST(sum(views) AS BIGINT) AS total_views,
  CAST(coalesce(sum(views) FILTER (WHERE day = first_day), 0) AS BIGINT) AS views_new,
  CAST(coalesce(sum(views - before), 0) AS BIGINT) AS views_gained
FROM compared GROUP BY 1, 2
"""
