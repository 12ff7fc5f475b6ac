"""Stored tables sent through the streaming jobs once more, in the order in which they arrived.

Use it to fill a stream's table from an archive, or to check a job against a
batch query.  Spark writes one wave of rows after another into the folder that
the job watches.  After each wave the job takes in what is new and stops, so
every wave is also a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidcat.operators.ingest import flatten_categories
from vidcat.plans.reports import CLEAN_VIDEO_LINES_SQL
from vidcat.plans.responses import CATEGORIES_CTE, ITEMS_CTE, _with
from vidcat.sources import tables
from vidcat.sources.scratch import scratch_path
from vidcat.streaming import jobs

WAVES = 3


def waves(table: DataFrame, arrival: str, n: int = WAVES) -> list[DataFrame]:
    """`table` in up to `n` parts of about equal size, earlier arrivals first."""
    cuts = table.agg(F.percentile_approx(arrival, [i / n for i in range(1, n)])).first()[0] or []
    parts, rest = [], F.lit(True)
    for cut in sorted(set(cuts)):
        parts.append(table.filter(rest & (F.col(arrival) <= F.lit(cut))))
        rest = F.col(arrival) > F.lit(cut)
    return [*parts, table.filter(rest)]


def replay(parts: list[DataFrame], write: Callable[[DataFrame, str], None], start: Callable[[str, str, str], StreamingQuery],
           after_wave: Callable[[str], object] = lambda table_dir: None) -> str:
    """Write each part to a new source folder and run the job on it; returns the folder of the job's table."""
    source, table_dir, checkpoint = (scratch_path(parts[0].sparkSession, f"replay-{name}") for name in ("source", "table", "checkpoint"))
    for part in parts:
        write(part, source)
        start(source, table_dir, checkpoint).awaitTermination()
        after_wave(table_dir)
    return table_dir


def _write_lines(part: DataFrame, source: str) -> None:
    part.select("value").write.mode("append").option("lineSep", "\n").text(source)


def _write_answers(part: DataFrame, source: str) -> None:
    part.write.mode("append").parquet(source)


def stream_clean_video_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean video table, kept current while raw files arrive."""
    lines = waves(tables.video_lines(spark, data_dir), "file_modified")
    return jobs.clean_video_table(spark, replay(lines, _write_lines, lambda *at: jobs.start_clean_video_lines(spark, *at)))


STREAM_CLEAN_VIDEO_LINES_SQL = CLEAN_VIDEO_LINES_SQL


def compact_video_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean video table, whose change log is folded into one table after every wave."""
    lines = waves(tables.video_lines(spark, data_dir), "file_modified")
    table_dir = replay(lines, _write_lines, lambda *at: jobs.start_clean_video_lines(spark, *at), lambda at: jobs.fold_clean_video_table(spark, at))
    return jobs.clean_video_table(spark, table_dir)


COMPACT_VIDEO_CHANGES_SQL = CLEAN_VIDEO_LINES_SQL


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct videos per category, counted while raw files arrive."""
    lines = waves(tables.video_lines(spark, data_dir), "file_modified")
    return jobs.category_counts(spark, replay(lines, _write_lines, lambda *at: jobs.start_category_counts(spark, *at)))


STREAM_CATEGORY_COUNTS_SQL = r"""
SELECT fl[6] AS category, count(DISTINCT fl[1]) AS n_videos
FROM (SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS fl FROM video_lines)
WHERE len(fl) = 7 GROUP BY 1
"""


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's latest fetched statistics, applied while answers arrive."""
    categories = flatten_categories(tables.category_responses(spark, data_dir))
    answers = waves(tables.video_responses(spark, data_dir), "file_no")
    return jobs.latest_video_table(spark, replay(answers, _write_answers, lambda source, *at: jobs.start_ingest_responses(spark, source, categories, *at)))


STREAM_INGEST_RESPONSES_SQL = _with(ITEMS_CTE, CATEGORIES_CTE) + r"""
SELECT video_id, views, likes, dislikes, comments, category, published_at FROM (
  SELECT i.video_id, coalesce(i.views, 0) AS views, coalesce(i.likes, 0) AS likes, coalesce(i.dislikes, 0) AS dislikes,
         coalesce(i.comments, 0) AS comments, c.category, i.published_at,
         row_number() OVER (PARTITION BY i.video_id ORDER BY i.fetched_at DESC, coalesce(i.views, 0) DESC,
           coalesce(i.likes, 0) DESC, coalesce(i.dislikes, 0) DESC, coalesce(i.comments, 0) DESC,
           c.category DESC, i.published_at DESC NULLS LAST) AS rn
  FROM items i JOIN categories c ON c.category_id = i.category_id)
WHERE rn = 1
"""


def stream_items_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers and items per hour of fetch time, counted while answers arrive."""
    answers = waves(tables.video_responses(spark, data_dir), "file_no")
    return jobs.items_per_hour(spark, replay(answers, _write_answers, lambda *at: jobs.start_items_per_hour(spark, *at)))


STREAM_ITEMS_PER_HOUR_SQL = r"""
WITH r AS (
  SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN
      len(from_json(body, '{"items":[{"id":"VARCHAR"}]}').items) END AS n
  FROM video_responses
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_responses,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS n_items
FROM r GROUP BY 1
"""
