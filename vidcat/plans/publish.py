"""The nine published reports: their rows, their text lines and how many records each one took in.

All nine come from one clean video table, which is built and stored once.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcat.functions.render import double_text, tuple_line
from vidcat.operators import aggregation as agg
from vidcat.operators.cleaning import clean_lines
from vidcat.operators.ingest import build_videos
from vidcat.operators.ranking import top_k_per_group
from vidcat.plans import reports
from vidcat.plans.sql_fragments import with_clean_videos
from vidcat.sources import tables, writers
from vidcat.sources.scratch import ScratchTable, scratch_path


@dataclass(frozen=True)
class Report:
    """A report over the clean video table.

    `records` names what it takes in before any limit: videos, categories,
    years or pairs of year and category.  `order` sorts its lines.
    """

    rows: Callable[[DataFrame], DataFrame]
    line: tuple[str | Column, ...]
    records: str
    order: tuple[str | Column, ...]


def _best_videos(metric: str, text: Callable[[str], Column]) -> Report:
    return Report(lambda videos: reports.top_videos_by(videos, metric), (text(metric), "video_id"), "videos", ("rank",))


def published_reports() -> dict[str, Report]:
    """The nine reports by name; needs a running session."""
    views = double_text("avg_views")
    return {
        "top_viewed_videos": _best_videos("views", F.col),
        "top_liked_videos": _best_videos("likes", double_text),
        "top_disliked_videos": _best_videos("dislikes", double_text),
        "videos_per_category": Report(agg.videos_per_category, ("category", "n_videos"), "categories", ("category",)),
        "top_years_by_uploads": Report(reports.busiest_years, ("n_videos", "year"), "years", (F.desc("n_videos"), "year")),
        "top_categories_by_avg_views": Report(reports.categories_by_mean_views, (views, "category"), "categories", (F.desc("avg_views"), "category")),
        "avg_views_by_year_category": Report(agg.avg_views_by_year_category, ("year", "category", views), "pairs", ("year", "category")),
        "top_videos_per_year": Report(reports.best_videos_per_year, ("year", "rank", "video_id", "views"), "years", ("year", "rank")),
        "top_categories_per_year": Report(reports.best_categories_per_year, ("year", "rank", "category", views), "pairs", ("year", "rank")),
    }


def text_lines(report: Report, videos: DataFrame, name: str = "value") -> DataFrame:
    """A report's text lines, in its order within one file's worth of rows."""
    parts = [F.col(p) if isinstance(p, str) else p for p in report.line]
    rows = report.rows(videos).repartition(1).sortWithinPartitions(*report.order)
    return rows.select(tuple_line(*parts).alias(name))


def record_counts(videos: DataFrame) -> dict[str, int]:
    """How many videos, categories, years and pairs of both the table has, from one pass over it."""
    pairs = agg.with_year(videos).groupBy("year", "category").agg(F.count("*").alias("n"))
    return pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("videos"), F.count_distinct("category").alias("categories"),
        F.count_distinct("year").alias("years"), F.count("year").alias("pairs"),
    ).first().asDict()


def write_reports(videos: DataFrame, output_root: str, *inputs: str) -> dict[str, tuple[int, int]]:
    """Write each report into its own folder below `output_root`; returns records taken in and lines written.

    Other folders there stay.  `videos` is read for every report, so it should
    be a stored table.
    """
    records, written = record_counts(videos), {}
    for name, report in published_reports().items():
        path = os.path.join(output_root, name)
        writers.write_lines(text_lines(report, videos), path, *inputs)
        written[name] = (records[report.records], videos.sparkSession.read.text(path).count())
    return written


def publish_reports(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Clean the raw lines once, write all nine reports and state what each took in and wrote."""
    videos = ScratchTable(reports.clean_videos(spark, data_dir), "videos")
    written = write_reports(videos.df, output_root or scratch_path(spark, "reports"))
    videos.drop()
    return spark.createDataFrame([(name, *counts) for name, counts in written.items()], "report STRING, n_records BIGINT, n_lines BIGINT")


PUBLISH_REPORTS_SQL = with_clean_videos(rf"""
, dated AS (SELECT year(published_at) AS y, * FROM videos WHERE published_at IS NOT NULL),
n AS (
  SELECT (SELECT count(*) FROM videos) AS videos, (SELECT count(DISTINCT category) FROM videos) AS categories,
    (SELECT count(DISTINCT y) FROM dated) AS years, (SELECT count(*) FROM (SELECT DISTINCT y, category FROM dated)) AS pairs,
    (SELECT coalesce(sum(least(c, {reports.TOP_VIDEOS_PER_YEAR_K})), 0) FROM (SELECT count(*) AS c FROM dated GROUP BY y)) AS videos_in_years,
    (SELECT coalesce(sum(least(c, {reports.TOP_CATEGORIES_PER_YEAR_K})), 0) FROM (SELECT count(DISTINCT category) AS c FROM dated GROUP BY y)) AS categories_in_years
)
SELECT r.report, r.n_records, CAST(r.n_lines AS BIGINT) AS n_lines FROM n, LATERAL (VALUES
  ('top_viewed_videos', videos, least(videos, {reports.TOP_VIDEOS_K})),
  ('top_liked_videos', videos, least(videos, {reports.TOP_VIDEOS_K})),
  ('top_disliked_videos', videos, least(videos, {reports.TOP_VIDEOS_K})),
  ('videos_per_category', categories, categories),
  ('top_years_by_uploads', years, least(years, {reports.TOP_YEARS_K})),
  ('top_categories_by_avg_views', categories, least(categories, {reports.TOP_CATEGORIES_K})),
  ('avg_views_by_year_category', pairs, pairs),
  ('top_videos_per_year', years, videos_in_years),
  ('top_categories_per_year', pairs, categories_in_years)
) r(report, n_records, n_lines)
""")


def report_lines(videos: DataFrame, names: tuple[str, ...] | None = None) -> DataFrame:
    """(report, line) of the named reports, or all nine."""
    found = None
    for name, report in published_reports().items():
        if names is None or name in names:
            lines = text_lines(report, videos, "line").select(F.lit(name).alias("report"), "line")
            found = lines if found is None else found.unionByName(lines)
    return found


def refresh_reports(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Take newly fetched files into the clean table, publish the reports anew and list every line that changed.

    The best line of a video among all files is the better one of the clean
    table's and the new files', so the old raw lines aren't cleaned again.
    """
    old = ScratchTable(reports.clean_videos(spark, data_dir), "videos").df
    fetched = clean_lines(tables.read_table(spark, data_dir, "fetched_lines"))
    new = ScratchTable(build_videos(old.unionByName(fetched)), "videos").df
    write_reports(new, output_root or scratch_path(spark, "reports"))
    sides = report_lines(old).withColumn("change", F.lit("removed")).unionByName(report_lines(new).withColumn("change", F.lit("added")))
    changed = sides.groupBy("report", "line").agg(F.count("*").alias("n"), F.max("change").alias("change")).filter("n = 1")
    return changed.select("report", "change", "line")
