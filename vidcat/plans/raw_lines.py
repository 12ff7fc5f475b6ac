"""Queries over raw lines: typing, filtering, profiling and text output.

They read `video_lines` as stored, one row per physical line of the
merged TSV files, including empty, junk and repeated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcat.functions.render import video_tsv_line
from vidcat.operators import audit
from vidcat.operators.cleaning import (
    best_line_per_video as best_line_per_video_op,
    clean_lines,
    cut_fused_records,
    distinct_lines as distinct_lines_op,
    filter_exact_arity,
    filter_min_arity,
    head_lines,
    parse_lines,
)
from vidcat.operators.exact_quantiles import concentration_by_group, exact_median_by_group
from vidcat.plans import publish, reports
from vidcat.plans.sql_fragments import PARSED_SEVEN_FIELD_LINES_CTE, with_clean_videos
from vidcat.sources.scratch import ScratchTable
from vidcat.sources.tables import read_table, video_lines

PREVIEW_ROWS = 100
MOST_REPEATED_K = 20

_FIELDS = "string_split(regexp_replace(value, '\\t+$', ''), chr(9))"
_N_FIELDS = f"CASE WHEN regexp_replace(value, '\\t+$', '') = '' THEN 0 ELSE len({_FIELDS}) END"


def parse_video_lines(spark: SparkSession, data_dir: str, on_error: str = "null") -> DataFrame:
    """Every raw line typed by position; NULL where a field is missing or malformed."""
    return parse_lines(video_lines(spark, data_dir), on_error=on_error)


PARSE_VIDEO_LINES_SQL = r"""
WITH s AS (SELECT file_name, line_no, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS fl FROM video_lines)
SELECT file_name, line_no, fl[1] AS video_id,
  CASE WHEN regexp_full_match(fl[2], '-?[0-9]+') THEN TRY_CAST(fl[2] AS BIGINT) END AS views,
  CASE WHEN regexp_full_match(fl[3], '-?[0-9]+') THEN TRY_CAST(fl[3] AS BIGINT) END AS likes,
  CASE WHEN regexp_full_match(fl[4], '-?[0-9]+') THEN TRY_CAST(fl[4] AS BIGINT) END AS dislikes,
  CASE WHEN regexp_full_match(fl[5], '-?[0-9]+') THEN TRY_CAST(fl[5] AS BIGINT) END AS comments,
  CASE WHEN len(fl) >= 6 THEN fl[6] END AS category,
  CASE WHEN regexp_full_match(fl[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?(Z|[+-][0-9]{2}:[0-9]{2})')
            AND substr(fl[7], 12, 2) < '24'
       THEN TRY_CAST(regexp_extract(fl[7], '^[0-9-]+T[0-9:]+(\.[0-9]{3})?') AS TIMESTAMP) END AS published_at
FROM s
"""


def lines_with_seven_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with exactly seven fields, copies included."""
    return filter_exact_arity(video_lines(spark, data_dir).select("file_name", "line_no", "value"))


LINES_WITH_SEVEN_FIELDS_SQL = f"SELECT file_name, line_no, value FROM video_lines WHERE {_N_FIELDS} = 7"


def lines_with_min_seven_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with seven or more fields; eight-field and fused lines stay."""
    return filter_min_arity(video_lines(spark, data_dir).select("file_name", "line_no", "value"))


LINES_WITH_MIN_SEVEN_FIELDS_SQL = f"SELECT file_name, line_no, value FROM video_lines WHERE {_N_FIELDS} >= 7"


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct line text."""
    return distinct_lines_op(video_lines(spark, data_dir))


DISTINCT_LINES_SQL = "SELECT DISTINCT value FROM video_lines"


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred raw lines by file name and line number, unfiltered."""
    return head_lines(video_lines(spark, data_dir).select("file_name", "line_no", "value"), PREVIEW_ROWS)


PREVIEW_LINES_SQL = f"SELECT file_name, line_no, value FROM video_lines ORDER BY file_name, line_no LIMIT {PREVIEW_ROWS}"


def best_line_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """One parsed seven-field line per id, missing counters left NULL."""
    seven = filter_exact_arity(video_lines(spark, data_dir).select("value"))
    return best_line_per_video_op(parse_lines(seven, keep=()))


BEST_LINE_PER_VIDEO_SQL = "WITH " + PARSED_SEVEN_FIELD_LINES_CTE + """
SELECT video_id, views, likes, dislikes, comments, category, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST,
    dislikes DESC NULLS LAST, comments DESC NULLS LAST, category DESC NULLS LAST, published_at DESC NULLS LAST) AS rn
  FROM parsed_seven) WHERE rn = 1
"""


def views_by_video_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line's (video_id, views) where views is an integer, sorted by id then views."""
    return audit.views_by_id(video_lines(spark, data_dir)).orderBy("video_id", "views")


VIEWS_BY_VIDEO_ID_SQL = f"""
SELECT fl[1] AS video_id, CAST(fl[2] AS BIGINT) AS views FROM (SELECT {_FIELDS} AS fl FROM video_lines)
WHERE len(fl) >= 2 AND regexp_full_match(fl[2], '-?[0-9]+') AND TRY_CAST(fl[2] AS BIGINT) IS NOT NULL
ORDER BY video_id, views
"""


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines and distinct ids among seven-field lines; a gap means conflicting lines."""
    return audit.duplicate_counts(video_lines(spark, data_dir))


DUPLICATE_AUDIT_SQL = f"""
SELECT count(DISTINCT value) AS distinct_lines, count(DISTINCT fl[1]) AS distinct_ids
FROM (SELECT value, {_FIELDS} AS fl FROM video_lines) WHERE len(fl) = 7
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines (not seven fields) with their field count and reason."""
    return audit.quarantine(video_lines(spark, data_dir))


QUARANTINE_BAD_LINES_SQL = f"""
SELECT file_name, line_no, value, CAST(n AS INTEGER) AS n_fields,
  CASE WHEN n = 0 THEN 'empty' WHEN n < 7 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM (SELECT file_name, line_no, value, {_N_FIELDS} AS n FROM video_lines) WHERE n <> 7
"""


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per field count, with trailing-tab and distinct-text counts."""
    return audit.line_quality(video_lines(spark, data_dir))


LINE_QUALITY_REPORT_SQL = f"""
SELECT CAST(n AS INTEGER) AS n_fields, count(*) AS n_lines,
  count(*) FILTER (WHERE ends_with(value, chr(9))) AS n_trailing_tab, count(DISTINCT value) AS n_distinct
FROM (SELECT value, {_N_FIELDS} AS n FROM video_lines) GROUP BY n
"""


def publication_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How publication times of seven-field lines are written."""
    return audit.publication_time_forms(video_lines(spark, data_dir))


PUBLICATION_TIME_AUDIT_SQL = f"""
WITH t AS (SELECT fl[7] AS p FROM (SELECT {_FIELDS} AS fl FROM video_lines) WHERE len(fl) = 7),
v AS (SELECT p, regexp_full_match(p, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{3}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
        AND substr(p, 12, 2) < '24'
        AND TRY_CAST(regexp_extract(p, '^[0-9-]+T[0-9:]+(\\.[0-9]{{3}})?') AS TIMESTAMP) IS NOT NULL AS ok FROM t)
SELECT CASE WHEN ok AND regexp_full_match(p, '.*\\.[0-9]{{3}}Z') THEN 'z_millis'
            WHEN ok AND regexp_full_match(p, '.*:[0-9]{{2}}Z') THEN 'z_seconds'
            WHEN ok THEN 'offset' ELSE 'invalid' END AS form, count(*) AS n_lines
FROM v GROUP BY 1
"""


def most_repeated_ids_in_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 ids on the most seven-field lines, with their distinct texts."""
    per_id = audit.lines_per_id(video_lines(spark, data_dir))
    from vidcat.operators.ranking import top_k

    return top_k(per_id, "n_lines", MOST_REPEATED_K, ["video_id"], ["video_id", "n_lines", "n_distinct"])


MOST_REPEATED_IDS_IN_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, video_id) AS INTEGER) AS rank, video_id, n_lines, n_distinct FROM (
  SELECT fl[1] AS video_id, count(*) AS n_lines, count(DISTINCT value) AS n_distinct
  FROM (SELECT value, {_FIELDS} AS fl FROM video_lines) WHERE len(fl) = 7 GROUP BY 1)
ORDER BY n_lines DESC, video_id LIMIT {MOST_REPEATED_K}
"""


def conflicting_lines_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose seven-field lines disagree, with the spread of their views."""
    per_id = audit.lines_per_id(video_lines(spark, data_dir))
    return per_id.filter(F.col("n_distinct") > 1).select("video_id", "n_lines", "n_distinct", "min_views", "max_views")


CONFLICTING_LINES_BY_VIDEO_SQL = f"""
SELECT video_id, n_lines, n_distinct, min_views, max_views FROM (
  SELECT fl[1] AS video_id, count(*) AS n_lines, count(DISTINCT value) AS n_distinct,
    min(CASE WHEN regexp_full_match(fl[2], '-?[0-9]+') THEN TRY_CAST(fl[2] AS BIGINT) END) AS min_views,
    max(CASE WHEN regexp_full_match(fl[2], '-?[0-9]+') THEN TRY_CAST(fl[2] AS BIGINT) END) AS max_views
  FROM (SELECT value, {_FIELDS} AS fl FROM video_lines) WHERE len(fl) = 7 GROUP BY 1)
WHERE n_distinct > 1
"""


def compact_video_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line once per occurrence, unchanged: the content of the compacted files."""
    return video_lines(spark, data_dir).select("value")


COMPACT_VIDEO_FILES_SQL = "SELECT value FROM video_lines"


def export_videos_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean video table as seven-field TSV lines."""
    return reports.clean_videos(spark, data_dir).select(video_tsv_line().alias("value"))


EXPORT_VIDEOS_TSV_SQL = with_clean_videos(
    "SELECT concat_ws(chr(9), video_id, CAST(views AS VARCHAR), CAST(likes AS VARCHAR), CAST(dislikes AS VARCHAR),"
    " CAST(comments AS VARCHAR), category, coalesce(strftime(published_at, '%Y-%m-%dT%H:%M:%S.%g') || 'Z', 'null')) AS value FROM videos"
)


def validate_video_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the clean table's five invariants."""
    return audit.validation_counts(reports.clean_videos(spark, data_dir))


VALIDATE_VIDEO_TABLE_SQL = with_clean_videos(
    ", d AS (SELECT count(*) AS n FROM videos GROUP BY video_id HAVING count(*) > 1)"
    " SELECT 'duplicate_id' AS rule, CAST(coalesce((SELECT sum(n) FROM d), 0) AS BIGINT) AS n_violations"
    " UNION ALL SELECT 'null_published_at', count(*) FILTER (WHERE published_at IS NULL) FROM videos"
    " UNION ALL SELECT 'id_not_11_chars', count(*) FILTER (WHERE length(video_id) <> 11) FROM videos"
    " UNION ALL SELECT 'negative_counter', count(*) FILTER (WHERE views < 0 OR likes < 0 OR dislikes < 0 OR comments < 0) FROM videos"
    " UNION ALL SELECT 'empty_category', count(*) FILTER (WHERE regexp_full_match(category, '\\s*')) FROM videos"
)


def median_views_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median views per category, with the video count."""
    videos = reports.undated_videos(spark, data_dir)
    return exact_median_by_group(videos, "category", "views", "median_views", "n_videos").select(
        "category", "n_videos", "median_views"
    )


def views_concentration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each category's views rest on its few biggest videos."""
    videos = ScratchTable(clean_lines(video_lines(spark, data_dir), last="category").select("category", "views"), "views").df
    found = concentration_by_group(videos, "category", "views")
    return found.select("category", F.col("n").alias("n_videos"), "top_share", F.col("half").alias("half_videos"))


VIEWS_CONCENTRATION_BY_CATEGORY_SQL = with_clean_videos("""
, r AS (
  SELECT category, views, row_number() OVER w AS rank, count(*) OVER (PARTITION BY category) AS n,
    sum(views::HUGEINT) OVER (PARTITION BY category) AS total,
    sum(views::HUGEINT) OVER (w ROWS UNBOUNDED PRECEDING) AS so_far
  FROM videos WINDOW w AS (PARTITION BY category ORDER BY views DESC, video_id)
)
SELECT category, count(*) AS n_videos,
  CASE WHEN any_value(total) <> 0 THEN CAST(sum(views::HUGEINT) FILTER (WHERE rank <= (n + 99) // 100) AS DOUBLE) / any_value(total) END AS top_share,
  CASE WHEN any_value(total) = 0 THEN 0 ELSE 1 + count(*) FILTER (WHERE 2 * so_far < total) END AS half_videos
FROM r GROUP BY category
""")

MEDIAN_VIEWS_BY_CATEGORY_SQL = with_clean_videos(
    "SELECT category, count(*) AS n_videos, CAST(median(views) AS DOUBLE) AS median_views FROM videos GROUP BY category"
)


# --- published report text -------------------------------------------------------

SEVEN_REPORTS = (
    "top_viewed_videos", "top_liked_videos", "top_disliked_videos", "videos_per_category",
    "top_years_by_uploads", "top_categories_by_avg_views", "avg_views_by_year_category",
)


def render_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven oldest reports as their tuple text lines, one row per report row, from one clean table."""
    return publish.report_lines(ScratchTable(reports.clean_videos(spark, data_dir), "videos").df, SEVEN_REPORTS)


def superseded_snapshots_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched file, how many lines newer files have superseded: a share of 1 means that it holds nothing current."""
    return audit.superseded_by_file(read_table(spark, data_dir, "fetched_lines"))


SUPERSEDED_SNAPSHOTS_BY_FILE_SQL = rf"""
WITH l AS (SELECT file_name, file_modified, {_FIELDS} AS fl FROM fetched_lines),
v AS (SELECT file_name, file_modified < max(file_modified) OVER (PARTITION BY fl[1]) AS old FROM l WHERE len(fl) = 7),
n AS (SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE old) AS n_superseded FROM v GROUP BY 1)
SELECT f.file_name, coalesce(n_lines, 0) AS n_lines, coalesce(n_superseded, 0) AS n_superseded,
  CAST(n_superseded AS DOUBLE) / n_lines AS superseded_share
FROM (SELECT DISTINCT file_name FROM fetched_lines) f LEFT JOIN n USING (file_name)
"""


def recover_fused_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean video table, with the videos whose lines a missing newline had fused."""
    return clean_lines(cut_fused_records(video_lines(spark, data_dir)))
