"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows
from vidcat.plans import crawl, history, publish, raw_lines, reports, responses, unify
from vidcat.streaming import replay

PAIRS = {
    "clean_video_lines": (reports.clean_video_lines, reports.CLEAN_VIDEO_LINES_SQL),
    "top_viewed_videos": (reports.top_viewed_videos, reports.TOP_VIEWED_VIDEOS_SQL),
    "top_liked_videos": (reports.top_liked_videos, reports.TOP_LIKED_VIDEOS_SQL),
    "top_disliked_videos": (reports.top_disliked_videos, reports.TOP_DISLIKED_VIDEOS_SQL),
    "top_commented_videos": (reports.top_commented_videos, reports.TOP_COMMENTED_VIDEOS_SQL),
    "videos_per_category": (reports.videos_per_category, reports.VIDEOS_PER_CATEGORY_SQL),
    "top_years_by_uploads": (reports.top_years_by_uploads, reports.TOP_YEARS_BY_UPLOADS_SQL),
    "top_categories_by_avg_views": (reports.top_categories_by_avg_views, reports.TOP_CATEGORIES_BY_AVG_VIEWS_SQL),
    "avg_views_by_year_category": (reports.avg_views_by_year_category, reports.AVG_VIEWS_BY_YEAR_CATEGORY_SQL),
    "top_videos_per_year": (reports.top_videos_per_year, reports.TOP_VIDEOS_PER_YEAR_SQL),
    "top_categories_per_year": (reports.top_categories_per_year, reports.TOP_CATEGORIES_PER_YEAR_SQL),
    "top_videos_per_category": (reports.top_videos_per_category, reports.TOP_VIDEOS_PER_CATEGORY_SQL),
    "processed_records": (reports.processed_records, reports.PROCESSED_RECORDS_SQL),
    "category_share_by_year": (reports.category_share_by_year, reports.CATEGORY_SHARE_BY_YEAR_SQL),
    "uploads_growth_by_year": (reports.uploads_growth_by_year, reports.UPLOADS_GROWTH_BY_YEAR_SQL),
    "category_rank_change_by_year": (reports.category_rank_change_by_year, reports.CATEGORY_RANK_CHANGE_BY_YEAR_SQL),
    "engagement_by_category": (reports.engagement_by_category, reports.ENGAGEMENT_BY_CATEGORY_SQL),
    "views_histogram_by_category": (reports.views_histogram_by_category, reports.VIEWS_HISTOGRAM_BY_CATEGORY_SQL),
    "parse_video_lines": (raw_lines.parse_video_lines, raw_lines.PARSE_VIDEO_LINES_SQL),
    "lines_with_seven_fields": (raw_lines.lines_with_seven_fields, raw_lines.LINES_WITH_SEVEN_FIELDS_SQL),
    "lines_with_min_seven_fields": (raw_lines.lines_with_min_seven_fields, raw_lines.LINES_WITH_MIN_SEVEN_FIELDS_SQL),
    "distinct_lines": (raw_lines.distinct_lines, raw_lines.DISTINCT_LINES_SQL),
    "preview_lines": (raw_lines.preview_lines, raw_lines.PREVIEW_LINES_SQL),
    "best_line_per_video": (raw_lines.best_line_per_video, raw_lines.BEST_LINE_PER_VIDEO_SQL),
    "views_by_video_id": (raw_lines.views_by_video_id, raw_lines.VIEWS_BY_VIDEO_ID_SQL),
    "duplicate_audit": (raw_lines.duplicate_audit, raw_lines.DUPLICATE_AUDIT_SQL),
    "quarantine_bad_lines": (raw_lines.quarantine_bad_lines, raw_lines.QUARANTINE_BAD_LINES_SQL),
    "line_quality_report": (raw_lines.line_quality_report, raw_lines.LINE_QUALITY_REPORT_SQL),
    "publication_time_audit": (raw_lines.publication_time_audit, raw_lines.PUBLICATION_TIME_AUDIT_SQL),
    "most_repeated_ids_in_lines": (raw_lines.most_repeated_ids_in_lines, raw_lines.MOST_REPEATED_IDS_IN_LINES_SQL),
    "conflicting_lines_by_video": (raw_lines.conflicting_lines_by_video, raw_lines.CONFLICTING_LINES_BY_VIDEO_SQL),
    "compact_video_files": (raw_lines.compact_video_files, raw_lines.COMPACT_VIDEO_FILES_SQL),
    "export_videos_tsv": (raw_lines.export_videos_tsv, raw_lines.EXPORT_VIDEOS_TSV_SQL),
    "validate_video_table": (raw_lines.validate_video_table, raw_lines.VALIDATE_VIDEO_TABLE_SQL),
    "median_views_by_category": (raw_lines.median_views_by_category, raw_lines.MEDIAN_VIEWS_BY_CATEGORY_SQL),
    "flatten_video_responses": (responses.flatten_video_responses, responses.FLATTEN_VIDEO_RESPONSES_SQL),
    "flatten_categories": (responses.flatten_categories, responses.FLATTEN_CATEGORIES_SQL),
    "attach_category": (responses.attach_category, responses.ATTACH_CATEGORY_SQL),
    "count_unknown_category": (responses.count_unknown_category, responses.COUNT_UNKNOWN_CATEGORY_SQL),
    "lookup_videos": (responses.lookup_videos, responses.LOOKUP_VIDEOS_SQL),
    "read_id_lists": (responses.read_id_lists, responses.READ_ID_LISTS_SQL),
    "ingest_video_responses": (responses.ingest_video_responses, responses.INGEST_VIDEO_RESPONSES_SQL),
    "build_video_table": (responses.build_video_table, responses.BUILD_VIDEO_TABLE_SQL),
    "upsert_videos_from_responses": (responses.upsert_videos_from_responses, responses.UPSERT_VIDEOS_FROM_RESPONSES_SQL),
    "refetch_missing_ids": (responses.refetch_missing_ids, responses.REFETCH_MISSING_IDS_SQL),
    "id_coverage_by_vertical": (responses.id_coverage_by_vertical, responses.ID_COVERAGE_BY_VERTICAL_SQL),
    "unknown_category_ids": (responses.unknown_category_ids, responses.UNKNOWN_CATEGORY_IDS_SQL),
    "reconcile_lines_and_responses": (responses.reconcile_lines_and_responses, responses.RECONCILE_LINES_AND_RESPONSES_SQL),
    "videos_per_vertical_category": (responses.videos_per_vertical_category, responses.VIDEOS_PER_VERTICAL_CATEGORY_SQL),
    "fetch_progress_by_hour": (responses.fetch_progress_by_hour, responses.FETCH_PROGRESS_BY_HOUR_SQL),
    "retried_requests_audit": (responses.retried_requests_audit, responses.RETRIED_REQUESTS_AUDIT_SQL),
    "view_growth_between_fetches": (responses.view_growth_between_fetches, responses.VIEW_GROWTH_BETWEEN_FETCHES_SQL),
    "expand_manifest": (crawl.expand_manifest, crawl.EXPAND_MANIFEST_SQL),
    "extract_block_ids": (crawl.extract_block_ids, crawl.EXTRACT_BLOCK_IDS_SQL),
    "scrape_video_ids": (crawl.scrape_video_ids, crawl.SCRAPE_VIDEO_IDS_SQL),
    "crawl_diff_by_vertical": (crawl.crawl_diff_by_vertical, crawl.CRAWL_DIFF_BY_VERTICAL_SQL),
    "block_download_audit": (crawl.block_download_audit, crawl.BLOCK_DOWNLOAD_AUDIT_SQL),
    "batch_video_ids": (crawl.batch_video_ids, crawl.BATCH_VIDEO_IDS_SQL),
    "stream_clean_video_lines": (replay.stream_clean_video_lines, replay.STREAM_CLEAN_VIDEO_LINES_SQL),
    "compact_video_changes": (replay.compact_video_changes, replay.COMPACT_VIDEO_CHANGES_SQL),
    "stream_category_counts": (replay.stream_category_counts, replay.STREAM_CATEGORY_COUNTS_SQL),
    "stream_ingest_responses": (replay.stream_ingest_responses, replay.STREAM_INGEST_RESPONSES_SQL),
    "stream_items_per_hour": (replay.stream_items_per_hour, replay.STREAM_ITEMS_PER_HOUR_SQL),
    "publish_reports": (publish.publish_reports, publish.PUBLISH_REPORTS_SQL),
    "vertical_overlap": (crawl.vertical_overlap, crawl.VERTICAL_OVERLAP_SQL),
    "plan_new_crawl_requests": (crawl.plan_new_crawl_requests, crawl.PLAN_NEW_CRAWL_REQUESTS_SQL),
    "superseded_snapshots_by_file": (raw_lines.superseded_snapshots_by_file, raw_lines.SUPERSEDED_SNAPSHOTS_BY_FILE_SQL),
    "views_concentration_by_category": (raw_lines.views_concentration_by_category, raw_lines.VIEWS_CONCENTRATION_BY_CATEGORY_SQL),
    "uploads_by_weekday_hour": (reports.uploads_by_weekday_hour, reports.UPLOADS_BY_WEEKDAY_HOUR_SQL),
    "unify_video_sources": (unify.unify_video_sources, unify.UNIFY_VIDEO_SOURCES_SQL),
    "trace_listed_ids": (unify.trace_listed_ids, unify.TRACE_LISTED_IDS_SQL),
    "score_videos_among_peers": (reports.score_videos_among_peers, reports.SCORE_VIDEOS_AMONG_PEERS_SQL),
    "views_growth_by_category": (responses.views_growth_by_category, responses.VIEWS_GROWTH_BY_CATEGORY_SQL),
    "title_at_fetch_time": (history.title_at_fetch_time, history.TITLE_AT_FETCH_TIME_SQL),
    "build_video_history": (history.build_video_history, history.BUILD_VIDEO_HISTORY_SQL),
    "category_views_by_day": (history.category_views_by_day, history.CATEGORY_VIEWS_BY_DAY_SQL),
    "category_title_history": (crawl.category_title_history, crawl.CATEGORY_TITLE_HISTORY_SQL),
}

# preview_lines and the ordered top-k reports are compared in order.
ORDERED = {"preview_lines", "views_by_video_id"}


def _folders():
    out = [sf_dir("sf0.001")]
    odd = sf_dir("odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, name, folder):
    fn, sql = PAIRS[name]
    assert_same_rows(fn(spark, folder), folder, sql, ordered=name in ORDERED)
