"""End-to-end jobs: read raw folders or stored tables, compute, write outputs.

Each job replaces only its own output path and refuses an output that
overlaps its input.  Jobs return the figures they report (rows written,
items dropped) so callers can log or check them.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcat.functions.fields import COUNTERS
from vidcat.functions.payloads import has_items_key
from vidcat.functions.render import video_tsv_line
from vidcat.operators import audit, crawl, history, ingest
from vidcat.operators.cleaning import VIDEO_SCHEMA, clean_lines
from vidcat.plans import publish
from vidcat.plans.raw_lines import PREVIEW_ROWS
from vidcat.sources import text, writers
from vidcat.sources.versions import BucketedTable

log = logging.getLogger("vidcat")


def clean(spark: SparkSession, input_dir: str, output_dir: str) -> int:
    """Clean every TSV file under `input_dir` (subfolders included) into a Parquet table."""
    writers.check_output(output_dir, input_dir)
    videos = clean_lines(text.read_video_lines(spark, input_dir))
    writers.write_table(videos, output_dir, input_dir)
    n = spark.read.parquet(output_dir).count()
    log.info("clean: %d rows written to %s", n, output_dir)
    return n


def reports(spark: SparkSession, table_dir: str, output_root: str) -> dict[str, tuple[int, int]]:
    """Write the nine published reports of a clean table; returns records taken in and lines written for each."""
    written = publish.write_reports(spark.read.parquet(table_dir), output_root, table_dir)
    for name, (records, lines) in written.items():
        log.info("%s: %d records processed, %d lines written", name, records, lines)
    return written


def views_by_video_id(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """`video_id<TAB>views` for every line with integer views, sorted by id, from all subfolders."""
    rows = audit.views_by_id(text.read_video_lines(spark, input_dir)).orderBy("video_id", "views")
    writers.write_lines(rows.select(writers.tsv_key_value("video_id", "views").alias("value")), output_dir, input_dir)


def duplicate_audit(spark: SparkSession, input_dir: str, audit_dir: str) -> tuple[int, int]:
    """Print distinct lines and ids among seven-field lines; write a 100-line preview.

    Only the `preview` folder inside `audit_dir` is replaced; other results
    there stay.
    """
    lines = text.read_video_lines(spark, input_dir)
    row = audit.duplicate_counts(lines).collect()[0]
    print(f"distinct lines: {row['distinct_lines']}, distinct ids: {row['distinct_ids']}")
    preview(spark, input_dir, os.path.join(audit_dir, "preview"))
    return row["distinct_lines"], row["distinct_ids"]


def preview(spark: SparkSession, input_dir: str, output_dir: str, n: int = PREVIEW_ROWS) -> None:
    """The first `n` raw lines by file and position, unfiltered, as text."""
    writers.write_lines(text.first_lines(spark, input_dir, n), output_dir, input_dir, single_file=True)


def quarantine(spark: SparkSession, input_dir: str, accepted_dir: str, quarantine_dir: str) -> dict[str, int]:
    """Split raw lines: cleaned table of seven-field lines, quarantine of the rest with a reason."""
    writers.check_output(accepted_dir, input_dir, quarantine_dir)
    lines = text.read_numbered_lines(spark, input_dir)
    rejected = audit.quarantine(lines)
    writers.write_table(rejected, quarantine_dir, input_dir)
    n_accepted_lines = lines.filter(audit.field_count("value") == 7).count()
    n_rows = clean(spark, input_dir, accepted_dir)
    n_rejected = spark.read.parquet(quarantine_dir).count()
    return {"accepted_lines": n_accepted_lines, "rejected_lines": n_rejected, "videos": n_rows}


def compact(spark: SparkSession, input_dir: str, output_dir: str, num_files: int = 1) -> None:
    """Merge many small TSV files into `num_files` files; lines never fuse or split."""
    writers.compact(text.read_video_lines(spark, input_dir), output_dir, num_files, input_dir)


def export_tsv(spark: SparkSession, table_dir: str, output_dir: str) -> None:
    """The clean table back as seven-field TSV with `null` for missing values."""
    videos = spark.read.parquet(table_dir)
    writers.write_lines(videos.select(video_tsv_line().alias("value")), output_dir, table_dir)


def ingest_responses(spark: SparkSession, responses_path: str, categories_path: str, id_lists_dir: str, output_dir: str) -> dict[str, int]:
    """Stored answers of listed ids to seven-field TSV; error bodies skipped, unknown categories counted."""
    responses = spark.read.parquet(responses_path)
    n_error = responses.filter(~has_items_key("body")).count()
    items = ingest.flatten_video_responses(responses)
    ids = text.read_id_list_files(spark, id_lists_dir).withColumn("line_no", F.lit(None).cast("bigint"))
    cats = ingest.flatten_categories(spark.read.parquet(categories_path))
    listed = ingest.lookup_videos(items, ids)
    n_unknown = ingest.count_unknown_category(listed, cats).collect()[0]["n_unknown"]
    table = ingest.attach_category(listed, cats)
    writers.write_lines(table.select(video_tsv_line().alias("value")), output_dir, responses_path, categories_path, id_lists_dir)
    log.info("ingest: %d error bodies skipped, %d items dropped for unknown category", n_error, n_unknown)
    return {"error_bodies": n_error, "unknown_category_items": n_unknown}


def build_table(spark: SparkSession, responses_path: str, categories_path: str, id_lines_path: str, output_dir: str) -> dict[str, int]:
    """Clean one-row-per-video table from stored answers; reports rows written and items dropped."""
    items = ingest.flatten_video_responses(spark.read.parquet(responses_path))
    cats = ingest.flatten_categories(spark.read.parquet(categories_path))
    listed = ingest.lookup_videos(items, spark.read.parquet(id_lines_path))
    n_unknown = ingest.count_unknown_category(listed, cats).collect()[0]["n_unknown"]
    writers.write_table(ingest.build_videos(ingest.attach_category(listed, cats)), output_dir, responses_path, categories_path, id_lines_path)
    n = spark.read.parquet(output_dir).count()
    return {"rows_written": n, "items_dropped": n_unknown}


def current_videos(spark: SparkSession, table_dir: str) -> BucketedTable:
    """The video table that `upsert` keeps: `.read()` gives its rows, `.replaced_folders()` what may be removed."""
    return BucketedTable(spark, table_dir, "video_id", VIDEO_SCHEMA)


def upsert(spark: SparkSession, table_dir: str, updates: DataFrame) -> int:
    """Merge updates (with `fetched_at`) into the stored video table; returns the buckets rewritten.

    A video's latest update replaces its row, new videos are added and all
    other buckets stay as they are.  A stopped run changes nothing and can be
    started again; the same updates once more give the same table.
    """
    return current_videos(spark, table_dir).merge(updates, ingest.upsert)


OBSERVATION_SCHEMA = "video_id STRING, fetched_at TIMESTAMP, views BIGINT, likes BIGINT, dislikes BIGINT, comments BIGINT, changed BOOLEAN, valid_to TIMESTAMP"


def _observations(spark: SparkSession, table_dir: str) -> BucketedTable:
    return BucketedTable(spark, table_dir, "video_id", OBSERVATION_SCHEMA)


def add_to_history(spark: SparkSession, responses_path: str, table_dir: str) -> int:
    """Add stored answers to the history of videos, whenever they were fetched; returns the buckets rewritten.

    The table keeps every fetch, also of unchanged statistics: a late answer
    in between can turn such a fetch into a change.  So any order of adding
    gives the history that building it anew would.
    """
    def combined(old: DataFrame, fresh: DataFrame) -> DataFrame:
        return history.mark_changes(history.states_over_time(old.select(*fresh.columns).unionByName(fresh)))

    writers.check_output(table_dir, responses_path)
    items = ingest.flatten_video_responses(spark.read.parquet(responses_path)).filter("video_id IS NOT NULL")
    return _observations(spark, table_dir).merge(items.select("video_id", "fetched_at", *COUNTERS), combined)


def video_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored history: one row per lasting state of a video."""
    return history.history(_observations(spark, table_dir).read())


class ValidationError(RuntimeError):
    pass


def validate(spark: SparkSession, table_dir: str) -> dict[str, int]:
    """Count invariant violations, write them next to the table, fail on duplicates or negatives."""
    counts = audit.validation_counts(spark.read.parquet(table_dir))
    out = table_dir.rstrip("/") + "_validation"
    counts.coalesce(1).write.mode("overwrite").parquet(out)
    result = {r["rule"]: r["n_violations"] for r in spark.read.parquet(out).collect()}
    if result.get("duplicate_id", 0) > 0 or result.get("negative_counter", 0) > 0:
        raise ValidationError(f"video table {table_dir} breaks its invariants: {result}")
    return result


def scrape(spark: SparkSession, manifests_path: str, blocks_path: str, output_dir: str) -> dict[str, int]:
    """One id-list folder per vertical from manifests and the latest download of each listed block."""
    manifests = spark.read.parquet(manifests_path)
    blocks = spark.read.parquet(blocks_path)
    listings = crawl.expand_manifest(manifests).select("block_url").distinct()
    latest = crawl.latest_download(blocks)
    status = listings.join(latest, "block_url", "left").agg(
        F.count(F.when(F.col("body").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("body").isNotNull() & ~crawl.block_is_ok("body"), 1)).alias("unparsable"),
    ).collect()[0]
    if status["missing"] or status["unparsable"]:
        log.warning("scrape: skipped %d missing and %d unparsable blocks", status["missing"], status["unparsable"])
    ids = crawl.scrape_ids(manifests, blocks).withColumnRenamed("video_id", "value")
    writers.write_partitioned_lines(ids, output_dir, "vertical", "value", manifests_path, blocks_path)
    return {"missing_blocks": status["missing"], "unparsable_blocks": status["unparsable"]}


def refetch(spark: SparkSession, id_lines_path: str, responses_path: str, output_dir: str) -> None:
    """Write the listed-but-unanswered ids as new id lists, one folder per original id file."""
    listed = ingest.read_id_lists(spark.read.parquet(id_lines_path)).select(F.col("file_name").alias("id_file"), "video_id")
    answered = ingest.answered_ids(ingest.flatten_video_responses(spark.read.parquet(responses_path)))
    missing = listed.distinct().join(answered, "video_id", "left_anti").withColumnRenamed("video_id", "value")
    writers.write_partitioned_lines(missing, output_dir, "id_file", "value", id_lines_path, responses_path)


def plan_requests(spark: SparkSession, manifests_path: str, blocks_path: str, responses_path: str, output_dir: str) -> dict[str, int]:
    """Write what the newer crawl found and nobody has fetched as id lists, one `<vertical>.txt` each."""
    scraped = crawl.scrape_ids(spark.read.parquet(manifests_path), spark.read.parquet(blocks_path))
    planned = crawl.unanswered_ids(scraped, ingest.flatten_video_responses(spark.read.parquet(responses_path)))
    replaced = writers.write_named_files(planned, output_dir, "vertical", "video_id", manifests_path, blocks_path, responses_path)
    if replaced:
        log.info("plan: the former lists are kept in %s", replaced)
    lists = text.read_id_list_files(spark, output_dir)
    return {"verticals": lists.select("vertical").distinct().count(), "ids": lists.count()}
