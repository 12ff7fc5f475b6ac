"""Streaming jobs over arriving raw TSV files and stored service answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidcat.functions.payloads import has_items_key, video_items
from vidcat.operators.cleaning import SURVIVOR_ORDER, VIDEO_COLUMNS, VIDEO_SCHEMA, fill_null_counts, filter_exact_arity, parse_lines
from vidcat.operators.ingest import attach_category, flatten_video_responses
from vidcat.functions.fields import field_at, split_fields
from vidcat.streaming.changelog import batch_writer, current_rows, fold_changes

RESPONSE_SOURCE_SCHEMA = "file_no BIGINT, id_file STRING, fetched_at TIMESTAMP, requested STRING, body STRING"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state on local disk (RocksDB) rather than the JVM heap, unless configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBacked" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _start(stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool, prepare=None, name: str | None = None) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table_dir, prepare))
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def raw_line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New TSV files of a folder as a stream of lines, oldest modification time first.

    Lines end at `\\n` only, so a carriage return stays inside its line.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(source_dir)


def response_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored service answers (Parquet files) as a stream."""
    reader = spark.readStream.schema(RESPONSE_SOURCE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


# --- clean video table from arriving raw files ------------------------------------------

def best_video_state(typed: DataFrame, order=SURVIVOR_ORDER) -> DataFrame:
    """Streaming aggregate: per video id, the greatest row seen so far."""
    best = typed.groupBy("video_id").agg(F.max(F.struct(*order)).alias("_b"))
    return best.select("video_id", *[F.col(f"_b.{c}").alias(c) for c in order])


def start_clean_video_lines(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the clean video table current while raw TSV files arrive."""
    _use_rocksdb_state(spark)
    lines = raw_line_stream(spark, source_dir, max_files_per_trigger)
    typed = fill_null_counts(parse_lines(filter_exact_arity(lines), keep=()))
    return _start(best_video_state(typed), table_dir, checkpoint, available_now)


def clean_video_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current clean video table kept by `start_clean_video_lines`."""
    return current_rows(spark, table_dir, VIDEO_SCHEMA, "video_id", SURVIVOR_ORDER, VIDEO_COLUMNS)


def fold_clean_video_table(spark: SparkSession, table_dir: str) -> int:
    """Fold the stream's finished batches into the stored table, also while it runs; returns their number."""
    return fold_changes(spark, table_dir, VIDEO_SCHEMA, "video_id", SURVIVOR_ORDER)


# --- latest fetched statistics from arriving answers ---------------------------------------

LATEST_ORDER = ("fetched_at", *SURVIVOR_ORDER)
LATEST_SCHEMA = "video_id STRING, fetched_at TIMESTAMP, " + VIDEO_SCHEMA.split(", ", 1)[1]


def start_ingest_responses(spark: SparkSession, source_dir: str, categories: DataFrame, table_dir: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply stored answers as they arrive, keeping each video's most recently fetched row.

    The state is the greatest (fetched_at, counters, ...) per id, so an
    answer that arrives late but was fetched earlier never replaces a newer
    one.  Error bodies are skipped and counted through the query's observed
    metrics (`n_responses`, `n_error_bodies`).
    """
    _use_rocksdb_state(spark)
    answers = response_stream(spark, source_dir, max_files_per_trigger).observe(
        "answers",
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(~has_items_key("body"), 1)).alias("n_error_bodies"),
    )
    items = flatten_video_responses(answers)
    titled = fill_null_counts(attach_category(items, categories, keep=("fetched_at",)))
    return _start(best_video_state(titled, LATEST_ORDER), table_dir, checkpoint, available_now)


def latest_video_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table kept by `start_ingest_responses`."""
    return current_rows(spark, table_dir, LATEST_SCHEMA, "video_id", LATEST_ORDER, VIDEO_COLUMNS)


# --- live distinct videos per category --------------------------------------------------------

def start_category_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Distinct video ids per category of seven-field lines, updated after every batch.

    The (category, video id) pairs already seen are kept in the state store,
    so copies and repeated snapshots count once, also across restarts.
    """
    _use_rocksdb_state(spark)
    lines = raw_line_stream(spark, source_dir, max_files_per_trigger)
    f = lines.select(split_fields("value").alias("f")).filter(F.size("f") == 7)
    pairs = f.select(field_at(F.col("f"), 5).alias("category"), field_at(F.col("f"), 0).alias("video_id"))
    counts = pairs.dropDuplicates(["category", "video_id"]).groupBy("category").agg(F.count(F.lit(1)).alias("n_videos"))
    return _start(counts, table_dir, checkpoint, available_now)


def category_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_rows(spark, table_dir, "category STRING, n_videos BIGINT", "category", ["batch_id"], ["category", "n_videos"])


# --- answers and items per fetch hour, late answers included ------------------------------------

def start_items_per_hour(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Answers and items per UTC hour of fetch time, however late an answer arrives.

    There is no watermark, so no hour is ever closed.  The state holds two
    numbers per hour with an answer: under 9,000 rows for a year of fetching.
    """
    _use_rocksdb_state(spark)
    answers = response_stream(spark, source_dir, max_files_per_trigger)
    n_items = F.size(F.coalesce(video_items("body"), F.array()))
    windows = answers.groupBy(F.window("fetched_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_responses"), F.sum(n_items).cast("bigint").alias("n_items")
    )
    flat = windows.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_responses", "n_items"
    )
    return _start(flat, table_dir, checkpoint, available_now)


def items_per_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    cols = ["window_start", "window_end", "n_responses", "n_items"]
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, n_responses BIGINT, n_items BIGINT"
    return current_rows(spark, table_dir, schema, "window_start", ["batch_id"], cols)
