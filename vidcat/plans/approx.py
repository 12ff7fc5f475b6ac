"""Cheap estimates with stated error bounds, and a reproducible sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidcat.operators import approx as ap
from vidcat.operators import audit
from vidcat.operators import ingest as ing
from vidcat.plans import reports
from vidcat.sources import tables
from vidcat.sources.scratch import ScratchTable

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20171201


def approx_distinct_ids_by_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listed ids per vertical from one sketch per vertical."""
    listed = ing.read_id_lists(tables.id_lines(spark, data_dir))
    return ap.approx_distinct(listed, "vertical", "video_id", "est_ids")


def approx_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct seven-field lines and ids, in one pass."""
    rec = audit.seven_field_records(tables.video_lines(spark, data_dir))
    from pyspark.sql import functions as F

    return rec.agg(
        F.approx_count_distinct("value", ap.RSD_DUPLICATE_AUDIT).cast("double").alias("est_lines"),
        F.approx_count_distinct("video_id", ap.RSD_DUPLICATE_AUDIT).cast("double").alias("est_ids"),
    )


def approx_view_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of views per category, exact counts."""
    return ap.quantiles_by_group(reports.undated_videos(spark, data_dir), "category", "views")


def approx_heavy_hitter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on about 1% of the seven-field lines or more, from one sketch of all lines."""
    rec = audit.seven_field_records(tables.video_lines(spark, data_dir))
    return ap.heavy_hitters(rec, "video_id")


def sample_videos_by_category(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible 1% sample of every category's clean videos, exact to within one video."""
    return ap.sample_by_group(ScratchTable(reports.clean_videos(spark, data_dir), "videos").df, "category", "video_id", fraction, seed)
