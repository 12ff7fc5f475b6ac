"""Learned views of the clean video table: likes regression, category classifier,
engagement outliers and engagement clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidcat.operators import learning as ml
from vidcat.plans import raw_lines, reports
from vidcat.sources.scratch import ScratchTable


def _stored_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean videos, stored: fitting reads them many times."""
    return ScratchTable(reports.clean_videos(spark, data_dir), "videos").df


def predict_likes_from_views(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted likes for every clean video from views, comments, category and year.

    With `model_path` the fitted pipeline is saved there for reuse.
    """
    videos = _stored_videos(spark, data_dir)
    model = ml.fit_likes_model(videos)
    if model_path:
        model.write().overwrite().save(model_path)
    return ml.predict_likes(model, videos)


def classify_category_from_stats(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each video's most likely category from its counters and publication time, with confidence."""
    model, scored = ml.classify_categories(_stored_videos(spark, data_dir))
    if model_path:
        model.write().overwrite().save(model_path)
    return scored


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos whose likes, dislikes or comments are unusual for their views and category; hidden counters are left out."""
    return ml.engagement_outliers(raw_lines.best_line_per_video(spark, data_dir))


def cluster_videos_by_engagement(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Clusters of videos with similar engagement profiles."""
    model, clustered = ml.engagement_clusters(_stored_videos(spark, data_dir))
    if model_path:
        model.write().overwrite().save(model_path)
    return clustered
