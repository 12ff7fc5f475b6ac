"""Grouped counts, means and shares over the video table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_year(videos: DataFrame, column: str = "published_at", name: str = "year") -> DataFrame:
    """Adds the calendar year of the written publication time (no time-zone shift)."""
    return videos.withColumn(name, F.year(column).cast("int"))


def dated(videos: DataFrame) -> DataFrame:
    """Videos with a publication time, with their year."""
    return with_year(videos.filter(F.col("published_at").isNotNull()))


def exact_sum(c: str) -> Column:
    """Sum as DECIMAL(38,0): exact and never overflowing for 64-bit counters."""
    return F.sum(F.col(c).cast("decimal(38,0)"))


def exact_mean(c: str) -> Column:
    """The exact sum divided once by the row count, as a double."""
    return exact_sum(c).cast("double") / F.count(F.lit(1))


def count_by(videos: DataFrame, keys: Sequence[str], name: str = "n_videos") -> DataFrame:
    return videos.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(videos: DataFrame, keys: Sequence[str], metric: str = "views", name: str = "avg_views") -> DataFrame:
    return videos.groupBy(*keys).agg(exact_mean(metric).alias(name))


def videos_per_category(videos: DataFrame) -> DataFrame:
    return count_by(videos, ["category"])


def avg_views_by_year_category(videos: DataFrame) -> DataFrame:
    return mean_by(dated(videos), ["year", "category"])


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def share_within(df: DataFrame, group: Sequence[str], count_col: str, name: str = "share") -> DataFrame:
    """Each row's count divided by its group's total.

    The group totals are a second, small aggregate joined back on the group
    key, so no window ever gathers a group's rows into one task.
    """
    totals = df.groupBy(*group).agg(F.sum(count_col).alias("_total"))
    return df.join(totals, list(group)).withColumn(name, F.col(count_col).cast("double") / F.col("_total")).drop("_total")
