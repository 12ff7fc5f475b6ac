"""The catalogue's stored tables, one Parquet dataset per name under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the catalogue, as its jobs receive them.
CATALOGUE_TABLES = (
    "video_lines",
    "video_responses",
    "category_responses",
    "id_lines",
    "id_blocks",
    "vertical_manifests",
    "fetched_lines",
    "category_refreshes",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table; Spark prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def video_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_lines")


def video_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_responses")


def category_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_responses")


def id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "id_lines")


def id_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "id_blocks")


def vertical_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vertical_manifests")
