"""Joins that stay balanced when a few keys hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it stands for more than this share of all rows; so there are fewer than 1,000 hot keys.
HOT_SHARE = 0.001


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, weight: str) -> DataFrame:
    """Inner join of `rows` with one row per `key`, where `weight` tells how many rows each key stands for.

    The rows of hot keys stay where they are and meet a broadcast table, whose
    size HOT_SHARE bounds.  All others are joined by a shuffle that then has no
    large key left.
    """
    total = per_key.agg(F.sum(weight)).scalar()
    hot = F.broadcast(per_key.filter(F.col(weight) > total * HOT_SHARE))
    cold = per_key.filter(F.col(weight) <= total * HOT_SHARE)
    others = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(cold, key))
