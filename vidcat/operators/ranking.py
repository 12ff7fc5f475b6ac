"""Top-k reports, over a whole table or within groups.

Ties always break by ascending key columns, so exactly min(k, rows) rows
come back per group and results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidcat.operators.crawl import positions_in_order


def _order(metric: str, tie_break: Sequence[str]) -> list[Column]:
    return [F.col(metric).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_break]]


def top_k(df: DataFrame, metric: str, k: int, tie_break: Sequence[str], columns: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """The `k` rows with the largest `metric`, numbered 1..k.

    Spark plans the sort-and-limit as `TakeOrderedAndProject`: each task
    keeps its own k best rows and only those reach the final merge, so no
    range shuffle of the whole table happens.
    """
    best = df.select(*columns).orderBy(*_order(metric, tie_break)).limit(k)
    numbered = Window.orderBy(*_order(metric, tie_break))
    return best.select(F.row_number().over(numbered).cast("int").alias(rank_col), *columns)


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    metric: str,
    k: int,
    tie_break: Sequence[str],
    columns: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """The `k` rows with the largest `metric` inside each group, numbered 1..k.

    The rank filter sits directly on the window so Spark inserts a
    `WindowGroupLimit` before the shuffle: every task forwards at most k rows
    per group, and even a group holding a third of the table costs one task
    only k rows per upstream partition.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*_order(metric, tie_break))
    ranked = df.select(*columns).withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= k).select(*groups, rank_col, *[c for c in columns if c not in groups])


def score_in_group(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """`df` with the share of its group's rows that have a smaller `value`, equal ones counting half.

    Places in the group come from sorted ranges, so a large group is spread
    over many tasks.  The rows are read more than once: pass a stored table.
    """
    placed = positions_in_order(df.select(group, value), group, value, checkpoint=True)
    ties = placed.groupBy(group, value).agg(F.min("_pos").alias("_less"), F.count(F.lit(1)).alias("_equal"))
    sizes = ties.groupBy(group).agg(F.sum("_equal").alias("_all"))
    scored = ties.join(sizes, group).select(group, value, ((F.col("_less") + F.col("_equal") / 2) / F.col("_all")).alias(name))
    return df.join(scored, [group, value])
