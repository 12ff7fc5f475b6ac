"""Approximate statistics with stated error bounds, and reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidcat.operators.exact_quantiles import least_share_by_group

# Sketch size for distinct ids: 2^15 registers, a standard deviation of 0.5%.
DISTINCT_SKETCH_BITS = 15
# HyperLogLog++ relative standard deviation: a 2% bound is five at 0.4%.
RSD_DUPLICATE_AUDIT = 0.004

QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000

# Heavy hitters: report ids whose estimated share of the lines is at least
# HEAVY_SHARE.  The sketch tracks TRACKED_KEYS keys, whatever the input's size,
# and may overestimate a count slightly.
HEAVY_SHARE = 0.0075
TRACKED_KEYS = 10_000


def approx_distinct(df: DataFrame, group: str | None, col: str, name: str) -> DataFrame:
    """Estimated distinct values; exact or off by one for small groups, within about 1% for large ones."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(DISTINCT_SKETCH_BITS))).cast("double").alias(name)
    return df.groupBy(group).agg(est) if group else df.agg(est)


def quantiles_by_group(df: DataFrame, group: str, value: str, qs=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and approximate quantiles per group, from bounded-size sketches."""
    pct = F.percentile_approx(value, list(qs), accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("n_videos"), pct.alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in qs]
    return out.select(group, "n_videos", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def heavy_hitters(keys: DataFrame, key: str = "video_id", share: float = HEAVY_SHARE) -> DataFrame:
    """Keys on about `share` of the rows or more, with their estimated line counts.

    One aggregate over all rows, in a sketch of fixed size.
    """
    most = int(1 / share) + 67
    sketch = F.expr(f"approx_top_k({key}, {most}, {TRACKED_KEYS})")
    found = keys.agg(sketch.alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.explode("top").alias("t"))
    return found.filter(F.col("t.count") >= F.col("n") * share).select(
        F.col("t.item").alias(key), F.col("t.count").cast("double").alias("est_lines")
    )


def sample_by_group(df: DataFrame, group: str, key: str, share: float, seed: int) -> DataFrame:
    """A `share` of every group's rows, to within one row: those whose key has the least hashes.

    The same seed and input always give the same rows, whatever the
    partitioning, and each row of a group is equally likely to be chosen.
    """
    hashed = df.withColumn("_hash", F.xxhash64(F.col(key), F.lit(seed)))
    least = least_share_by_group(hashed, group, "_hash", share)
    return hashed.join(least, group).filter("_hash <= threshold").select(*df.columns)
