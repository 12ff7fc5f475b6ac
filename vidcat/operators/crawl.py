"""The id crawl: manifests name id blocks, blocks hold ids, ids are batched for fetching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidcat.functions.payloads import manifest_map

# Address prefix of downloadable id blocks; a block path's last segment is appended, then `.js`.
BLOCK_URL_PREFIX = "https://index.example.net/csv/j/"

MIN_TOKEN_LENGTH = 4
BATCH_SIZE = 50


def expand_manifest(manifests: DataFrame, prefix: str = BLOCK_URL_PREFIX) -> DataFrame:
    """One row per listed block path: (source_url, vertical, block_url).

    The vertical is the manifest key without its first character.  Bodies
    that are not JSON objects of string lists give no rows.
    """
    entries = manifests.select("source_url", F.explode(manifest_map("body")).alias("key", "paths"))
    listed = entries.select("source_url", "key", F.explode("paths").alias("path"))
    return listed.select(
        "source_url",
        F.substring("key", 2, 1 << 30).alias("vertical"),
        F.concat(F.lit(prefix), F.substring_index("path", "/", -1), F.lit(".js")).alias("block_url"),
    )


def block_payload(body: Column | str) -> Column:
    """The id list of a block body: the fourth piece when split on `"`; NULL with fewer pieces."""
    body = F.col(body) if isinstance(body, str) else body
    return F.get(F.split(body, '"'), 3)


def block_is_ok(body: Column | str) -> Column:
    return F.coalesce(block_payload(body).isNotNull(), F.lit(False))


def block_tokens(body: Column | str) -> Column:
    """Array of ids of a block body: `;`-separated tokens longer than three characters."""
    return F.filter(F.split(block_payload(body), ";"), lambda t: F.length(t) >= MIN_TOKEN_LENGTH)


def extract_block_ids(blocks: DataFrame) -> DataFrame:
    """(block_url, vertical, video_id) for every id token of every downloaded block row."""
    return blocks.select("block_url", "vertical", F.explode(block_tokens("body")).alias("video_id"))


def latest_download(blocks: DataFrame) -> DataFrame:
    """Per block address, the body of the download with the greatest fetch time."""
    latest = blocks.groupBy("block_url").agg(F.max(F.struct("fetched_at", "body")).alias("_d"))
    return latest.select("block_url", F.col("_d.body").alias("body"))


def scrape_ids(manifests: DataFrame, blocks: DataFrame, prefix: str = BLOCK_URL_PREFIX) -> DataFrame:
    """(vertical, video_id) for every id of the latest download of every listing.

    The join runs on block addresses before the bodies are split, so only one
    row per listing crosses the shuffle rather than one per id.
    """
    listings = expand_manifest(manifests, prefix).select("vertical", "block_url")
    joined = listings.join(latest_download(blocks), "block_url")
    return joined.select("vertical", F.explode(block_tokens("body")).alias("video_id"))


def block_downloads_by_vertical(manifests: DataFrame, blocks: DataFrame, prefix: str = BLOCK_URL_PREFIX) -> DataFrame:
    """Per vertical: listed blocks, blocks downloaded fine, failed, never fetched, and their ids."""
    listed = expand_manifest(manifests, prefix).select("vertical", "block_url").distinct()
    ok = block_is_ok("body")
    per_block = blocks.groupBy("block_url").agg(
        F.max(ok.cast("int")).alias("_ok"),
        F.max(F.when(ok, F.struct("fetched_at", F.size(block_tokens("body")).alias("n")))).alias("_latest_ok"),
    )
    joined = listed.join(per_block, "block_url", "left")
    return joined.groupBy("vertical").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count(F.when(F.col("_ok") == 1, 1)).alias("n_ok"),
        F.count(F.when(F.col("_ok") == 0, 1)).alias("n_failed"),
        F.count(F.when(F.col("_ok").isNull(), 1)).alias("n_never"),
        F.coalesce(F.sum(F.col("_latest_ok.n")), F.lit(0)).cast("bigint").alias("n_ids"),
    )


def positions_in_order(df: DataFrame, group: str, order: str, checkpoint: bool = True) -> DataFrame:
    """Adds `_pos`, the 0-based position of each row within its group in `order`.

    A plain ranking window would sort each group in one task.  Here the rows
    are range-partitioned on (group, order), so one large group spreads over
    many tasks; each task numbers its rows, and a small table of per-task
    counts gives every (task, group) its starting offset.
    """
    ranged = df.repartitionByRange(group, order).sortWithinPartitions(group, order)
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_local"),
    )
    if checkpoint:
        numbered = numbered.checkpoint(eager=True)
    spans = numbered.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = numbered.join(offsets.select("_pid", group, "_before", "_first"), ["_pid", group])
    return joined.withColumn("_pos", F.col("_before") + F.col("_local") - F.col("_first")).drop(
        "_pid", "_local", "_before", "_first"
    )


def batch_ids(listed: DataFrame, file_col: str = "file_name", size: int = BATCH_SIZE, spark: SparkSession | None = None) -> DataFrame:
    """Comma-joined request batches of `size` ids per id file, ids in ascending order.

    Only a file's last batch may be shorter; batch_no counts from 1 per file.
    """
    if spark is not None:
        from vidcat.session import checkpoint_dir

        checkpoint_dir(spark)
    pos = positions_in_order(listed.select(F.col(file_col).alias("id_file"), "video_id"), "id_file", "video_id")
    batched = pos.withColumn("batch_no", (F.floor(F.col("_pos") / size) + 1).cast("int"))
    grouped = batched.groupBy("id_file", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "video_id"))).alias("_ids")
    )
    return grouped.select(
        "id_file", "batch_no", F.size("_ids").cast("int").alias("n_ids"),
        F.array_join(F.transform("_ids", lambda s: s.getField("video_id")), ",").alias("ids"),
    )


def category_title_changes(category_responses: DataFrame) -> DataFrame:
    """Every appearance, rename and removal of a category title between consecutive answers of a region."""
    from vidcat.functions.payloads import category_items

    answers = category_responses.select("region_code", "fetched_at", category_items("body").alias("items")).filter(
        F.size("items") > 0
    )
    seq = answers.withColumn("seq", F.row_number().over(Window.partitionBy("region_code").orderBy("fetched_at")))
    entries = seq.select("region_code", "seq", F.posexplode("items").alias("pos", "it")).select(
        "region_code", "seq", "pos", F.col("it.id").alias("category_id"), F.col("it.snippet.title").alias("title")
    ).filter(F.col("category_id").isNotNull())
    titles = entries.groupBy("region_code", "seq", "category_id").agg(F.max_by("title", "pos").alias("title"))
    cur = titles.select("region_code", "seq", "category_id", F.col("title").alias("new_title"))
    prev = titles.select("region_code", (F.col("seq") + 1).alias("seq"), "category_id", F.col("title").alias("old_title"))
    both = cur.join(prev, ["region_code", "seq", "category_id"], "full_outer")
    # Only answers that exist: a removal found after the last answer has no answer to belong to.
    dated = both.join(seq.select("region_code", "seq", "fetched_at"), ["region_code", "seq"])
    changed = dated.filter(~F.col("old_title").eqNullSafe(F.col("new_title")))
    return changed.select("region_code", "fetched_at", "category_id", "old_title", "new_title")


def vertical_overlap(listed: DataFrame) -> DataFrame:
    """(vertical_a, vertical_b, n_shared, jaccard) of verticals that list the same ids.

    Each id tells the set of verticals that list it.  Few such sets occur, so
    pairs are made once per set and weighted by its ids, never per id.
    """
    sets = listed.groupBy("video_id").agg(F.sort_array(F.collect_set("vertical")).alias("verticals"))
    weighted = sets.groupBy("verticals").agg(F.count(F.lit(1)).alias("n"))
    sizes = weighted.select(F.explode("verticals").alias("vertical"), "n").groupBy("vertical").agg(F.sum("n").alias("size"))
    first = weighted.select("verticals", "n", F.posexplode("verticals").alias("at", "vertical_a"))
    pairs = first.select("n", "vertical_a", F.explode(F.slice("verticals", F.col("at") + 2, F.size("verticals"))).alias("vertical_b"))
    shared = pairs.groupBy("vertical_a", "vertical_b").agg(F.sum("n").alias("n_shared"))
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col("vertical").alias(f"vertical_{side}"), F.col("size").alias(f"size_{side}")), f"vertical_{side}")
    either = F.col("size_a") + F.col("size_b") - F.col("n_shared")
    return shared.select("vertical_a", "vertical_b", "n_shared", (F.col("n_shared").cast("double") / either).alias("jaccard"))


def unanswered_ids(scraped: DataFrame, items: DataFrame) -> DataFrame:
    """(vertical, video_id) of scraped ids that no stored answer has, each under the first vertical that lists it."""
    answered = items.select("video_id").filter("video_id IS NOT NULL").distinct()
    owner = scraped.groupBy("video_id").agg(F.min("vertical").alias("vertical"))
    return owner.join(answered, "video_id", "left_anti").select("vertical", "video_id")
