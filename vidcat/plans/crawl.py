"""Queries over the id crawl: manifests, downloaded blocks, id lists and request batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcat.operators import crawl as cr
from vidcat.operators import ingest as ing
from vidcat.operators.components import connected_components
from vidcat.plans.responses import LISTED_CTE, _with
from vidcat.sources import tables
from vidcat.sources.scratch import ScratchTable


def expand_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block download addresses named by the vertical manifests."""
    return cr.expand_manifest(tables.vertical_manifests(spark, data_dir))


MANIFEST_LISTINGS_CTE = r"""
manifest_maps AS (
  SELECT source_url, TRY_CAST(body::JSON AS MAP(VARCHAR, VARCHAR[])) AS m
  FROM vertical_manifests WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
manifest_entries AS (SELECT source_url, unnest(map_keys(m)) AS k, unnest(map_values(m)) AS paths FROM manifest_maps WHERE m IS NOT NULL),
listings AS (
  SELECT source_url, substr(k, 2) AS vertical,
         'https://index.example.net/csv/j/' || regexp_extract(p, '[^/]*$') || '.js' AS block_url
  FROM (SELECT source_url, k, unnest(paths) AS p FROM manifest_entries)
)
"""

EXPAND_MANIFEST_SQL = _with(MANIFEST_LISTINGS_CTE) + "SELECT source_url, vertical, block_url FROM listings"


def extract_block_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held in every downloaded block row, repeats included."""
    return cr.extract_block_ids(tables.id_blocks(spark, data_dir))


BLOCK_TOKENS_CTE = r"""
block_tokens AS (
  SELECT block_url, vertical, fetched_at, t AS video_id FROM (
    SELECT block_url, vertical, fetched_at, unnest(string_split(string_split(body, '"')[4], ';')) AS t
    FROM id_blocks WHERE body IS NOT NULL AND len(string_split(body, '"')) >= 4)
  WHERE length(t) > 3
)
"""

EXTRACT_BLOCK_IDS_SQL = _with(BLOCK_TOKENS_CTE) + "SELECT block_url, vertical, video_id FROM block_tokens"


def scrape_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vertical, video_id) id lists from manifests and the latest download of each listed block."""
    return cr.scrape_ids(tables.vertical_manifests(spark, data_dir), tables.id_blocks(spark, data_dir))


SCRAPED_CTE = r"""
latest_blocks AS (
  SELECT block_url, body FROM (
    SELECT block_url, body, row_number() OVER (PARTITION BY block_url ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
    FROM id_blocks) WHERE rn = 1
),
scraped AS (
  SELECT vertical, t AS video_id FROM (
    SELECT l.vertical, unnest(string_split(string_split(b.body, '"')[4], ';')) AS t
    FROM listings l JOIN latest_blocks b ON b.block_url = l.block_url
    WHERE b.body IS NOT NULL AND len(string_split(b.body, '"')) >= 4)
  WHERE length(t) > 3
)
"""

SCRAPE_VIDEO_IDS_SQL = _with(MANIFEST_LISTINGS_CTE, SCRAPED_CTE) + "SELECT vertical, video_id FROM scraped"


def crawl_diff_by_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertical: ids of the old id lists against ids of the newer block crawl."""
    old = ing.read_id_lists(tables.id_lines(spark, data_dir)).select("vertical", "video_id").distinct()
    new = scrape_video_ids(spark, data_dir).distinct()
    both = old.withColumn("_o", F.lit(1)).join(new.withColumn("_n", F.lit(1)), ["vertical", "video_id"], "full_outer")
    return both.groupBy("vertical").agg(
        F.count("_o").alias("n_old"),
        F.count("_n").alias("n_new"),
        F.count(F.when(F.col("_o").isNotNull() & F.col("_n").isNotNull(), 1)).alias("n_both"),
        F.count(F.when(F.col("_n").isNull(), 1)).alias("n_only_old"),
        F.count(F.when(F.col("_o").isNull(), 1)).alias("n_only_new"),
    )


CRAWL_DIFF_BY_VERTICAL_SQL = _with(LISTED_CTE, MANIFEST_LISTINGS_CTE, SCRAPED_CTE) + r"""
, o AS (SELECT DISTINCT vertical, video_id FROM listed), n AS (SELECT DISTINCT vertical, video_id FROM scraped)
SELECT coalesce(o.vertical, n.vertical) AS vertical, count(o.video_id) AS n_old, count(n.video_id) AS n_new,
  count(*) FILTER (WHERE o.video_id IS NOT NULL AND n.video_id IS NOT NULL) AS n_both,
  count(*) FILTER (WHERE n.video_id IS NULL) AS n_only_old, count(*) FILTER (WHERE o.video_id IS NULL) AS n_only_new
FROM o FULL OUTER JOIN n ON o.vertical = n.vertical AND o.video_id = n.video_id GROUP BY 1
"""


def block_download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertical: listed blocks downloaded, failed or never fetched, and ids they yielded."""
    return cr.block_downloads_by_vertical(tables.vertical_manifests(spark, data_dir), tables.id_blocks(spark, data_dir))


BLOCK_DOWNLOAD_AUDIT_SQL = _with(MANIFEST_LISTINGS_CTE) + r"""
, lb AS (SELECT DISTINCT vertical, block_url FROM listings),
d AS (SELECT block_url, fetched_at, body IS NOT NULL AND len(string_split(body, '"')) >= 4 AS ok, body FROM id_blocks),
per_block AS (
  SELECT block_url, bool_or(ok) AS any_ok,
    (SELECT count(*) FROM (SELECT unnest(string_split(string_split(d2.body, '"')[4], ';')) AS t) WHERE length(t) > 3) AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY block_url ORDER BY ok DESC, fetched_at DESC) AS rn FROM d) d2
  WHERE rn = 1 GROUP BY block_url, d2.body
)
SELECT lb.vertical, count(*) AS n_listed, count(*) FILTER (WHERE p.any_ok) AS n_ok,
  count(*) FILTER (WHERE p.block_url IS NOT NULL AND NOT p.any_ok) AS n_failed,
  count(*) FILTER (WHERE p.block_url IS NULL) AS n_never,
  CAST(coalesce(sum(CASE WHEN p.any_ok THEN p.n ELSE 0 END), 0) AS BIGINT) AS n_ids
FROM lb LEFT JOIN per_block p ON p.block_url = lb.block_url GROUP BY lb.vertical
"""


def batch_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request batches of fifty ids per id-list file, ids in ascending byte order."""
    listed = ing.read_id_lists(tables.id_lines(spark, data_dir))
    return cr.batch_ids(listed, spark=spark)


BATCH_VIDEO_IDS_SQL = _with(LISTED_CTE) + r"""
, p AS (SELECT file_name AS id_file, video_id,
          (row_number() OVER (PARTITION BY file_name ORDER BY video_id) - 1) AS pos FROM listed)
SELECT id_file, CAST(pos // 50 + 1 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS n_ids,
  string_agg(video_id, ',' ORDER BY pos) AS ids
FROM p GROUP BY id_file, pos // 50
"""


def category_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every appearance, rename and removal of category titles across stored answers."""
    return cr.category_title_changes(tables.category_responses(spark, data_dir))


CATEGORY_TITLE_HISTORY_SQL = r"""
WITH a AS (
  SELECT region_code, fetched_at, from_json(body, '{"items":[{"id":"VARCHAR","snippet":{"title":"VARCHAR"}}]}').items AS items
  FROM category_responses WHERE body IS NOT NULL AND json_valid(body)
),
s AS (SELECT region_code, fetched_at, items, row_number() OVER (PARTITION BY region_code ORDER BY fetched_at) AS seq
      FROM a WHERE len(items) > 0),
e AS (SELECT region_code, seq, u.it.id AS category_id, u.it.snippet.title AS title, u.pos FROM (
        SELECT region_code, seq, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM s) u),
t AS (SELECT region_code, seq, category_id, title FROM (
        SELECT *, row_number() OVER (PARTITION BY region_code, seq, category_id ORDER BY pos DESC) AS rn FROM e
        WHERE category_id IS NOT NULL) WHERE rn = 1),
j AS (SELECT coalesce(c.region_code, p.region_code) AS region_code, coalesce(c.seq, p.seq + 1) AS seq,
             coalesce(c.category_id, p.category_id) AS category_id, p.title AS old_title, c.title AS new_title
      FROM t c FULL OUTER JOIN t p ON p.region_code = c.region_code AND p.seq + 1 = c.seq AND p.category_id = c.category_id)
SELECT j.region_code, s.fetched_at, j.category_id, j.old_title, j.new_title
FROM j JOIN s ON s.region_code = j.region_code AND s.seq = j.seq
WHERE j.old_title IS DISTINCT FROM j.new_title
"""


def block_co_listing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of ids linked by appearing in the same id block row."""
    # Each stored row is one node; storing the edges fixes its generated id for every later use.
    blocks = tables.id_blocks(spark, data_dir).select("body").withColumn("row_id", F.monotonically_increasing_id())
    edges = ScratchTable(blocks.select("row_id", F.explode(cr.block_tokens("body")).alias("video_id")), "block-ids")
    return connected_components(spark, edges.df, "row_id", "video_id")


def vertical_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which verticals list the same videos, so that the crawl fetches them more than once."""
    return cr.vertical_overlap(ing.read_id_lists(tables.id_lines(spark, data_dir)))


VERTICAL_OVERLAP_SQL = _with(LISTED_CTE) + r"""
, p AS (SELECT DISTINCT vertical, video_id FROM listed), n AS (SELECT vertical, count(*) AS size FROM p GROUP BY 1)
SELECT s.vertical_a, s.vertical_b, s.n_shared, CAST(s.n_shared AS DOUBLE) / (a.size + b.size - s.n_shared) AS jaccard FROM (
  SELECT x.vertical AS vertical_a, y.vertical AS vertical_b, count(*) AS n_shared
  FROM p x JOIN p y ON x.video_id = y.video_id AND x.vertical < y.vertical GROUP BY 1, 2) s
JOIN n a ON a.vertical = s.vertical_a JOIN n b ON b.vertical = s.vertical_b
"""


def planned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vertical, video_id) that the newer crawl found and no stored answer has."""
    scraped = cr.scrape_ids(tables.vertical_manifests(spark, data_dir), tables.id_blocks(spark, data_dir))
    return cr.unanswered_ids(scraped, ing.flatten_video_responses(tables.video_responses(spark, data_dir)))


def plan_new_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch requests of fifty ids for everything that the newer crawl found and nobody has fetched."""
    batches = cr.batch_ids(planned_ids(spark, data_dir), "vertical", spark=spark)
    return batches.select(F.col("id_file").alias("vertical"), F.col("batch_no").alias("request_no"), "n_ids", "ids")


PLAN_NEW_CRAWL_REQUESTS_SQL = r"""
WITH scraped AS (""" + SCRAPE_VIDEO_IDS_SQL + r"""),
answered AS (
  SELECT unnest(from_json(body, '{"items":[{"id":"VARCHAR"}]}').items).id AS video_id
  FROM video_responses WHERE body IS NOT NULL AND json_valid(body)
),
owned AS (
  SELECT min(vertical) AS vertical, video_id FROM scraped
  WHERE video_id NOT IN (SELECT video_id FROM answered WHERE video_id IS NOT NULL) GROUP BY video_id
),
p AS (SELECT vertical, video_id, row_number() OVER (PARTITION BY vertical ORDER BY video_id) - 1 AS pos FROM owned)
SELECT vertical, CAST(pos // 50 + 1 AS INTEGER) AS request_no, CAST(count(*) AS INTEGER) AS n_ids, string_agg(video_id, ',' ORDER BY pos) AS ids
FROM p GROUP BY vertical, pos // 50
"""
