"""Reports over the clean video table.

Every query here starts from `video_lines`, cleans it (seven-field lines,
non-integer counters as 0, one row per video id) and reports on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidcat.operators import aggregation as agg
from vidcat.operators.cleaning import clean_counter, clean_lines
from vidcat.operators.ranking import score_in_group, top_k, top_k_per_group
from vidcat.plans.sql_fragments import with_clean_videos
from vidcat.session import checkpoint_dir
from vidcat.sources.scratch import ScratchTable
from vidcat.sources.tables import video_lines

TOP_VIDEOS_K = 20
TOP_YEARS_K = 10
TOP_CATEGORIES_K = 10
TOP_VIDEOS_PER_YEAR_K = 10
TOP_CATEGORIES_PER_YEAR_K = 3
TOP_VIDEOS_PER_CATEGORY_K = 5


def clean_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean video table built from all raw lines."""
    return clean_lines(video_lines(spark, data_dir))


def undated_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean video table without publication times, which are then never parsed."""
    return clean_lines(video_lines(spark, data_dir), last="category")


clean_video_lines = clean_videos

CLEAN_VIDEO_LINES_SQL = with_clean_videos("SELECT * FROM videos")


# --- ranked videos -----------------------------------------------------------

def top_videos_by(videos: DataFrame, metric: str, k: int = TOP_VIDEOS_K) -> DataFrame:
    return top_k(videos, metric, k, ["video_id"], ["video_id", metric])


def top_viewed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 videos with the most views; ties to the smaller id.

    Uses the clean table's views directly (see `clean_views`), which needs
    only a hash aggregate per id.
    """
    return top_videos_by(clean_counter(video_lines(spark, data_dir), "views"), "views")


def top_liked_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 videos with the most likes; ties to the smaller id."""
    return top_videos_by(clean_counter(video_lines(spark, data_dir), "likes"), "likes")


def top_disliked_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 videos with the most dislikes; ties to the smaller id."""
    return top_videos_by(clean_counter(video_lines(spark, data_dir), "dislikes"), "dislikes")


def top_commented_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 videos with the most comments; ties to the smaller id."""
    return top_videos_by(clean_counter(video_lines(spark, data_dir), "comments"), "comments")


def _top_videos_sql(metric: str) -> str:
    return with_clean_videos(
        f"SELECT CAST(row_number() OVER (ORDER BY {metric} DESC, video_id) AS INTEGER) AS rank, video_id, {metric} "
        f"FROM videos ORDER BY {metric} DESC, video_id LIMIT {TOP_VIDEOS_K}"
    )


TOP_VIEWED_VIDEOS_SQL = _top_videos_sql("views")
TOP_LIKED_VIDEOS_SQL = _top_videos_sql("likes")
TOP_DISLIKED_VIDEOS_SQL = _top_videos_sql("dislikes")
TOP_COMMENTED_VIDEOS_SQL = _top_videos_sql("comments")


# --- categories and years ------------------------------------------------------

def videos_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of videos per exact category title, all groups."""
    return agg.videos_per_category(undated_videos(spark, data_dir))


VIDEOS_PER_CATEGORY_SQL = with_clean_videos("SELECT category, count(*) AS n_videos FROM videos GROUP BY category")


def busiest_years(videos: DataFrame) -> DataFrame:
    return agg.count_by(agg.dated(videos), ["year"]).orderBy(F.desc("n_videos"), "year").limit(TOP_YEARS_K)


def top_years_by_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten publication years with the most videos; ties to the earlier year."""
    return busiest_years(clean_videos(spark, data_dir))


TOP_YEARS_BY_UPLOADS_SQL = with_clean_videos(
    "SELECT CAST(year(published_at) AS INTEGER) AS year, count(*) AS n_videos FROM videos "
    f"WHERE published_at IS NOT NULL GROUP BY 1 ORDER BY n_videos DESC, year LIMIT {TOP_YEARS_K}"
)


def categories_by_mean_views(videos: DataFrame) -> DataFrame:
    return agg.mean_by(videos, ["category"]).orderBy(F.desc("avg_views"), "category").limit(TOP_CATEGORIES_K)


def top_categories_by_avg_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the highest mean views per video (no minimum size)."""
    return categories_by_mean_views(undated_videos(spark, data_dir))


TOP_CATEGORIES_BY_AVG_VIEWS_SQL = with_clean_videos(
    "SELECT category, CAST(sum(views) AS DOUBLE) / count(*) AS avg_views FROM videos "
    f"GROUP BY category ORDER BY avg_views DESC, category LIMIT {TOP_CATEGORIES_K}"
)


def avg_views_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean views for every (year, category) pair that occurs."""
    return agg.avg_views_by_year_category(clean_videos(spark, data_dir))


AVG_VIEWS_BY_YEAR_CATEGORY_SQL = with_clean_videos(
    "SELECT CAST(year(published_at) AS INTEGER) AS year, category, CAST(sum(views) AS DOUBLE) / count(*) AS avg_views "
    "FROM videos WHERE published_at IS NOT NULL GROUP BY 1, 2"
)


def best_videos_per_year(videos: DataFrame) -> DataFrame:
    return top_k_per_group(agg.dated(videos), "year", "views", TOP_VIDEOS_PER_YEAR_K, ["video_id"], ["year", "video_id", "views"])


def top_videos_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed videos of each publication year."""
    return best_videos_per_year(clean_videos(spark, data_dir))


TOP_VIDEOS_PER_YEAR_SQL = with_clean_videos(
    "SELECT year, CAST(rank AS INTEGER) AS rank, video_id, views FROM ("
    " SELECT CAST(year(published_at) AS INTEGER) AS year, video_id, views,"
    " row_number() OVER (PARTITION BY year(published_at) ORDER BY views DESC, video_id) AS rank"
    f" FROM videos WHERE published_at IS NOT NULL) WHERE rank <= {TOP_VIDEOS_PER_YEAR_K}"
)


def best_categories_per_year(videos: DataFrame) -> DataFrame:
    means = agg.avg_views_by_year_category(videos)
    return top_k_per_group(means, "year", "avg_views", TOP_CATEGORIES_PER_YEAR_K, ["category"], ["year", "category", "avg_views"])


def top_categories_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each year, the three categories with the highest mean views."""
    return best_categories_per_year(clean_videos(spark, data_dir))


TOP_CATEGORIES_PER_YEAR_SQL = with_clean_videos(
    "SELECT year, CAST(rank AS INTEGER) AS rank, category, avg_views FROM ("
    " SELECT year, category, avg_views, row_number() OVER (PARTITION BY year ORDER BY avg_views DESC, category) AS rank FROM ("
    "  SELECT CAST(year(published_at) AS INTEGER) AS year, category, CAST(sum(views) AS DOUBLE) / count(*) AS avg_views"
    "  FROM videos WHERE published_at IS NOT NULL GROUP BY 1, 2))"
    f" WHERE rank <= {TOP_CATEGORIES_PER_YEAR_K}"
)


def top_videos_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed videos of each category."""
    videos = undated_videos(spark, data_dir)
    return top_k_per_group(videos, "category", "views", TOP_VIDEOS_PER_CATEGORY_K, ["video_id"], ["category", "video_id", "views"])


TOP_VIDEOS_PER_CATEGORY_SQL = with_clean_videos(
    "SELECT category, CAST(rank AS INTEGER) AS rank, video_id, views FROM ("
    " SELECT category, video_id, views, row_number() OVER (PARTITION BY category ORDER BY views DESC, video_id) AS rank"
    f" FROM videos) WHERE rank <= {TOP_VIDEOS_PER_CATEGORY_K}"
)


def uploads_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the videos of each category are published: weekday (1 is Monday) and hour as written."""
    videos = clean_videos(spark, data_dir).filter("published_at IS NOT NULL")
    weekday, hour = (F.weekday("published_at") + 1).cast("int"), F.hour("published_at")
    return videos.groupBy("category", weekday.alias("weekday"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("n_videos"))


UPLOADS_BY_WEEKDAY_HOUR_SQL = with_clean_videos(
    "SELECT category, CAST(isodow(published_at) AS INTEGER) AS weekday, CAST(hour(published_at) AS INTEGER) AS hour, count(*) AS n_videos "
    "FROM videos WHERE published_at IS NOT NULL GROUP BY 1, 2, 3"
)


def score_videos_among_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video's place among those of its category and year, by views and by likes per view."""
    checkpoint_dir(spark)
    dated = agg.dated(clean_videos(spark, data_dir)).select("video_id", "category", "year", "views", "likes")
    rate = F.col("likes").cast("double") / F.when(F.col("views") > 0, F.col("views"))
    videos = ScratchTable(dated.withColumn("peers", F.struct("category", "year")).withColumn("rate", rate), "peers").df
    sizes = videos.groupBy("peers").agg(F.count(F.lit(1)).alias("n_peers"))
    liked = score_in_group(videos.filter("rate IS NOT NULL").select("video_id", "peers", "rate"), "peers", "rate", "likes_score")
    scored = score_in_group(videos, "peers", "views", "views_score").join(sizes, "peers").join(liked.select("video_id", "likes_score"), "video_id", "left")
    return scored.select("video_id", "category", "year", "n_peers", "views_score", "likes_score")


SCORE_VIDEOS_AMONG_PEERS_SQL = with_clean_videos("""
, d AS (SELECT *, CAST(year(published_at) AS INTEGER) AS y, CASE WHEN views > 0 THEN CAST(likes AS DOUBLE) / views END AS rate
        FROM videos WHERE published_at IS NOT NULL),
v AS (SELECT *, count(*) OVER (PARTITION BY category, y) AS n, rank() OVER (PARTITION BY category, y ORDER BY views) - 1 AS less,
        count(*) OVER (PARTITION BY category, y, views) AS same FROM d),
r AS (SELECT video_id, (rank() OVER (PARTITION BY category, y ORDER BY rate) - 1 + count(*) OVER (PARTITION BY category, y, rate) / 2)
        / count(*) OVER (PARTITION BY category, y) AS likes_score FROM d WHERE rate IS NOT NULL)
SELECT v.video_id, category, y AS year, n AS n_peers, (less + same / 2) / n AS views_score, likes_score FROM v LEFT JOIN r USING (video_id)
""")


# --- counts before limits --------------------------------------------------------

def processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each of the seven published reports processed before its limit.

    One small aggregate per (year, category) is computed first; every count
    comes from that, so the video table is scanned and shuffled once.
    """
    pairs = agg.with_year(clean_videos(spark, data_dir)).groupBy("year", "category").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.agg(
        F.sum("n").alias("videos"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("year").alias("years"),
        F.count(F.when(F.col("year").isNotNull(), 1)).alias("pairs"),
    )
    reports = [
        ("top_viewed_videos", "videos"),
        ("top_liked_videos", "videos"),
        ("top_disliked_videos", "videos"),
        ("videos_per_category", "categories"),
        ("top_categories_by_avg_views", "categories"),
        ("top_years_by_uploads", "years"),
        ("avg_views_by_year_category", "pairs"),
    ]
    stacked = ", ".join(f"'{name}', CAST(coalesce({col}, 0) AS BIGINT)" for name, col in reports)
    return totals.selectExpr(f"stack({len(reports)}, {stacked}) AS (report, n_records)")


PROCESSED_RECORDS_SQL = with_clean_videos(
    "SELECT * FROM ("
    " SELECT 'top_viewed_videos' AS report, count(*) AS n_records FROM videos"
    " UNION ALL SELECT 'top_liked_videos', count(*) FROM videos"
    " UNION ALL SELECT 'top_disliked_videos', count(*) FROM videos"
    " UNION ALL SELECT 'videos_per_category', count(DISTINCT category) FROM videos"
    " UNION ALL SELECT 'top_categories_by_avg_views', count(DISTINCT category) FROM videos"
    " UNION ALL SELECT 'top_years_by_uploads', count(DISTINCT year(published_at)) FROM videos"
    " UNION ALL SELECT 'avg_views_by_year_category', count(*) FROM ("
    "   SELECT DISTINCT year(published_at), category FROM videos WHERE published_at IS NOT NULL))"
)


# --- trends by year ------------------------------------------------------------

def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of a year's uploads."""
    counts = agg.count_by(agg.dated(clean_videos(spark, data_dir)), ["year", "category"])
    return agg.share_within(counts, ["year"], "n_videos").select("year", "category", "n_videos", "share")


CATEGORY_SHARE_BY_YEAR_SQL = with_clean_videos(
    "SELECT year, category, n_videos, CAST(n_videos AS DOUBLE) / sum(n_videos) OVER (PARTITION BY year) AS share FROM ("
    " SELECT CAST(year(published_at) AS INTEGER) AS year, category, count(*) AS n_videos"
    " FROM videos WHERE published_at IS NOT NULL GROUP BY 1, 2)"
)


def _previous_year(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The same keys' columns of the year before, renamed with a `prev_` prefix."""
    prev = df.select(*keys, (F.col("year") + 1).alias("year"), *[F.col(c).alias(f"prev_{c}") for c in cols])
    return df.join(prev, [*keys, "year"], "left")


def uploads_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads and total views per year, with growth over the year before."""
    videos = agg.dated(clean_videos(spark, data_dir))
    per_year = videos.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_videos"), F.sum("views").alias("total_views")
    )
    joined = _previous_year(per_year, [], ["n_videos"])
    return joined.select(
        "year", "n_videos", "total_views",
        (F.col("n_videos").cast("double") / F.col("prev_n_videos") - 1.0).alias("growth"),
    )


UPLOADS_GROWTH_BY_YEAR_SQL = with_clean_videos(
    "SELECT a.year, a.n_videos, a.total_views, CAST(a.n_videos AS DOUBLE) / b.n_videos - 1.0 AS growth FROM ("
    " SELECT CAST(year(published_at) AS INTEGER) AS year, count(*) AS n_videos, CAST(sum(views) AS BIGINT) AS total_views"
    " FROM videos WHERE published_at IS NOT NULL GROUP BY 1) a LEFT JOIN ("
    " SELECT CAST(year(published_at) AS INTEGER) AS year, count(*) AS n_videos"
    " FROM videos WHERE published_at IS NOT NULL GROUP BY 1) b ON b.year = a.year - 1"
)


def category_rank_change_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's rank by uploads within a year, and its move since the year before.

    The ranking window runs over the small (year, category) count table, not
    over videos.
    """
    counts = agg.count_by(agg.dated(clean_videos(spark, data_dir)), ["year", "category"])
    w = Window.partitionBy("year").orderBy(F.desc("n_videos"), "category")
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    joined = _previous_year(ranked.select("year", "category", "n_videos", "rank"), ["category"], ["rank"])
    return joined.select(
        "year", "category", "n_videos", "rank", F.col("prev_rank"),
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


CATEGORY_RANK_CHANGE_BY_YEAR_SQL = with_clean_videos(
    ", ranked AS (SELECT year, category, n_videos,"
    " CAST(row_number() OVER (PARTITION BY year ORDER BY n_videos DESC, category) AS INTEGER) AS rank FROM ("
    " SELECT CAST(year(published_at) AS INTEGER) AS year, category, count(*) AS n_videos"
    " FROM videos WHERE published_at IS NOT NULL GROUP BY 1, 2))"
    " SELECT a.year, a.category, a.n_videos, a.rank, b.rank AS prev_rank, CAST(b.rank - a.rank AS INTEGER) AS rank_change"
    " FROM ranked a LEFT JOIN ranked b ON b.category = a.category AND b.year = a.year - 1"
)


# --- engagement and distribution -------------------------------------------------

def engagement_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes per view, share of dislikes and comments per thousand views, per category."""
    videos = undated_videos(spark, data_dir)
    sums = videos.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_videos"),
        agg.exact_sum("views").alias("v"),
        agg.exact_sum("likes").alias("l"),
        agg.exact_sum("dislikes").alias("d"),
        agg.exact_sum("comments").alias("c"),
    )
    return sums.select(
        "category", "n_videos",
        agg.safe_ratio(F.col("l"), F.col("v")).alias("like_rate"),
        agg.safe_ratio(F.col("d"), F.col("l") + F.col("d")).alias("dislike_share"),
        agg.safe_ratio(F.col("c") * 1000, F.col("v")).alias("comments_per_1k"),
    )


ENGAGEMENT_BY_CATEGORY_SQL = with_clean_videos(
    "SELECT category, n_videos,"
    " CASE WHEN v <> 0 THEN CAST(l AS DOUBLE) / CAST(v AS DOUBLE) END AS like_rate,"
    " CASE WHEN l + d <> 0 THEN CAST(d AS DOUBLE) / CAST(l + d AS DOUBLE) END AS dislike_share,"
    " CASE WHEN v <> 0 THEN CAST(c * 1000 AS DOUBLE) / CAST(v AS DOUBLE) END AS comments_per_1k FROM ("
    " SELECT category, count(*) AS n_videos, sum(views) AS v, sum(likes) AS l, sum(dislikes) AS d, sum(comments) AS c"
    " FROM videos GROUP BY category)"
)


def views_band(views: str = "views") -> F.Column:
    """Decimal digits of views minus one; -1 for 0 views."""
    v = F.col(views)
    return F.when(v == 0, F.lit(-1)).otherwise(F.length(F.abs(v).cast("string")) - 1).cast("int")


def views_histogram_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos per category in order-of-magnitude bands of views."""
    videos = undated_videos(spark, data_dir).withColumn("band", views_band())
    return agg.count_by(videos, ["category", "band"])


VIEWS_HISTOGRAM_BY_CATEGORY_SQL = with_clean_videos(
    "SELECT category, CAST(CASE WHEN views = 0 THEN -1 ELSE length(CAST(abs(views) AS VARCHAR)) - 1 END AS INTEGER) AS band,"
    " count(*) AS n_videos FROM videos GROUP BY 1, 2"
)
