"""What was true when: validity intervals, as-of joins and the history of videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidcat.functions.fields import COUNTERS
from vidcat.functions.payloads import category_items, title_map
from vidcat.operators.ingest import CATEGORY_REGION

HISTORY_COLUMNS = ("video_id", "valid_from", "valid_to", *COUNTERS)


def join_as_of(events: DataFrame, versions: DataFrame, at: str, valid_from: str, valid_to: str) -> DataFrame:
    """Every event with the version that was valid at its time, or NULLs if none was.

    A version is valid from `valid_from` up to, not including, `valid_to`
    (NULL: still valid); versions don't overlap.  Both sides meet on the days
    that a version covers, so Spark joins on an equal key: it broadcasts few
    versions and splits a busy day of many events over several tasks.
    """
    latest = events.agg(F.max(at)).scalar()
    days = F.sequence(F.to_date(valid_from), F.to_date(F.least(valid_to, latest)))
    covered = versions.filter(F.col(valid_from) <= latest).withColumn("_day", F.explode(days))
    valid = (F.col(at) >= F.col(valid_from)) & (F.col(valid_to).isNull() | (F.col(at) < F.col(valid_to)))
    dated = events.withColumn("_on", F.to_date(at))
    return dated.join(covered, (F.col("_on") == F.col("_day")) & valid, "left").drop("_on", "_day")


def category_answers(refreshes: DataFrame, region: str = CATEGORY_REGION) -> DataFrame:
    """(answered_at, replaced_at, titles): the non-empty answers for `region` and when each was current.

    `titles` maps category ids to titles.  One small row per stored answer.
    """
    answers = refreshes.filter(F.col("region_code") == region).select(
        "region_code", F.col("fetched_at").alias("answered_at"), category_items("body").alias("items")
    )
    current = answers.filter(F.size("items") > 0).dropDuplicates(["answered_at"])
    following = F.lead("answered_at").over(Window.partitionBy("region_code").orderBy("answered_at"))
    return current.select("answered_at", following.alias("replaced_at"), title_map(F.col("items")).alias("titles"))


def states_over_time(items: DataFrame) -> DataFrame:
    """(video_id, fetched_at, counters): one state per video and fetch time, the greatest where answers differ."""
    best = items.filter("video_id IS NOT NULL").groupBy("video_id", "fetched_at").agg(F.max(F.struct(*COUNTERS)).alias("_s"))
    return best.select("video_id", "fetched_at", *[F.col(f"_s.{c}").alias(c) for c in COUNTERS])


def _in_video(order: str) -> Window:
    return Window.partitionBy("video_id").orderBy(order)


def mark_changes(states: DataFrame) -> DataFrame:
    """`states` with `changed` (differs from the state before) and `valid_to` (time of the next change).

    States are compared within an hour of a video, and hours by their last
    states.  So a video fetched all the time is spread over as many tasks as
    it has hours, and no task holds all its states.
    """
    hour = Window.partitionBy("video_id", "_hour").orderBy("fetched_at")
    state = F.struct(*COUNTERS)
    rows = states.withColumn("_hour", F.date_trunc("hour", "fetched_at")).withColumn("_state", state)
    rows = rows.withColumn("_before", F.lag("_state").over(hour))

    hours = rows.groupBy("video_id", "_hour").agg(F.max_by("_state", "fetched_at").alias("_last"))
    hours = hours.select("video_id", "_hour", F.lag("_last").over(_in_video("_hour")).alias("_earlier"))
    before: Column = F.coalesce("_before", "_earlier")
    marked = rows.join(hours, ["video_id", "_hour"]).withColumn("changed", before.isNull() | (before != F.col("_state")))

    change = F.when(F.col("changed"), F.col("fetched_at"))
    later = hour.rowsBetween(1, Window.unboundedFollowing)
    marked = marked.withColumn("_next", F.min(change).over(later))
    firsts = marked.groupBy("video_id", "_hour").agg(F.min(change).alias("_first"))
    firsts = firsts.select("video_id", "_hour", F.min("_first").over(_in_video("_hour").rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    return marked.join(firsts, ["video_id", "_hour"]).select(
        *states.columns, "changed", F.coalesce("_next", "_later").alias("valid_to")
    )


def history(marked: DataFrame) -> DataFrame:
    """One row per lasting state of a video: valid from its fetch time to the next change."""
    return marked.filter("changed").select("video_id", F.col("fetched_at").alias("valid_from"), "valid_to", *COUNTERS)


def views_by_day(snapshots: DataFrame) -> DataFrame:
    """Per category and day: its videos so far, their views, and how both came about.

    `snapshots` are (video_id, fetched_at, views, category) without nulls.  Each
    counts on its day until the video's next one; a video belongs to the last
    category it was seen in.  A video shrinks to one row a day before anything
    is ordered, and running totals are over days of a category, not over videos.
    """
    daily = snapshots.groupBy("video_id", F.to_date("fetched_at").alias("day")).agg(
        F.max(F.struct("fetched_at", "views")).alias("_closing"), F.max(F.struct("fetched_at", "category")).alias("_seen")
    )
    video = Window.partitionBy("video_id")
    views = F.col("_closing.views")
    steps = daily.select(
        "day", F.max("_seen").over(video)["category"].alias("category"), views.alias("views"), F.lag(views).over(video.orderBy("day")).alias("before")
    )
    first = F.col("before").isNull()
    changes = steps.groupBy("category", "day").agg(
        F.count(F.when(first, 1)).alias("added"), F.sum(F.when(first, F.col("views"))).alias("new"), F.sum(F.col("views") - F.col("before")).alias("gained")
    )
    spans = changes.groupBy("category").agg(F.min("day").alias("_from"), F.max("day").alias("_to"))
    spans = spans.withColumn("_to", F.max("_to").over(Window.partitionBy()))  # one row per category
    calendar = spans.select("category", F.explode(F.sequence("_from", "_to")).alias("day"))
    so_far = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(changes, ["category", "day"], "left").fillna(0, ["added", "new", "gained"])
    return filled.select(
        "category", "day", F.sum("added").over(so_far).alias("n_videos"), F.sum(F.col("new") + F.col("gained")).over(so_far).alias("total_views"),
        F.col("new").alias("views_new"), F.col("gained").alias("views_gained"),
    )
