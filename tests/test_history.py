"""Titles and statistics as of a time, on rows made up for the tests."""

import datetime as dt
import json
import os
import random

import pytest

from vidcat.operators import history as hist
from vidcat.operators.ingest import flatten_video_responses
from vidcat.plans import history, jobs

ANSWER_SCHEMA = "region_code string, fetched_at timestamp, body string"
RESPONSE_SCHEMA = "file_no long, fetched_at timestamp, body string"


def at(hours):
    return dt.datetime(2017, 12, 1) + dt.timedelta(hours=hours)


def titles(**by_id):
    return json.dumps({"items": [{"id": k[1:], "snippet": {"title": v}} for k, v in by_id.items()]})


def item(video, views, category="1", likes=None):
    counters = {"viewCount": str(views)} | ({} if likes is None else {"likeCount": str(likes)})
    return {"id": video, "snippet": {"categoryId": category}, "statistics": counters}


def test_titles_follow_the_answer_of_their_time(spark, scratch):
    refreshes = [
        ("US", at(0), titles(c1="Pets", c2="News")), ("US", at(24), titles(c1="Animals", c2=None)), ("US", at(48), titles(c2="News")),
        ("US", at(30), '{"items": []}'), ("US", at(31), None), ("US", at(32), titles(c1="Late") + " trailing text"), ("us", at(33), titles(c1="Lower")),
        ("US", at(0), titles(c1="Pets", c2="News")),
    ]
    answers = [(i, at(h), json.dumps({"items": [item("v", 1, "1"), item("w", 1, "2"), item("x", 1, None)]})) for i, h in enumerate((-1, 0, 23, 24, 47, 500))]
    spark.createDataFrame(refreshes, ANSWER_SCHEMA).write.parquet(os.path.join(scratch, "category_refreshes.parquet"))
    spark.createDataFrame(answers, RESPONSE_SCHEMA).write.parquet(os.path.join(scratch, "video_responses.parquet"))
    rows = history.title_at_fetch_time(spark, scratch).collect()
    found = {(r.file_no, r.video_id): r.category for r in rows}
    assert len(rows) == 18 and {r.answered_at for r in rows if r.file_no == 0} == {None}
    assert [found[i, "v"] for i in range(6)] == [None, "Pets", "Pets", "Animals", "Animals", None]
    assert [found[i, "w"] for i in range(6)] == [None, "News", "News", None, None, "News"]
    assert all(found[i, "x"] is None for i in range(6))


def plain_history(observations):
    """Validity intervals by walking through each video's fetches in order."""
    rows = []
    for video in {v for v, *_ in observations}:
        states = {}
        for _, time, *state in (o for o in observations if o[0] == video):
            states[time] = max(states.get(time, []), [-1 if c is None else c for c in state])
        last = None
        for time in sorted(states):
            if states[time] != last:
                if last is not None:
                    rows[-1][2] = time
                rows.append([video, time, None, *states[time]])
                last = states[time]
    return sorted(map(tuple, rows), key=str)


@pytest.fixture()
def observations():
    random.seed(4)
    # One video is fetched all the time; counters are hidden, return to earlier values and differ within one fetch.
    return [(random.choice(["hot", "hot", "hot", "a", "b"]), at(random.randrange(400) / 4), random.choice([1, 1, 1, 2]), random.choice([None, 5])) for _ in range(600)]


def _responses(spark, observations):
    rows = [(i, time, json.dumps({"items": [item(video, views, likes=likes)]})) for i, (video, time, views, likes) in enumerate(observations)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def _rows(table):
    return sorted([(r.video_id, r.valid_from, r.valid_to, r.views, -1 if r.likes is None else r.likes) for r in table.collect()], key=str)


def test_history_matches_a_walk_through_time(spark, observations):
    states = hist.states_over_time(flatten_video_responses(_responses(spark, observations)))
    assert _rows(hist.history(hist.mark_changes(states))) == plain_history(observations)


def test_late_answers_give_the_same_history(spark, scratch, observations):
    table = os.path.join(scratch, "history")
    for i in (2, 0, 1, 0):  # out of order, and one part twice
        path = os.path.join(scratch, f"answers-{i}")
        _responses(spark, observations[i::3]).write.mode("overwrite").parquet(path)
        jobs.add_to_history(spark, path, table)
    assert _rows(jobs.video_history(spark, table)) == plain_history(observations)


def test_daily_views_fill_empty_days_and_follow_the_last_category(spark):
    rows = [
        ("a", at(1), 10, "Pets"), ("a", at(2), 12, "Pets"), ("a", at(2), 11, "Pets"), ("a", at(73), 7, "News"), ("a", at(73), 5, "Music"),
        ("b", at(30), 100, "News"), ("c", at(49), 1, "Pets"),
    ]
    snapshots = spark.createDataFrame(rows, "video_id string, fetched_at timestamp, views long, category string")
    found = sorted((r.category, r.day.day, *r[2:]) for r in hist.views_by_day(snapshots).collect())
    assert found == [
        ("News", 1, 1, 12, 12, 0), ("News", 2, 2, 112, 100, 0), ("News", 3, 2, 112, 0, 0), ("News", 4, 2, 107, 0, -5),
        ("Pets", 3, 1, 1, 1, 0), ("Pets", 4, 1, 1, 0, 0),
    ]
    assert hist.views_by_day(snapshots.limit(0)).count() == 0
