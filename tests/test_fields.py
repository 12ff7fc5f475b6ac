"""Parsing of raw line fields, on small rows built here, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vidcat.functions.fields import field_count, parse_count, parse_published_at
from vidcat.operators.cleaning import clean_lines, parse_lines

T = "\t"


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).collect()[0]["x"]


@pytest.mark.parametrize("line,n", [
    ("", 0), (T * 3, 0), ("a", 1), ("a" + T * 6 + "x", 7), ("a\tb\tc\td\te\tf\tg\t", 7),
    ("a\tb\tc\td\te\tf\t", 6), ("a\tb\tc\td\te\tf\tg\th", 8), ("\ta", 2), ("a\tb\r", 2),
])
def test_field_count(spark, line, n):
    assert _one(spark, field_count, line) == n


@pytest.mark.parametrize("text,value", [
    ("12", 12), ("3064810673", 3064810673), ("null", None), ("", None), ("1.5", None), ("1e3", None),
    (" 12", None), ("-4", -4), ("99999999999999999999", None), (None, None),
])
def test_parse_count(spark, text, value):
    assert _one(spark, parse_count, text) == value


@pytest.mark.parametrize("text,value", [
    ("2014-08-18T21:00:01.000Z", dt.datetime(2014, 8, 18, 21, 0, 1)),
    ("2014-08-18T21:00:01Z", dt.datetime(2014, 8, 18, 21, 0, 1)),
    ("2015-01-01T00:30:00.250+05:30", dt.datetime(2015, 1, 1, 0, 30, 0, 250000)),
    ("2015-01-01T00:30:00-08:00", dt.datetime(2015, 1, 1, 0, 30, 0)),
    ("2014-02-30T10:00:00.000Z", None), ("2014-02-28T24:00:00Z", None),
    ("2014-08-18T21:00:01.000", None), ("2014-08-18 21:00:01Z", None), ("2014-08-18", None), ("null", None),
])
def test_parse_published_at_keeps_written_clock_time(spark, text, value):
    assert _one(spark, parse_published_at, text) == value


def test_year_is_written_year_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        y = _one(spark, lambda c: F.year(parse_published_at(c)), "2015-01-01T00:30:00.000Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert y == 2015


def test_strict_mode_fails_only_on_read_fields(spark):
    lines = spark.createDataFrame([("f", 1, "a\tmany\tnull\t2\t3\tMusic\tnull")], "file_name string, line_no long, value string")
    strict = parse_lines(lines, on_error="fail")
    # The text `null` stands for a hidden value, which is no error.
    assert tuple(strict.select("likes", "dislikes", "published_at").first()) == (None, 2, None)
    with pytest.raises(Exception, match="malformed views"):
        strict.select("views").collect()


def test_clean_lines_rules(spark):
    # Made-up lines for the test: copies, an older snapshot, a hidden like count,
    # a trailing tab, a six-field line, a fused record and junk.
    rows = [
        "id000000001\t10\t1\t0\t0\tMusic\t2014-01-01T00:00:00.000Z",
        "id000000001\t10\t1\t0\t0\tMusic\t2014-01-01T00:00:00.000Z",
        "id000000001\t9\t5\t0\t0\tMusic\t2014-01-01T00:00:00.000Z",
        "id000000002\t7\tnull\tnull\t3\tFilm & Animation\t2016-05-05T10:00:00Z\t",
        "id000000003\t5\t1\t1\t1\tGames\t",
        "id000000004\t5\t1\t1\t1\tGames\t2014-01-01T00:00:00.000Zid000000005\t6\t1\t1\t1\tGames\t2015-01-01T00:00:00.000Z",
        "junk",
        "",
    ]
    lines = spark.createDataFrame([(r,) for r in rows], "value string")
    got = {r["video_id"]: r for r in clean_lines(lines).collect()}
    assert set(got) == {"id000000001", "id000000002"}
    assert got["id000000001"]["views"] == 10
    assert (got["id000000002"]["likes"], got["id000000002"]["dislikes"]) == (0, 0)
    assert got["id000000002"]["published_at"] == dt.datetime(2016, 5, 5, 10, 0, 0)
