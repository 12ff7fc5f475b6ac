"""Splitting and typing the fields of a raw tab-separated video line.

A raw line holds seven tab-separated fields: video id, views, likes,
dislikes, comments, category title and publication time.  The splitting
rule follows the text files' historical reader: trailing tabs are dropped
before the split, so seven fields plus a trailing tab still count as seven,
while an empty seventh field makes six.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Positions of the seven fields of a video line, 0-based.
VIDEO_FIELDS = ("video_id", "views", "likes", "dislikes", "comments", "category", "published_at")
COUNTERS = ("views", "likes", "dislikes", "comments")

# A decimal integer, optionally negative, with nothing around it.
INTEGER_PATTERN = r"^-?[0-9]+\z"

# An RFC 3339 instant: date, clock time, optional milliseconds, then `Z` or
# a `+hh:mm` / `-hh:mm` offset.  Group 1 is the written date and clock time.
RFC3339_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_tabs(value: Column | str) -> Column:
    """The line without its trailing tab characters (a plain trim, no regex)."""
    return F.rtrim(_col(value), F.lit(TAB))


def split_fields(value: Column | str) -> Column:
    """Array of tab-separated fields after trailing tabs are removed."""
    return F.split(strip_trailing_tabs(value), TAB)


def field_count(value: Column | str) -> Column:
    """Number of tab-separated fields; 0 for a line that is empty once trailing tabs go.

    Counted as tabs + 1 without building the field array, so a filter on
    arity stays cheap even when Catalyst evaluates it apart from the split.
    """
    stripped = strip_trailing_tabs(value)
    tabs = F.length(stripped) - F.length(F.replace(stripped, F.lit(TAB), F.lit("")))
    return F.when(stripped == "", F.lit(0)).otherwise(tabs + 1).cast("int")


def field_at(fields: Column | str, index: int) -> Column:
    """Field `index` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(_col(fields), index)


def is_integer_text(text: Column | str) -> Column:
    """Matches INTEGER_PATTERN: an optional `-`, then one or more ASCII digits and nothing else.

    Written with `translate` rather than a regex: deleting every digit must
    leave nothing (or a single leading `-`).
    """
    text = _col(text)
    rest = F.translate(text, "0123456789", "")
    return (F.length(text) > F.length(rest)) & ((rest == "") | ((rest == "-") & text.startswith("-")))


def parse_count(text: Column | str, on_error: str = "null", name: str = "counter") -> Column:
    """A decimal-integer field as BIGINT.

    `on_error='null'` gives NULL for anything that is not a decimal integer;
    `on_error='fail'` raises inside this column's own expression, so a job
    fails only when it actually reads the field.  The text `null` is how the
    fetcher writes a hidden counter, and gives NULL either way.
    """
    text = _col(text)
    good = is_integer_text(text)
    value = text.try_cast("bigint")
    if on_error == "fail":
        return F.when(good & value.isNotNull(), value).when(text == "null", None).otherwise(
            F.raise_error(F.concat(F.lit(f"malformed {name}: "), F.coalesce(text, F.lit("<missing>"))))
        )
    if on_error != "null":
        raise ValueError("on_error must be 'null' or 'fail'")
    return F.when(good, value)


def is_rfc3339(text: Column | str) -> Column:
    return _col(text).rlike(RFC3339_PATTERN)


def parse_published_at(text: Column | str, on_error: str = "null", name: str = "published_at") -> Column:
    """The date and clock time written in an RFC 3339 instant, as TIMESTAMP_NTZ.

    The `Z` or offset is dropped and not applied, so the result is the clock
    time as written; the calendar year is then the year as written.  Anything
    that is not such an instant, including an impossible date, gives NULL
    (or raises with `on_error='fail'`, unless it is the text `null`).
    """
    text = _col(text)
    # One regex pass: the extract is empty unless the whole text matches.
    clock = F.regexp_extract(text, RFC3339_PATTERN, 1)
    value = F.when(clock != "", clock.try_cast("timestamp_ntz"))
    if on_error == "fail":
        return F.when(value.isNotNull(), value).when(text == "null", None).otherwise(
            F.raise_error(F.concat(F.lit(f"malformed {name}: "), F.coalesce(text, F.lit("<missing>"))))
        )
    if on_error != "null":
        raise ValueError("on_error must be 'null' or 'fail'")
    return value


def iso_text_to_ntz(text: Column | str) -> Column:
    """Lenient form used for API payload times: RFC 3339 clock time, offset dropped."""
    return parse_published_at(text)
