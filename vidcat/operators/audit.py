"""Profiles and checks of raw lines and of the clean video table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidcat.functions.fields import (
    field_at,
    field_count,
    is_integer_text,
    parse_published_at,
    split_fields,
)
from vidcat.operators.aggregation import safe_ratio
from vidcat.operators.joins import join_per_key

PUBLICATION_FORMS = ("z_millis", "z_seconds", "offset", "invalid")

_DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
Z_MILLIS_PATTERN = rf"^{_DATE_TIME}\.[0-9]{{3}}Z\z"
Z_SECONDS_PATTERN = rf"^{_DATE_TIME}Z\z"
OFFSET_PATTERN = rf"^{_DATE_TIME}(\.[0-9]{{3}})?[+-][0-9]{{2}}:[0-9]{{2}}\z"


def rejection_reason(n_fields: Column) -> Column:
    return (
        F.when(n_fields == 0, "empty")
        .when(n_fields < 7, "too_few_fields")
        .when(n_fields > 7, "too_many_fields")
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not seven-field records, with their field count and the reason."""
    counted = lines.select("file_name", "line_no", "value", field_count("value").alias("n_fields"))
    return counted.filter(F.col("n_fields") != 7).withColumn("reason", rejection_reason(F.col("n_fields")))


def line_quality(lines: DataFrame) -> DataFrame:
    """Per field count: lines, lines ending in a tab, and distinct texts."""
    counted = lines.select("value", field_count("value").alias("n_fields"))
    return counted.groupBy("n_fields").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("value").endswith("\t"), 1)).alias("n_trailing_tab"),
        F.count_distinct("value").alias("n_distinct"),
    )


def publication_form(text: Column) -> Column:
    """How a publication time is written; impossible dates are `invalid`."""
    valid = parse_published_at(text).isNotNull()
    return (
        F.when(valid & text.rlike(Z_MILLIS_PATTERN), "z_millis")
        .when(valid & text.rlike(Z_SECONDS_PATTERN), "z_seconds")
        .when(valid & text.rlike(OFFSET_PATTERN), "offset")
        .otherwise("invalid")
    )


def publication_time_forms(lines: DataFrame) -> DataFrame:
    fields = lines.filter(field_count("value") == 7).select(split_fields("value").alias("f"))
    return fields.groupBy(publication_form(field_at(F.col("f"), 6)).alias("form")).agg(F.count(F.lit(1)).alias("n_lines"))


def seven_field_records(lines: DataFrame) -> DataFrame:
    """(value, video_id, views text) of seven-field lines."""
    f = lines.filter(field_count("value") == 7).select("value", split_fields("value").alias("f"))
    return f.select("value", field_at(F.col("f"), 0).alias("video_id"), field_at(F.col("f"), 1).alias("views_text"))


def duplicate_counts(lines: DataFrame) -> DataFrame:
    """Distinct line texts and distinct ids among seven-field lines, exactly, in one pass."""
    rec = seven_field_records(lines)
    return rec.agg(F.count_distinct("value").alias("distinct_lines"), F.count_distinct("video_id").alias("distinct_ids"))


def lines_per_id(lines: DataFrame) -> DataFrame:
    """Per id of seven-field lines: line count, distinct texts, least and greatest integer views."""
    rec = seven_field_records(lines)
    views = F.when(is_integer_text("views_text"), F.col("views_text").try_cast("bigint"))
    return rec.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("value").alias("n_distinct"),
        F.min(views).alias("min_views"),
        F.max(views).alias("max_views"),
    )


def views_by_id(lines: DataFrame) -> DataFrame:
    """(video_id, views) of every line whose second field is a decimal integer."""
    f = lines.select(split_fields("value").alias("f"))
    second = field_at(F.col("f"), 1)
    return f.filter(is_integer_text(second) & second.try_cast("bigint").isNotNull()).select(
        field_at(F.col("f"), 0).alias("video_id"), second.try_cast("bigint").alias("views")
    )


VALIDATION_RULES = ("duplicate_id", "null_published_at", "id_not_11_chars", "negative_counter", "empty_category")


def validation_counts(videos: DataFrame) -> DataFrame:
    """Rows breaking each invariant of the video table; all five rules, zeros included."""
    per_id = videos.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("published_at").isNull(), 1).otherwise(0)).alias("null_published_at"),
        F.sum(F.when(F.length("video_id") != 11, 1).otherwise(0)).alias("id_not_11_chars"),
        F.sum(F.when((F.col("views") < 0) | (F.col("likes") < 0) | (F.col("dislikes") < 0) | (F.col("comments") < 0), 1).otherwise(0)).alias("negative_counter"),
        F.sum(F.when(F.col("category").rlike(r"^\s*\z"), 1).otherwise(0)).alias("empty_category"),
    )
    totals = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_id"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in VALIDATION_RULES[1:]],
    )
    stacked = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in VALIDATION_RULES)
    return totals.selectExpr(f"stack({len(VALIDATION_RULES)}, {stacked}) AS (rule, n_violations)")


def superseded_by_file(lines: DataFrame) -> DataFrame:
    """Per file: its seven-field lines and those whose id has a line in a later file anywhere.

    Lines are first counted per id and file, so copies cost nothing; ids that
    are in most files are joined apart from the rest.
    """
    snapshots = lines.filter(field_count("value") == 7).groupBy(
        "file_name", "file_modified", field_at(split_fields("value"), 0).alias("video_id")
    ).agg(F.count(F.lit(1)).alias("n"))
    newest = snapshots.groupBy("video_id").agg(F.max("file_modified").alias("newest"), F.count(F.lit(1)).alias("snapshots"))
    dated = join_per_key(snapshots, newest, "video_id", "snapshots")
    per_file = dated.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"), F.coalesce(F.sum(F.when(F.col("file_modified") < F.col("newest"), F.col("n"))), F.lit(0)).alias("n_superseded")
    )
    files = lines.select("file_name").distinct().join(per_file, "file_name", "left")
    n_lines, n_superseded = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n_lines", "n_superseded"))
    return files.select("file_name", n_lines.alias("n_lines"), n_superseded.alias("n_superseded"), safe_ratio(n_superseded, n_lines).alias("superseded_share"))
