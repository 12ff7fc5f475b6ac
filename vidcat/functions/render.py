"""Text forms of rows: seven-field TSV lines and the published tuple reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_millis_z(ts: Column | str) -> Column:
    """A TIMESTAMP_NTZ as `yyyy-MM-ddTHH:mm:ss.SSSZ`, the stored clock time plus `Z`.

    Built from the date-time parts, which never pass through the session
    time zone, so clock times that fall in a daylight-saving gap survive.
    """
    ts = _col(ts)
    millis = (F.floor(F.date_part(F.lit("SECOND"), ts) * 1000) % 1000).cast("int")
    return F.when(ts.isNotNull(), F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%03dZ",
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts), millis,
    ))


def text_or_null(c: Column) -> Column:
    """The value as text, or `null` when missing; keeps tab positions intact."""
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def video_tsv_line(prefix: str = "") -> Column:
    """The seven video columns joined by single tabs, `null` for missing values."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return F.concat_ws(
        "\t",
        text_or_null(c("video_id")),
        text_or_null(c("views")),
        text_or_null(c("likes")),
        text_or_null(c("dislikes")),
        text_or_null(c("comments")),
        text_or_null(c("category")),
        F.coalesce(iso_millis_z(c("published_at")), F.lit(NULL_TEXT)),
    )


def double_text(c: Column | str) -> Column:
    """A number printed as a double: shortest round-trip digits, `1.0789672E7` from 10^7 up."""
    return _col(c).cast("double").cast("string")


def tuple_line(*parts: Column) -> Column:
    """`(a,b[,c])` as the reports publish them."""
    return F.concat(F.lit("("), F.concat_ws(",", *[text_or_null(p) for p in parts]), F.lit(")"))
