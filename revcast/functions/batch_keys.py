"""Object keys of the landing store.

A batch lives under the prefix ``<start>@<end>``; ``<prefix>/<city>.csv``
holds one station's rows and the empty ``<prefix>/.success`` commits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.functions.timetext import iso_utc

MARKER_NAME = ".success"

# yyyy-MM-dd, optionally T or one space and HH:mm, optionally :ss and up to six
# fraction digits, then optionally Z or an offset +-HH:MM.
BATCH_START_TEXT = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
    r"(Z|([+-])(\d{2}):(\d{2}))?$"
)


def first_segment(key: Column) -> Column:
    return F.substring_index(key, "/", 1)


def is_batch_key(key: Column) -> Column:
    """Non-empty key whose first path segment contains ``@``."""
    return (key != "") & first_segment(key).contains("@")


def is_csv_under_prefix(key: Column, prefix: Column) -> Column:
    """Key at any depth under ``<prefix>/`` ending in ``.csv`` in any letter case."""
    return key.startswith(F.concat(prefix, F.lit("/"))) & F.lower(key).endswith(".csv")


def marker_key(prefix: Column) -> Column:
    return F.concat(prefix, F.lit("/" + MARKER_NAME))


def batch_prefix(interval_start: Column, interval_end: Column) -> Column:
    """``<start>@<end>``, both ends ``yyyy-MM-ddTHH:mm:ss+00:00``."""
    return F.concat(iso_utc(interval_start), F.lit("@"), iso_utc(interval_end))


def data_key(prefix: Column, city: Column) -> Column:
    return F.concat(prefix, F.lit("/"), city, F.lit(".csv"))


def batch_start(prefix: Column) -> Column:
    """UTC instant of the text before the first ``@``, NULL when it does not parse.

    A start without an offset means UTC; the text after ``@`` is ignored.
    The offset is applied as a day-time interval, which never passes
    through the session time zone."""
    text = F.regexp_replace(F.substring_index(prefix, "@", 1), r"^\s+|\s+$", "")

    def g(i: int) -> Column:
        return F.regexp_extract(text, BATCH_START_TEXT, i)

    def int_or_zero(i: int) -> Column:
        return F.when(g(i) != "", g(i).try_cast("int")).otherwise(F.lit(0))

    second = int_or_zero(6)
    seconds = F.concat(F.lpad(second.cast("string"), 2, "0"), F.lit("."), F.rpad(g(7), 6, "0")).try_cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(
        g(1).try_cast("int"), g(2).try_cast("int"), g(3).try_cast("int"), int_or_zero(4), int_or_zero(5), seconds
    )
    off_h, off_m = int_or_zero(10), int_or_zero(11)
    sign = F.when(g(9) == "-", F.lit(-1)).otherwise(F.lit(1))
    valid = text.rlike(BATCH_START_TEXT) & (second <= 59) & (off_h <= 23) & (off_m <= 59)
    return F.when(valid, local - F.make_dt_interval(mins=sign * (off_h * 60 + off_m)))


def with_batch_start(df: DataFrame, prefix: str = "prefix", out: str = "batch_start") -> DataFrame:
    """Add ``out``, the parsed start instant of ``prefix`` (see ``batch_start``)."""
    return df.withColumn(out, batch_start(F.col(prefix)))
