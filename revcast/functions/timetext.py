"""Hour text and zone-less timestamps.

Hourly rows carry their time as text, ``yyyy-MM-ddTHH:mm`` (a space instead
of ``T`` is a second spelling that staging keeps apart).  Timestamps are
zone-less UTC wall-clock values.  Nothing here depends on the session time
zone: text is built from ``cast(ts as string)`` and parsed with
``make_timestamp_ntz``, never through ``date_format`` or a zoned timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_text(time) -> Column:
    """The first ten characters of the time text: the partition day."""
    return F.substring(_col(time), 1, 10)


def day_of(time, strict: bool = True) -> Column:
    """Calendar day of the time text's first ten characters (``yyyy-MM-dd``).

    With ``strict`` a text that is not a valid date fails the job."""
    time = _col(time)
    d = F.try_to_date(day_text(time), "yyyy-MM-dd")
    if not strict:
        return d
    return F.when(time.isNotNull() & d.isNull(), F.raise_error(F.concat(F.lit("time text is not a date: "), time))).otherwise(d)


def hour_of(time, strict: bool = True) -> Column:
    """Parse ``yyyy-MM-dd`` + ``T`` or one space + ``HH:mm`` to a zone-less timestamp.

    Both spellings of an hour give the same value.  With ``strict`` other
    text fails the job; otherwise it gives NULL."""
    time = _col(time)
    ts = F.when(time.rlike(HOUR_TEXT), time.try_cast("timestamp_ntz"))
    if not strict:
        return ts
    return F.when(time.isNotNull() & ts.isNull(), F.raise_error(F.concat(F.lit("time text is not an hour: "), time))).otherwise(ts)


def canonical_hour_text(time) -> Column:
    """The time text with a space in the eleventh position replaced by ``T``."""
    time = _col(time)
    return F.when(F.substring(time, 11, 1) == " ", F.overlay(time, F.lit("T"), 11, 1)).otherwise(time)


def ts_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` of a zone-less timestamp, unshifted."""
    return _col(ts).cast("string")


def iso_date(ts) -> Column:
    """``yyyy-MM-dd`` of a zone-less timestamp."""
    return F.substring(ts_text(ts), 1, 10)


def iso_utc(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` of a zone-less UTC timestamp, seconds truncated."""
    s = ts_text(ts)
    return F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), F.lit("+00:00"))


def compact_stamp(ts) -> Column:
    """``yyyyMMddTHHmmssZ``: the fetch stamp of an archived response, fraction dropped."""
    s = ts_text(ts)
    return F.concat(
        F.substring(s, 1, 4), F.substring(s, 6, 2), F.substring(s, 9, 2), F.lit("T"),
        F.substring(s, 12, 2), F.substring(s, 15, 2), F.substring(s, 18, 2), F.lit("Z"),
    )


EPOCH_DATE = "1970-01-01"


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less timestamp.

    Built from the date and clock fields, which never shift; arithmetic
    helpers on timestamps can pass through the session zone and move values
    that fall in a daylight-saving gap there."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit(EPOCH_DATE).cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def epoch_seconds_up(ts) -> Column:
    """Like ``epoch_seconds``, with a started second counted in full."""
    ts = _col(ts)
    return epoch_seconds(ts) + (F.extract(F.lit("SECOND"), ts) > F.second(ts)).cast("long")


def from_epoch_seconds(seconds, fraction=None) -> Column:
    """The zone-less timestamp ``seconds`` whole seconds (plus a decimal
    ``fraction`` of a second, if given) after 1970-01-01 00:00.

    A zone-less timestamp plus a day-time interval never passes through a
    time zone."""
    secs = _col(seconds).cast("decimal(18,6)")
    if fraction is not None:
        secs = secs + _col(fraction)
    return F.lit(f"{EPOCH_DATE} 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=secs.cast("decimal(18,6)"))


# Extraction runs every three hours at minute 15 (00:15, 03:15, ..., 21:15 UTC).
SCHEDULE_SECONDS = 3 * 3600
SCHEDULE_OFFSET_SECONDS = 15 * 60


def schedule_window_seconds(ts) -> Column:
    """Epoch seconds of the start of the 3-hour scheduling interval holding ``ts``."""
    secs = epoch_seconds(ts) - F.lit(SCHEDULE_OFFSET_SECONDS)
    k = F.floor(secs / F.lit(SCHEDULE_SECONDS))
    return k * SCHEDULE_SECONDS + SCHEDULE_OFFSET_SECONDS


def schedule_window(ts) -> Column:
    """Start of the 3-hour scheduling interval holding ``ts``; a boundary opens the next one."""
    return from_epoch_seconds(schedule_window_seconds(ts))


def schedule_window_end(ts) -> Column:
    return from_epoch_seconds(schedule_window_seconds(ts) + SCHEDULE_SECONDS)


def next_schedule_seconds(ts) -> Column:
    """Epoch seconds of the first scheduled interval start that is not before ``ts``."""
    secs = epoch_seconds(ts) - F.lit(SCHEDULE_OFFSET_SECONDS)
    k = F.ceil(secs / F.lit(SCHEDULE_SECONDS))
    return k * SCHEDULE_SECONDS + SCHEDULE_OFFSET_SECONDS


# Loads run every hour at minute 30.
LOAD_SECONDS = 3600
LOAD_OFFSET_SECONDS = 30 * 60


def first_load_from(ts) -> Column:
    """The number of the first hourly load at or after ``ts``, counted from 1970-01-01 00:30."""
    return F.ceil((epoch_seconds_up(ts) - LOAD_OFFSET_SECONDS) / LOAD_SECONDS)


def load_start(number) -> Column:
    """The start of the hourly load with this number."""
    return from_epoch_seconds(_col(number) * LOAD_SECONDS + LOAD_OFFSET_SECONDS)
