"""Time literals and the send-time text codec."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, functions as F

# Accepted send-time text: date, 'T' or one space, time, optional 1-6 digit fraction.
SENT_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
SPACE_MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def as_datetime(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def ntz(value: str | datetime) -> Column:
    """A naive timestamp literal, never shifted by the session time zone."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def shifted(value: str | datetime, seconds: float) -> Column:
    return ntz(as_datetime(value) + timedelta(seconds=seconds))


def parse_sent_time(text: Column) -> Column:
    """Naive timestamp of an accepted send-time text, else null."""
    return F.when(text.rlike(SENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_sent_time(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff' with always six fraction digits."""
    return F.date_format(ts, ISO_MICROS)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a naive timestamp."""
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), ts)
