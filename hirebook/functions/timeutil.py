"""Time helpers that give the same answer whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def to_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A UTC-aware datetime from text, a datetime or a date (naive values are UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_micros(value: str | dt.datetime | dt.date) -> int:
    instant = to_instant(value)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(value) -> Column:
    """A timestamp literal for an instant; a Column passes through unchanged."""
    if isinstance(value, Column):
        return value
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def trunc_div(numerator: Column, denominator: int) -> Column:
    """Exact integer division truncated toward zero (Java semantics)."""
    return ((numerator - numerator % F.lit(denominator)) / F.lit(denominator)).cast("long")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour spans from start to end, truncated toward zero."""
    return trunc_div(F.unix_micros(end) - F.unix_micros(start), DAY_US)


def plus_micros(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def utc_midnight(date: Column) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * F.lit(DAY_US))


def utc_month(ts: Column) -> Column:
    """UTC calendar month of an instant as yyyy-MM."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))
