"""Event-day derivation and time-zone-independent UTC formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def event_day(occurred_at: Column) -> dict[str, Column]:
    """Slice the event date out of ISO 8601 text, as written.

    The first ten characters must be a real calendar date ``yyyy-MM-dd``; no
    time-zone conversion is applied, so ``2025-03-15T23:30:00-05:00`` falls on
    15 March.  Returns ``valid``, ``year``, ``month``, ``day`` (text) and
    ``day_date``; all but ``valid`` are null when the date is unusable.
    """
    prefix = F.substring(occurred_at, 1, 10)
    parsed = F.try_to_date(prefix, "yyyy-MM-dd")
    valid = F.coalesce(prefix.rlike(_DAY_SHAPE) & parsed.isNotNull(), F.lit(False))
    return {
        "valid": valid,
        "year": F.when(valid, F.substring(occurred_at, 1, 4)),
        "month": F.when(valid, F.substring(occurred_at, 6, 2)),
        "day": F.when(valid, F.substring(occurred_at, 9, 2)),
        "day_date": F.when(valid, parsed),
    }


def partition_date(year: Column, month: Column, day: Column) -> Column:
    """The date named by zero-padded year, month and day partition strings."""
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_millis_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def iso_utc_millis(ts: Column) -> Column:
    """ISO 8601 text in UTC with milliseconds and ``Z``, independent of the session zone."""
    micros = F.unix_micros(ts)
    day_micros = F.lit(86_400_000_000)
    days = F.floor(micros / day_micros)
    rest = micros - days * day_micros
    millis = F.floor(rest / 1000)
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"),
        F.floor(millis / 3_600_000).cast("int"),
        F.floor((millis % 3_600_000) / 60_000).cast("int"),
        F.floor((millis % 60_000) / 1000).cast("int"),
        (millis % 1000).cast("int"),
    )
