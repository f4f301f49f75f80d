"""Time helpers.  All engine timestamps are instants; calendar fields are UTC
unless a function says otherwise."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def as_utc(ts: datetime) -> datetime:
    """Normalise a run time to an aware UTC datetime (naive means UTC)."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def ts_lit(ts: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    micros = int(round(as_utc(ts).timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def hour_start(ts: datetime) -> datetime:
    """The run hour H: the instant truncated to the hour."""
    return as_utc(ts).replace(minute=0, second=0, microsecond=0)


def day_start(ts: datetime) -> datetime:
    """Start of the UTC day holding the instant."""
    return as_utc(ts).replace(hour=0, minute=0, second=0, microsecond=0)


def days_before(ts: datetime, days: int) -> datetime:
    return as_utc(ts) - timedelta(days=days)


def local_wall_clock(ts: Column, tz: str = config.LOCAL_TZ) -> Column:
    """Wall-clock reading of an instant in a local zone (needs a UTC session)."""
    return F.from_utc_timestamp(ts, tz)


def local_date(ts: Column, tz: str = config.LOCAL_TZ) -> Column:
    """Calendar date of an instant in a local zone."""
    return F.to_date(local_wall_clock(ts, tz))


def local_hour(ts: Column, tz: str = config.LOCAL_TZ) -> Column:
    """Clock hour (0-23) of an instant in a local zone."""
    return F.hour(local_wall_clock(ts, tz))


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_hour_floor(ts: Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_day_floor(ts: Column) -> Column:
    """The instant truncated to its UTC day, whatever the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """UTC clock hour (0-23) of an instant, whatever the session zone."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def peak_hour_flag(hour: Column, first: int = config.PEAK_FIRST_HOUR, last: int = config.PEAK_LAST_HOUR) -> Column:
    return hour.between(first, last)


def local_now(as_of: datetime, tz: str = config.LOCAL_TZ) -> Column:
    """Wall-clock time of the run in the local zone, as a zone-less timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts_lit(as_of).cast("timestamp_ntz"))


def prune_dates(df, first: datetime, last: datetime | None = None, column: str = "score_date"):
    """Restrict a date-partitioned table to the partitions a time slice can touch.

    A filter on the timestamp alone does not prune date partitions, so
    time-sliced reads add the matching filter on the partition column when
    the table carries it.  Rows are filtered on the timestamp as well, so
    the result does not depend on this.
    """
    if column not in df.columns:
        return df
    cond = F.col(column) >= F.lit(as_utc(first).date())
    if last is not None:
        cond = cond & (F.col(column) <= F.lit(as_utc(last).date()))
    return df.filter(cond)
