"""Time expressions that never depend on the session time zone.

Spark's ``year``, ``hour``, ``date_trunc`` and string casts read timestamps in
the session time zone. The helpers here work on the UTC microsecond count
instead, so a job gives the same answer whatever the session is set to. All are
built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# Central European time: CET (UTC+1) with the EU summer-time rule (UTC+2 from
# 01:00 UTC on the last Sunday of March to 01:00 UTC on the last Sunday of October).
CET = "Europe/Berlin"
UTC = dt.timezone.utc


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def hour_bucket(ts: Column | str) -> Column:
    """Start of the UTC hour containing ``ts``."""
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts)).cast("int")


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(F.floor(micros(ts) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def is_whole_hour(ts: Column | str) -> Column:
    return F.pmod(micros(ts), F.lit(MICROS_PER_HOUR)) == 0


def local_wall_micros(ts: Column | str, zone: str = CET) -> Column:
    """Microseconds of the wall-clock reading of ``ts`` in ``zone``, counted as if UTC."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), zone))


def local_date(ts: Column | str, zone: str = CET) -> Column:
    return F.date_from_unix_date(F.floor(local_wall_micros(ts, zone) / MICROS_PER_DAY).cast("int"))


def local_year(ts: Column | str, zone: str = CET) -> Column:
    return F.year(local_date(ts, zone)).cast("int")


def wall_clock_ntz(wall_micros: Column) -> Column:
    """A ``timestamp_ntz`` showing the given wall-clock microseconds."""
    secs = (wall_micros / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), secs)


def local_time(ts: Column | str, zone: str = CET) -> Column:
    """Wall-clock time of ``ts`` in ``zone`` as ``timestamp_ntz``."""
    return wall_clock_ntz(local_wall_micros(ts, zone))


def local_day_hours(day: Column, zone: str = CET) -> Column:
    """Number of UTC hours on a local calendar day (23 or 25 on clock changes)."""
    start = F.to_utc_timestamp(F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY), zone)
    end = F.to_utc_timestamp(
        F.timestamp_micros((F.unix_date(day).cast("long") + 1) * MICROS_PER_DAY), zone)
    return ((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR).cast("int")


def utc_instant(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A timezone-aware UTC datetime for use as a literal.

    Naive datetimes and ISO strings are read as UTC; dates as UTC midnight.
    Aware literals keep their meaning whatever the machine's local zone is.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def whole_hours(start: dt.datetime, end: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """The range widened to full hours, so that hourly means inside it are complete."""
    hour = dt.timedelta(hours=1)
    first, last = (t.replace(minute=0, second=0, microsecond=0) for t in (start, end))
    return first, last if last == end else last + hour


def local_midnight_utc(day: dt.date | str, zone: str = CET) -> dt.datetime:
    """The UTC instant of local midnight starting ``day`` in ``zone``."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone)).astimezone(UTC)


def year_bounds_utc(first: int, last: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC range covering UTC calendar years ``first``..``last``."""
    return dt.datetime(first, 1, 1, tzinfo=UTC), dt.datetime(last + 1, 1, 1, tzinfo=UTC)


def local_year_bounds_utc(first: int, last: int, zone: str = CET) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC range covering local calendar years ``first``..``last`` in ``zone``."""
    return (local_midnight_utc(dt.date(first, 1, 1), zone),
            local_midnight_utc(dt.date(last + 1, 1, 1), zone))


def in_range(ts: Column | str, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end`` with literal bounds, so Parquet scans can push it down."""
    c = _col(ts)
    return (c >= F.lit(utc_instant(start))) & (c < F.lit(utc_instant(end)))


def parse_utc_minute(text: Column | str) -> Column:
    """Read ``YYYY-MM-DDTHH:MM`` as a UTC instant, whatever the session zone."""
    return F.to_timestamp(F.concat(_col(text), F.lit("Z")), "yyyy-MM-dd'T'HH:mmX")


def try_parse_utc_minute(text: Column | str) -> Column:
    """As ``parse_utc_minute``, with NULL for a text of another form."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mmX"))
