"""Run-style time keys as column expressions over an instant (``TimestampType``) column.

Every function here gives the same result under any session time zone:
wall-clock values are taken with the two-argument ``convert_timezone`` (the
instant's wall clock in the named zone), and period arithmetic works on epoch
microseconds, which carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Asia/Seoul"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def wall_clock(ts: Column, zone: str = "UTC") -> Column:
    """The instant's wall-clock time in ``zone``, as a timestamp without zone."""
    return F.convert_timezone(None, F.lit(zone), ts)


def time_keys(ts: Column) -> dict[str, Column]:
    """``ds``, ``ds_nodash``, ``ts``, ``ts_nodash`` and ``ts_nodash_with_tz`` in UTC, seconds truncated."""
    utc = wall_clock(ts)
    return {
        "ds": F.date_format(utc, "yyyy-MM-dd"),
        "ds_nodash": F.date_format(utc, "yyyyMMdd"),
        "ts": F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'+00:00'"),
        "ts_nodash": F.date_format(utc, "yyyyMMdd'T'HHmmss"),
        "ts_nodash_with_tz": F.date_format(utc, "yyyyMMdd'T'HHmmss'+0000'"),
    }


def local_hour_keys(ts: Column, zone: str = LOCAL_ZONE) -> dict[str, Column]:
    """Local wall-clock time in ``zone``, the ten-digit local hour key and padded parts."""
    local = wall_clock(ts, zone)
    return {
        "local_time": local,
        "hour_key": F.date_format(local, "yyyyMMddHH"),
        "year": F.date_format(local, "yyyy"),
        "month": F.date_format(local, "MM"),
        "day": F.date_format(local, "dd"),
        "hour": F.date_format(local, "HH"),
    }


def period_start(ts: Column, period_micros: int, offset_micros: int = 0) -> Column:
    """Start of the half-open period of length ``period_micros`` (aligned at ``offset_micros``) holding ``ts``."""
    micros = F.unix_micros(ts)
    start = micros - F.pmod(micros - F.lit(offset_micros), F.lit(period_micros))
    return F.timestamp_micros(start)


def interval_bounds(ts: Column, day_offset_minutes: int = 10 * 60 + 10) -> dict[str, Column]:
    """The hourly period and the daily period starting at ``day_offset_minutes`` past midnight UTC."""
    hour_start = period_start(ts, MICROS_PER_HOUR)
    day_start = period_start(ts, MICROS_PER_DAY, day_offset_minutes * 60 * MICROS_PER_SECOND)
    return {
        "hour_start": hour_start,
        "hour_end": F.timestamp_micros(F.unix_micros(hour_start) + F.lit(MICROS_PER_HOUR)),
        "day_start": day_start,
        "day_end": F.timestamp_micros(F.unix_micros(day_start) + F.lit(MICROS_PER_DAY)),
        "logical_ds": F.date_format(wall_clock(day_start), "yyyy-MM-dd"),
    }


def _date_keys(name: str, d: Column) -> dict[str, Column]:
    return {name: F.date_format(d, "yyyy-MM-dd"), f"{name}_nodash": F.date_format(d, "yyyyMMdd")}


def neighbour_keys(ts: Column) -> dict[str, Column]:
    """Dates of the previous and next hourly period and of the previous and next calendar day."""
    p = F.unix_micros(period_start(ts, MICROS_PER_HOUR))
    p_date = F.to_date(wall_clock(F.timestamp_micros(p)))
    keys: dict[str, Column] = {}
    keys.update(_date_keys("prev_ds", F.to_date(wall_clock(F.timestamp_micros(p - F.lit(MICROS_PER_HOUR))))))
    keys.update(_date_keys("next_ds", F.to_date(wall_clock(F.timestamp_micros(p + F.lit(MICROS_PER_HOUR))))))
    keys.update(_date_keys("yesterday_ds", F.date_sub(p_date, 1)))
    keys.update(_date_keys("tomorrow_ds", F.date_add(p_date, 1)))
    return keys
