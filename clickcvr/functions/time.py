"""Calendar columns from the log's epoch-second click time.

All expressions work on ``TIMESTAMP_NTZ`` values derived from the epoch
seconds, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcvr.config import PRESET, LogConfig


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def local_time(epoch_seconds: Column | str, tz: str = PRESET.tz) -> Column:
    """Wall-clock time of an epoch-second instant in zone ``tz`` (timestamp_ntz)."""
    secs = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    utc = F.timestamp_add("SECOND", secs, _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_time_string(epoch_seconds: Column | str, tz: str = PRESET.tz) -> Column:
    """Local time as ``yyyy-MM-dd HH:mm:ss``.

    A cast of the wall-clock value, not ``date_format``, which would re-read
    the value in the session zone.
    """
    return local_time(epoch_seconds, tz).cast("string")


def day_index(epoch_seconds: Column | str, cfg: LogConfig = PRESET) -> Column:
    """Days between the local date of the click and ``cfg.origin_date``."""
    local_date = F.to_date(local_time(epoch_seconds, cfg.tz))
    return F.date_diff(local_date, F.lit(cfg.origin_date).cast("date")).cast("int")


def local_hour(epoch_seconds: Column | str, tz: str = PRESET.tz) -> Column:
    return F.hour(local_time(epoch_seconds, tz)).cast("int")


def local_minute(epoch_seconds: Column | str, tz: str = PRESET.tz) -> Column:
    return F.minute(local_time(epoch_seconds, tz)).cast("int")


def weekday_code(epoch_seconds: Column | str, tz: str = PRESET.tz) -> Column:
    """Weekday code of the features: Tuesday 1 ... Sunday 6, Monday 7.

    ``weekday`` gives Monday 0 ... Sunday 6; only Monday is moved, to 7.
    """
    wd = F.weekday(local_time(epoch_seconds, tz))
    return F.when(wd == 0, F.lit(7)).otherwise(wd).cast("int")


def with_day_hour(df, cfg: LogConfig = PRESET, ts: str = "context_timestamp"):
    """Add ``day`` and ``hour`` columns to a click DataFrame."""
    return df.withColumn("day", day_index(ts, cfg)).withColumn("hour", local_hour(ts, cfg.tz))


def with_time_parts(df, cfg: LogConfig = PRESET, ts: str = "context_timestamp"):
    """Add ``time_``, ``day``, ``hour``, ``minute`` and ``dow``."""
    return df.select(
        "*",
        local_time_string(ts, cfg.tz).alias("time_"),
        day_index(ts, cfg).alias("day"),
        local_hour(ts, cfg.tz).alias("hour"),
        local_minute(ts, cfg.tz).alias("minute"),
        weekday_code(ts, cfg.tz).alias("dow"),
    )


def _zone(tz: str):
    import re
    from datetime import timedelta, timezone
    from zoneinfo import ZoneInfo

    m = re.fullmatch(r"([+-])(\d{2}):(\d{2})", tz)
    if m:
        sign = 1 if m.group(1) == "+" else -1
        return timezone(sign * timedelta(hours=int(m.group(2)), minutes=int(m.group(3))))
    return ZoneInfo(tz)


def day_bounds(days, cfg: LogConfig = PRESET) -> tuple[int, int]:
    """Epoch seconds [first, last) covering the local days ``days`` (min to max day)."""
    from datetime import date, datetime, timedelta

    zone = _zone(cfg.tz)
    origin = date.fromisoformat(cfg.origin_date)

    def start(d: int) -> int:
        local = datetime.combine(origin + timedelta(days=d), datetime.min.time(), zone)
        return int(local.timestamp())

    return start(min(days)), start(max(days) + 1)


def in_days(days, cfg: LogConfig = PRESET, ts: str = "context_timestamp") -> Column:
    """Rows whose local day is in ``days``.

    The exact test is on the derived day; the epoch-second range beside it is
    a plain comparison on the stored column, which Parquet scans use to skip
    row groups of a time-ordered log.
    """
    lo, hi = day_bounds(days, cfg)
    secs = F.col(ts)
    return (secs >= F.lit(lo)) & (secs < F.lit(hi)) & day_index(ts, cfg).isin(*days)
