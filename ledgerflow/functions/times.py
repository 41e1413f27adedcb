"""Time columns that do not depend on the session time zone.

Calendar buckets (UTC day, hour, minute) are computed from epoch microseconds,
so a job gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def _floor_to(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)).cast("long") * F.lit(micros))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return _floor_to(ts, _MICROS_PER_HOUR)


def utc_minute(ts: Column) -> Column:
    """Start of the minute holding ``ts``."""
    return _floor_to(ts, _MICROS_PER_MINUTE)


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY))


# A date sent as an object of its parts; only the numeric parts are read (the
# month and weekday names are ignored).
DATE_PARTS_DDL = "year INT, monthValue INT, dayOfMonth INT, hour INT, minute INT, second INT, nano INT"
_DATE_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def flexible_time_sql(raw: str) -> str:
    """SQL for the instant in a JSON field read as text, in any of three forms.

    * a date object ``{"year":..,"monthValue":..,"dayOfMonth":..,"hour":..,
      "minute":..,"second":..,"nano":..}`` read as UTC, nano cut to whole ms;
    * an integer (or integer string) of epoch milliseconds;
    * ``yyyy-MM-dd HH:mm:ss`` text read as UTC.

    Anything else, and null, gives null. Every result has whole milliseconds.
    """
    parts = f"from_json({raw}, '{DATE_PARTS_DDL}')"
    seconds = f"CAST({parts}.second + floor(coalesce({parts}.nano, 0) / 1000000) / 1000 AS DECIMAL(16,6))"
    from_object = (
        f"try_make_timestamp({parts}.year, {parts}.monthValue, {parts}.dayOfMonth, "
        f"{parts}.hour, {parts}.minute, {seconds}, 'UTC')"
    )

    def part(i: int) -> str:
        return f"CAST(regexp_extract({raw}, r'{_DATE_TEXT}', {i}) AS INT)"

    from_text = f"try_make_timestamp({part(1)}, {part(2)}, {part(3)}, {part(4)}, {part(5)}, CAST({part(6)} AS DECIMAL(16,6)), 'UTC')"
    return (
        f"CASE WHEN startswith(trim({raw}), '{{') THEN {from_object} "
        f"WHEN trim({raw}) rlike '^-?[0-9]+$' THEN timestamp_millis(try_cast(trim({raw}) AS BIGINT)) "
        f"WHEN {raw} rlike r'{_DATE_TEXT}' THEN {from_text} END"
    )
