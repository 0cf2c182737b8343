"""Column expressions for wall-clock time.

Times in the inputs carry no zone.  Everything here works on
``timestamp_ntz`` so results do not depend on the session time zone, and
unparseable text becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full and short English weekday names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKDAYS_SHORT = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def parse_us_date_time(date_text: Column, time_text: Column) -> Column:
    """``MM/dd/yyyy`` plus ``H:mm`` as a wall-clock ``timestamp_ntz``; NULL if invalid."""
    dpat = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"
    tpat = r"^\s*(\d{1,2}):(\d{2})\s*$"
    return F.try_make_timestamp_ntz(
        _part(date_text, dpat, 3), _part(date_text, dpat, 1), _part(date_text, dpat, 2),
        _part(time_text, tpat, 1), _part(time_text, tpat, 2), F.lit(0))


def parse_us_hour(date_text: Column, time_text: Column) -> Column:
    """The wall-clock hour of ``MM/dd/yyyy`` plus ``H:mm``; NULL if either is invalid, the minute included."""
    dpat, tpat = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$", r"^\s*(\d{1,2}):[0-5]\d\s*$"
    return F.try_make_timestamp_ntz(
        _part(date_text, dpat, 3), _part(date_text, dpat, 1), _part(date_text, dpat, 2),
        _part(time_text, tpat, 1), F.lit(0), F.lit(0))


def parse_iso_minute(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` as a wall-clock ``timestamp_ntz``; NULL if invalid."""
    pat = r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2})(?::(\d{2}))?\s*$"
    return F.try_make_timestamp_ntz(
        _part(text, pat, 1), _part(text, pat, 2), _part(text, pat, 3),
        _part(text, pat, 4), _part(text, pat, 5), F.lit(0))


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` as a date; NULL if invalid."""
    return F.try_to_date(text, "yyyy-MM-dd")


def floor_hour(ts: Column) -> Column:
    """The wall-clock hour as ``timestamp_ntz`` (``date_trunc`` would go through the session zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def weekday_name(ts: Column) -> Column:
    """English weekday name such as 'Monday'."""
    return F.date_format(ts, "EEEE")


def weekday_short(ts: Column) -> Column:
    """Three-letter English weekday name such as 'Mon'."""
    return F.date_format(ts, "EEE")


def month_name(ts: Column) -> Column:
    return F.date_format(ts, "MMMM")


def iso_week(ts: Column) -> Column:
    return F.weekofyear(ts)


def period_flag(ts: Column, year: int = 2020) -> Column:
    """True when the year of ``ts`` equals ``year`` (later years are false)."""
    return F.year(ts) == F.lit(year)


def hour_label(hour: Column) -> Column:
    """Two-digit hour followed by ':00H', such as '07:00H'."""
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00H"))


def place_hour_label(place: Column, hour: Column) -> Column:
    """'<place>, HH:00H'; NULL when the place is missing (``concat`` keeps NULLs)."""
    return F.concat(place, F.lit(", "), hour_label(hour))


def day_type(weekday: Column) -> Column:
    """'weekend' for Saturday and Sunday, else 'weekday'."""
    return F.when(weekday.isin("Saturday", "Sunday", "Sat", "Sun"), F.lit("weekend")) \
        .otherwise(F.lit("weekday"))


def time_slice(ts: Column, start: str | None = None, end: str | None = None) -> Column:
    """Half-open range predicate ``start <= ts < end``; either end may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (ts < F.lit(end).cast("timestamp_ntz"))
    return cond
