"""Strict, zone-free parsing of order times and audit-log time stamps.

Order dates arrive as text meant to be ``MM/dd/yy HH:mm``. Only that exact layout is read:
two-digit month, day, year (meaning 20yy), hour 00-23 and minute, one space, nothing before
or after, and a real calendar date. Anything else becomes NULL instead of failing the job.

The parts are cut out by a regular expression and assembled with ``try_make_timestamp_ntz``,
so the value is the wall-clock time written in the text, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of an order date: MM/dd/yy HH:mm, ASCII digits only, nothing around it.
ORDER_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"

# Audit time stamps: yyyy-MM-dd, a separator, HH:mm:ss and an optional fraction of up to
# six digits. The process log separates date and time with a space, the error log with 'T'.
_AUDIT_TIME_TEMPLATE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})%s([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?\z"
)
PROCESS_TIME_PATTERN = _AUDIT_TIME_TEMPLATE % " "
ERROR_TIME_PATTERN = _AUDIT_TIME_TEMPLATE % "T"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_order_time(c: Column | str, ntz: bool = False) -> Column:
    """Order date text read strictly as ``MM/dd/yy HH:mm``; NULL when it does not fit.

    One regular expression checks the exact shape; the fields then sit at fixed positions
    and are cut out with ``substring``. Returns TIMESTAMP_NTZ when ``ntz`` is true, else
    TIMESTAMP holding the same wall-clock time in the session time zone.
    """
    text = _as_column(c)
    parsed = F.try_make_timestamp_ntz(
        F.lit(2000) + _digits(text, 7, 2),
        _digits(text, 1, 2),
        _digits(text, 4, 2),
        _digits(text, 10, 2),
        _digits(text, 13, 2),
        F.lit(0),
    )
    value = F.when(text.rlike(ORDER_TIME_PATTERN), parsed)
    return value if ntz else value.cast("timestamp")


def report_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a parsed order time; NULL stays NULL."""
    return F.date_format(_as_column(ts), "yyyy-MM")


def order_date_only(ts: Column | str) -> Column:
    """Calendar date of a parsed order time, without any zone shift."""
    ts = _as_column(ts)
    return F.to_date(ts.cast("timestamp_ntz"))


def audit_time(c: Column | str, separator: str) -> Column:
    """Audit-log time stamp as TIMESTAMP_NTZ; a missing fraction means zero, bad text NULL."""
    text = _as_column(c)
    fraction = F.rpad(F.when(F.length(text) > 19, F.substring(text, 21, 6)).otherwise(F.lit("")), 6, "0")
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), fraction).try_cast("decimal(8,6)")
    parsed = F.try_make_timestamp_ntz(
        _digits(text, 1, 4),
        _digits(text, 6, 2),
        _digits(text, 9, 2),
        _digits(text, 12, 2),
        _digits(text, 15, 2),
        seconds,
    )
    return F.when(text.rlike(_AUDIT_TIME_TEMPLATE % separator), parsed)


def process_log_time(c: Column | str) -> Column:
    """A process-log time stamp, ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""
    return audit_time(c, " ")


def error_log_time(c: Column | str) -> Column:
    """An error-log time stamp, ``yyyy-MM-ddTHH:mm:ss[.ffffff]``."""
    return audit_time(c, "T")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds at microsecond resolution, as DOUBLE."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
