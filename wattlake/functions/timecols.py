"""Market-calendar arithmetic on local wall-clock ``timestamp_ntz`` values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layouts found in the raw reports: 24-hour clock, or 12-hour with AM/PM.
REPORT_TIMESTAMP_FORMATS = ("MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy hh:mm:ss a")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def add_hours(ts, hours) -> Column:
    return F.timestamp_add("HOUR", _col(hours), _col(ts))


def add_minutes(ts, minutes) -> Column:
    return F.timestamp_add("MINUTE", _col(minutes), _col(ts))


def day_start(date_col) -> Column:
    """Midnight of a date as ``timestamp_ntz``."""
    return _col(date_col).cast("timestamp_ntz")


def floor_to_minutes(ts, step: int) -> Column:
    """Floor a timestamp to the start of its ``step``-minute interval."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
        F.minute(t) - F.minute(t) % F.lit(step), F.lit(0),
    )


def parse_report_timestamp(c) -> Column:
    """Parse a report timestamp: 24-hour clock, AM/PM, or ISO (``2024-11-03T01:35:12``; a zone at its end is ignored).

    The value is read straight to ``timestamp_ntz`` so no session time zone (and no
    daylight-saving gap in it) can shift the wall-clock time. ``try_to_timestamp``
    only guards the strict parser against text that does not match the layout.
    """
    text = F.trim(_col(c))
    parsed = [
        F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))
        for fmt in REPORT_TIMESTAMP_FORMATS
    ]
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), text.try_cast("timestamp_ntz"))
    return F.coalesce(*parsed, iso)
