"""Column expressions shared by the jobs."""

from wattlake.functions.columns import (
    flag_or_n,
    flag_order,
    hour_ending,
    market_date,
    posting_stamp,
    ratio,
    zero_if_null,
)
from wattlake.functions.timecols import (
    add_hours,
    add_minutes,
    floor_to_minutes,
    parse_report_timestamp,
)

__all__ = [
    "add_hours",
    "add_minutes",
    "flag_or_n",
    "flag_order",
    "floor_to_minutes",
    "hour_ending",
    "market_date",
    "parse_report_timestamp",
    "posting_stamp",
    "ratio",
    "zero_if_null",
]
