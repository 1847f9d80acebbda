"""Parsing and arithmetic helpers that stay inside Spark's built-in expressions.

ANSI mode is on in Spark 4, so a bad value would fail a whole job. Every parser
here uses the ``try_`` family and returns null instead, and every division goes
through :func:`ratio`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date format of the raw report columns.
REPORT_DATE_FORMAT = "MM/dd/yyyy"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def market_date(c) -> Column:
    """Parse a ``MM/dd/yyyy`` text date; unparseable text gives null."""
    return F.try_to_date(F.trim(_col(c)), REPORT_DATE_FORMAT)


def hour_ending(c) -> Column:
    """Parse an hour ending written ``7``, ``07`` or ``07:00`` to the integer 7."""
    text = F.trim(_col(c).cast("string"))
    return F.substring_index(text, ":", 1).try_cast("int")


def flag_or_n(c) -> Column:
    """Daylight-saving repeated-hour flag with an absent flag meaning ``N``."""
    return F.coalesce(F.upper(F.trim(_col(c))), F.lit("N"))


def flag_order(c) -> Column:
    """Sort key of a repeated-hour flag: the repeated (``Y``) hour comes after ``N``."""
    return F.when(flag_or_n(c) == "Y", F.lit(1)).otherwise(F.lit(0))


def posting_stamp(c) -> Column:
    """The ``YYYYMMDD.HHMMSS`` publication stamp after the first dot of a report file name.

    The stamp sorts lexicographically in time order; a name without one gives ``""``.
    """
    return F.regexp_extract(_col(c), r"^[^.]*\.(\d{8}\.\d{6})", 1)


def ratio(num, den, zero=0.0) -> Column:
    """``num / den``, ``zero`` when the denominator is 0 and null when either side is null."""
    n, d = _col(num), _col(den)
    return F.when(d == 0, F.lit(zero)).otherwise(F.try_divide(n, d))


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0.0))
