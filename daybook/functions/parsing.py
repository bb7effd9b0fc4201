"""Column expressions that type the raw ledger and rate text.

All of them are built-in Spark expressions (one anchored regex and ``try_cast``),
so they stay inside whole-stage codegen and never raise under ANSI mode: text that
cannot be read becomes NULL. The regex keeps only the leading date-time (or date)
so trailing fractions, zone suffixes and free text are ignored; Spark's string to
timestamp/date cast itself accepts 1- or 2-digit fields and rejects impossible
dates and times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.policy import MONEY_TYPE, RATE_TYPE

# A wall-clock time at the start of the text: 4-digit year, then 1 or 2 digit fields.
EVENT_TIME_PREFIX = r"^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"
# A calendar day at the start of the text: 4-digit year, 1 or 2 digit month and day.
DAY_PREFIX = r"^\s*(\d{4}-\d{1,2}-\d{1,2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _prefix(text: Column, prefix: str) -> Column:
    return F.regexp_extract(text, prefix, 1)


def parse_event_time(text) -> Column:
    """Event time text -> timestamp_ntz, to the second.

    Leading white space is skipped, fields may be unpadded, and anything after
    the seconds (fractions, zone suffixes, free text) is ignored. Impossible
    dates and times, a 'T' separator, a date alone or day-first text give NULL.
    """
    return _prefix(_col(text), EVENT_TIME_PREFIX).try_cast("timestamp_ntz")


def parse_day(text) -> Column:
    """Day text -> date. Later text is ignored; impossible or day-first days give NULL."""
    return _prefix(_col(text), DAY_PREFIX).try_cast("date")


def parse_amount(text) -> Column:
    """Amount text -> decimal(18,4), rounded half up.

    Surrounding white space is ignored and exponent notation is read. NaN, comma
    decimals, currency prefixes, empty text and values over 14 integer digits give NULL.
    """
    return _col(text).try_cast(MONEY_TYPE)


def parse_rate(text) -> Column:
    """Rate text -> decimal(10,8), rounded half up; NULL when unreadable or 100 or more."""
    return _col(text).try_cast(RATE_TYPE)
