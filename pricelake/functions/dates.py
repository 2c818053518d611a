"""Dates: run days, request dates, snapshot instants and UTC calendar days.

All conversions are independent of the session time zone: instants are
turned into days through epoch arithmetic, never through a zoned cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A run day as the scheduler renders it: four-digit year, then a month and a
# day of one or two digits, joined by '-'.
RUN_DATE_TEXT = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_run_date(text) -> Column:
    """The date a ``YYYY-M-D`` text names, or null for any other text.

    The parts are zero-padded and parsed strictly, so impossible dates such as
    2026-02-31 give null instead of an error.
    """
    t = _col(text)
    y = F.regexp_extract(t, RUN_DATE_TEXT, 1)
    m = F.lpad(F.regexp_extract(t, RUN_DATE_TEXT, 2), 2, "0")
    d = F.lpad(F.regexp_extract(t, RUN_DATE_TEXT, 3), 2, "0")
    return F.when(
        t.rlike(RUN_DATE_TEXT),
        F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"),
    )


def format_request_date(day) -> Column:
    """A day as the day-first ``dd-MM-yyyy`` text the primary service expects."""
    return F.date_format(_col(day), "dd-MM-yyyy")


def snapshot_instant(text) -> Column:
    """The instant a history snapshot text names, or null.

    Texts end in `` UTC`` or carry an offset such as ``-03:00``; both are
    honoured.
    """
    t = F.regexp_replace(_col(text), r" UTC\z", "+00:00")
    return F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def day_of_micros(micros) -> Column:
    """UTC calendar day of an epoch-microsecond count."""
    m = _col(micros)
    return F.date_from_unix_date(F.floor(m / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day(instant) -> Column:
    """UTC calendar day of a zoned timestamp, whatever the session time zone."""
    return day_of_micros(F.unix_micros(_col(instant)))


def day_to_timestamp_ntz(day) -> Column:
    """Midnight of a day as a timestamp without time zone."""
    return _col(day).cast("timestamp_ntz")
