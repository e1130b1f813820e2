"""Column expressions for day keys, calendar dates and billing periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text with milliseconds and a UTC offset, e.g. 2018-04-18T16:51:47.000-04:00
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

MICROS_PER_DAY = 86_400_000_000


def _pad2(c: Column) -> Column:
    s = c.cast("string")
    return F.when(F.length(s) < 2, F.lpad(s, 2, "0")).otherwise(s)


def time_id(year: Column, month: Column, day: Column) -> Column:
    """'YYYYMMDD' day key: year digits, then month and day padded to two.

    No calendar check is made ('20170230' is kept); null if any part is null.
    For the usual ranges the key is the number year*10000 + month*100 + day
    written out, which avoids string padding per row; other values (a zero
    or negative part, three-digit months or days) are padded piece by piece.
    """
    usual = year.between(1, 99_999_999) & month.between(0, 99) & day.between(0, 99)
    packed = (year * 10000 + month * 100 + day).cast("string")
    return F.when(usual, packed).otherwise(
        F.concat(year.cast("string"), _pad2(month), _pad2(day)))


def days_in_month(year: Column, month: Column) -> Column:
    """Length of a month (null when the month is not 1 to 12), leap years included."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
            .when(month.isin(4, 6, 9, 11), F.lit(30))
            .when(month.between(1, 12), F.lit(31)))


def is_calendar_day(year: Column, month: Column, day: Column) -> Column:
    """Whether the parts name a real day (false when a part is null)."""
    ok = year.between(1, 9999) & (day >= 1) & (day <= days_in_month(year, month))
    return F.coalesce(ok, F.lit(False))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date named by the parts, or null when they name no real day."""
    return F.when(is_calendar_day(year, month, day),
                  F.make_date(year.cast("int"), month.cast("int"), day.cast("int")))


def calendar_month_key(year: Column, month: Column, day: Column) -> Column:
    """year*100 + month when the parts name a real day, else null (equals month_key of the date)."""
    return F.when(is_calendar_day(year, month, day), (year * 100 + month).cast("int"))


def month_key(d: Column) -> Column:
    """Integer year*100 + month of a date (201711); null for a null date."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_start(year: int, month: int) -> dt.date:
    return dt.date(year, month, 1)


def next_month_start(year: int, month: int) -> dt.date:
    return dt.date(year + month // 12, month % 12 + 1, 1)


def period_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def due_date(period_end: Column) -> Column:
    """One month after the period end, the day clamped to the month's length."""
    return F.add_months(period_end, 1)


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with offset read as an instant; unreadable text gives null."""
    return F.try_to_timestamp(text, F.lit(ISO_OFFSET_FORMAT))


def utc_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp, independent of the session zone."""
    return F.unix_micros(ts)


def utc_midnight_micros(d: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on a date."""
    return F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_close_micros(txn_month_start: Column, grace_days: int) -> Column:
    """00:00 UTC on day ``grace_days + 1`` of the month after a month's first day."""
    nxt = F.add_months(txn_month_start, 1)
    return utc_midnight_micros(F.date_add(nxt, grace_days))


def iso_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def us_date(d: Column) -> Column:
    return F.date_format(d, "MM/dd/yyyy")
