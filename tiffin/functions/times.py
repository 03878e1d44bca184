"""Time parsing and daypart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Creation-time text as written by the order producer, e.g. "Jun 3, 2024
# 12:00:00 PM".  Some writers put U+202F before AM/PM or a comma after the year.
US_TIME_FORMAT = "MMM d, yyyy h:mm:ss a"
BUSINESS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_BUSINESS_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Daypart labels by hour of the business time: dawn 0-5, morning 6-11,
# midday 12-17, evening 18-23.
DAWN, MORNING, MIDDAY, EVENING = "清晨", "早上", "中午", "晚上"
DAYPARTS = [DAWN, MORNING, MIDDAY, EVENING]


def parse_us_time(text: Column) -> Column:
    """Timestamp from US-style creation text (read as UTC), else null."""
    norm = F.replace(text, F.lit(" "), F.lit(" "))
    norm = F.regexp_replace(norm, r"^([A-Za-z]+ [0-9]{1,2}, [0-9]{4}),", "$1")
    return F.try_to_timestamp(norm, F.lit(US_TIME_FORMAT))


def format_us_time(ts: Column) -> Column:
    """US-style text with a plain space before AM/PM (session zone is UTC)."""
    return F.date_format(ts, US_TIME_FORMAT)


def business_hour(order_time: Column) -> Column:
    """Hour of a zoneless 'yyyy-MM-dd HH:mm:ss' text that is a real time, else null."""
    valid = order_time.rlike(_BUSINESS_TIME_SHAPE) & F.try_to_timestamp(
        order_time, F.lit(BUSINESS_TIME_FORMAT)).isNotNull()
    return F.when(valid, F.substring(order_time, 12, 2).cast("int"))


def daypart(order_time: Column) -> Column:
    """Daypart label of the business time; null when the text is not a real time.

    Every branch is explicit so that an unreadable time never falls into the
    last label.
    """
    h = business_hour(order_time)
    return (F.when((h >= 0) & (h <= 5), F.lit(DAWN))
            .when((h >= 6) & (h <= 11), F.lit(MORNING))
            .when((h >= 12) & (h <= 17), F.lit(MIDDAY))
            .when((h >= 18) & (h <= 23), F.lit(EVENING)))


def utc_day_of_epoch_millis(millis: Column) -> Column:
    """'yyyy-MM-dd' UTC date of epoch milliseconds, independent of session zone.

    Null outside the years 1 to 9999, as for a time given in nanoseconds.
    """
    days = F.floor(millis / F.lit(86_400_000))
    known = F.when(days.between(-719_162, 2_932_896), days).try_cast("int")
    return F.date_format(F.date_from_unix_date(known), "yyyy-MM-dd")
