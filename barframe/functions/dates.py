"""Date parsing, timestamp-to-date conversion and the Monday-to-Friday business calendar.

All functions are independent of the session time zone and locale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_seconds, unix_date, when

# SQL literal for the earliest supported date, which is a Monday.
MIN_DATE = "DATE '0001-01-01'"

_ISO_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = rf"{_ISO_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}:[0-5][0-9][+-]{_HOUR_MINUTE_PATTERN}\z"
_MICROS_PER_DAY = 86_400_000_000


def parse_trading_date(text: str) -> Column:
    """Parse the leading ``yyyy-MM-dd`` of a string as a date, or return null if it is invalid.

    Any trailing time or UTC offset is ignored. The string already holds the local trading date,
    and converting it to a timestamp would shift bars to another day at DST transitions.
    """
    date_str = f"substring({text}, 1, 10)"
    return expr(
        f"CASE WHEN {date_str} RLIKE '{_ISO_DATE_PATTERN}' THEN try_cast({date_str} AS DATE) END"
    )


def parse_bar_timestamp(text: str, time_zone: str) -> Column:
    """Parse a timestamp with a UTC offset, or a plain date as the start of day in ``time_zone``.

    Any other format returns null.
    """

    def int_at(start: int, length: int = 2) -> str:
        return f"try_cast(substring({text}, {start}, {length}) AS INT)"

    trading_date = parse_trading_date(text)
    seconds_of_day = f"{int_at(12)} * 3600 + {int_at(15)} * 60 + {int_at(18)}"
    utc_offset = f"({int_at(21)} * 3600 + {int_at(24)} * 60) * IF(substr({text}, 20, 1) = '-', -1, 1)"
    epoch_seconds = unix_date(trading_date).cast("long") * 86_400 + expr(
        f"{seconds_of_day} - {utc_offset}"
    )
    midnight = f"try_make_timestamp({int_at(1, 4)}, {int_at(6)}, {int_at(9)}, 0, 0, 0, {time_zone})"
    return when(
        expr(f"{text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}'"),
        timestamp_seconds(epoch_seconds),
    ).when(trading_date.isNotNull() & (F.length(text) == 10), expr(midnight))


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    midnight = f"{micros} - pmod({micros}, {_MICROS_PER_DAY})"
    return expr(f"date_from_unix_date(int(({midnight}) div {_MICROS_PER_DAY}))")


def local_date(timestamp: str, time_zone: str) -> Column:
    """Return the date of a timestamp in the time zone given by the ``time_zone`` column."""
    return utc_date(f"from_utc_timestamp({timestamp}, {time_zone})")


def is_valid_time_zone(time_zone: str) -> Column:
    """Return whether the string is a time zone ID that Spark recognises."""
    return expr(f"try_make_timestamp(2000, 1, 1, 0, 0, 0, {time_zone}) IS NOT NULL")


def is_business_day(date: str = "date") -> Column:
    """Return whether the date is Monday to Friday. Exchange holidays count as business days."""
    return expr(f"weekday({date}) < 5")


def business_day_number(date: str = "date") -> Column:
    """Return the date's sequential business day index. Weekends map to the preceding Friday."""
    return expr(
        f"int(datediff({date}, {MIN_DATE}) div 7) * 5 + least(weekday({date}), 4)"
    )


def business_day_from_number(day_number: str) -> Column:
    """Convert a :func:`business_day_number` back to a date."""
    return expr(
        f"date_add({MIN_DATE}, int(({day_number}) div 5 * 7 + ({day_number}) % 5))"
    )


def week_end(date: str = "date") -> Column:
    """Return the last day of the date's Monday-to-Sunday week."""
    return expr(f"date_add({date}, 6 - weekday({date}))")


def month_end(date: str = "date") -> Column:
    """Return the last calendar day of the date's month."""
    return expr(f"last_day({date})")


def calendar_parts(date: str = "date") -> dict[str, Column]:
    """Return the calendar features of a date. ``weekday`` is 0 on Monday; the rest are 1-based."""
    return {
        "month": expr(f"month({date})"),
        "weekday": expr(f"weekday({date})"),
        "quarter": expr(f"quarter({date})"),
        "day_of_year": expr(f"dayofyear({date})"),
    }
