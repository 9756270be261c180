"""Date parsing and calendar arithmetic."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    concat,
    date_add,
    floor,
    lit,
    monthname,
    octet_length,
    raise_error,
    regexp_replace,
    substring,
    trunc,
    when,
)

_DATE_FIELD_PATTERN = re.compile("y+|M+|d+")
_DATE_FIELD_REGEXES = {
    "yyyy": "((?!0000)[0-9]{4})",
    "MM": "([0-9]{2})",
    "dd": "([0-9]{2})",
    "M": "([0-9]{1,2})",
    "d": "([0-9]{1,2})",
}

# Spreadsheet serial numbers count days from this epoch, up to 9999-12-31.
_SERIAL_EPOCH = "1899-12-30"
_VALID_SERIAL_RANGE = (-693_593, 2_958_465)
_MAX_SHIFT_DAYS = 2**31 - 2**23


def parse_date(text: Column, pattern: str) -> Column:
    """Parse a date in a numeric `pattern`, ignoring surrounding whitespace; null if invalid.

    The fields are reordered into ISO format and cast. Spark's pattern parser is slower, depends on
    session settings, and also accepts signed years and extra zeros.
    """
    regex = _DATE_FIELD_PATTERN.sub(
        lambda match: _DATE_FIELD_REGEXES[match[0]], re.escape(pattern)
    )
    group_refs = {
        field[0]: f"${index}"
        for index, field in enumerate(_DATE_FIELD_PATTERN.findall(pattern), 1)
    }
    iso_text = regexp_replace(
        text, rf"(?Us)\A(?:\s*{regex}\s*|.*)\z", "{y}-{M}-{d}".format(**group_refs)
    )
    return coalesce(
        _parse_fixed_width_date(text.cast("string"), pattern), iso_text.try_cast("date")
    )


def date_from_serial(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, dropping the time; null if out of range."""
    days = floor(serial)
    valid_days = when(days.between(*_VALID_SERIAL_RANGE), days)
    return date_add(lit(_SERIAL_EPOCH).cast("date"), valid_days.cast("int"))


def format_date(date: Column, null_value: str | None = None) -> Column:
    """Format a date as an ISO string, replacing nulls with `null_value`."""
    return coalesce(date.cast("string"), lit(null_value))


def shift_days(date: Column, days: Column) -> Column:
    """Add the integer part of `days` to a date. The result may be later than the year 9999.

    An offset of millions of years, which would overflow the date type, fails the job.
    """
    error_message = concat(
        lit("No date lies this many days away: "), days.cast("string")
    )
    checked_days = when(
        F.abs(days) > _MAX_SHIFT_DAYS, raise_error(error_message)
    ).otherwise(days)
    return date_add(date, checked_days.cast("int"))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the `year`, `month` and `month_name` (such as `Jan`) columns for a date."""
    return {"year": F.year(date), "month": F.month(date), "month_name": monthname(date)}


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month number for use in month differences and window range frames."""
    return F.year(date) * 12 + F.month(date)


def next_month_starts(date: Column | str, count: int) -> Column:
    """Return an array of the next `count` month start dates strictly after a date."""
    start = month_start(date)
    return array(*(add_months(start, offset) for offset in range(1, count + 1)))


def _parse_fixed_width_date(text: Column, pattern: str) -> Column:
    """Parse a zero-padded date with no surrounding whitespace; return null for anything else.

    This fast path extracts the fields by position and avoids regex matching.
    """
    template = _DATE_FIELD_PATTERN.sub(
        lambda match: match[0].ljust(2, match[0][0]), pattern
    )
    # Substring is much cheaper on binary than on strings.
    raw_bytes, template = text.cast("binary"), template.encode()
    year, month, day = (
        substring(raw_bytes, template.index(char) + 1, template.count(char))
        for char in b"yMd"
    )
    is_match = octet_length(text) == len(template)
    for position, char in enumerate(template, 1):
        if char not in b"yMd":
            is_match &= substring(raw_bytes, position, 1) == bytes([char])
    # The cast rejects invalid characters everywhere except after the first digit of the day.
    is_match &= substring(raw_bytes, template.rindex(b"d") + 1, 1).between(
        b"0", b"9"
    ) & (year != b"0000")
    iso_text = concat(year, lit(b"-"), month, lit(b"-"), day).cast("string")
    return when(
        is_match, (text if template == b"yyyy-MM-dd" else iso_text).try_cast("date")
    )
