"""Date parsing and arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sequence,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# The three date formats used in loan records: 2024-04-01, 30-Nov-2023 and 08/11/2024.
_YEAR = r"(?!0000)([0-9]{4})"
_NUMBER = r"([0-9]{1,2})"
DATE_FORMATS = {
    "iso": rf"{_YEAR}-{_NUMBER}-{_NUMBER}",
    "month_name": rf"{_NUMBER}-([A-Za-z]{{3}})-{_YEAR}",
    "us": rf"{_NUMBER}/{_NUMBER}/{_YEAR}",
}


def _full_match_pattern(form: str) -> str:
    return rf"(?U)\A\s*+{DATE_FORMATS[form]}\s*+\z"


def detect_date_format(text: Column) -> Column:
    """Return the name of the matching date format, without checking that the date is valid."""
    return coalesce(
        *(when(text.rlike(_full_match_pattern(form)), form) for form in DATE_FORMATS)
    )


def parse_date(text: Column) -> Column:
    """Parse a date in any of ``DATE_FORMATS``. Return null for other formats and invalid dates."""
    iso_regex, month_name_regex, us_regex = map(_full_match_pattern, DATE_FORMATS)
    month = find_in_set(
        lower(regexp_extract(text, month_name_regex, 2)), lit(",".join(MONTH_NAMES))
    )
    replacement = concat(lit("$3-"), month.cast("string"), lit("-$1"))
    return (
        when(text.rlike(iso_regex), regexp_replace(text, iso_regex, "$1-$2-$3"))
        .when(
            text.rlike(month_name_regex),
            regexp_replace(text, month_name_regex, replacement),
        )
        .when(text.rlike(us_regex), regexp_replace(text, us_regex, "$3-$1-$2"))
        .try_cast("date")
    )


def date_key(date: Column) -> Column:
    """Convert a date to an integer YYYYMMDD key."""
    return year(date) * 10000 + F.month(date) * 100 + dayofmonth(date)


def month_start(date_or_timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_or_timestamp.cast("date"), "month")


def months_apart(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def whole_months(start: Column, end: Column) -> Column:
    """Return the largest k, possibly negative, such that ``add_months(start, k) <= end``."""
    months = months_apart(start, end)
    return months - (add_months(start, months) > end).cast("int")


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if either is null."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)
