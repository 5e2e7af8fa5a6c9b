"""Parse ISO 8601 timestamps and normalize them to UTC.

The local time is parsed without its zone and the offset is then subtracted. Both steps use
``TIMESTAMP_NTZ``, so the result is independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, substring, substring_index, when

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?"
_HOURS = r"(?:0[0-9]|1[0-7])"
# Z, +hh:mm, -hh:mm, +hhmm or +hh, up to 18 hours. Negative offsets require a colon.
_ZONE = rf"Z|[+-](?:{_HOURS}:[0-5][0-9]|18:00)|\+(?:{_HOURS}(?:[0-5][0-9])?|18(?:00)?)"
_TIMESTAMP = rf"\A({_DATE}[T ]{_TIME})(?:{_ZONE})?\z"


def _has_negative_offset(text: Column) -> Column:
    return substring(text, -6, 1) == "-"


def detect_timezone_format(text: Column) -> Column:
    """Classify a valid timestamp's time zone suffix as ``zulu``, ``offset`` or ``naive``."""
    has_offset = text.contains("+") | _has_negative_offset(text)
    return (
        when(text.endswith("Z"), "zulu").when(has_offset, "offset").otherwise("naive")
    )


def offset_minutes(text: Column) -> Column:
    """Return a valid timestamp's signed UTC offset in minutes, or 0 for ``Z`` or no zone."""
    hours_east = substring(substring_index(text, "+", -1), 1, 2).try_cast("int")
    hours_west = substring(text, -5, 2).try_cast("int")
    minutes = substring(text, -2, 2).try_cast("int")
    return (
        when(_has_negative_offset(text), -(hours_west * 60 + minutes))
        .when(~text.contains("+"), 0)
        .when(substring(text, -3, 1) == "+", hours_east * 60)
        .otherwise(hours_east * 60 + minutes)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp to UTC, truncated to microseconds. Return null if it is invalid.

    Timestamps without a zone are treated as UTC. A plain cast is not enough: it requires seconds
    before a zone and interprets a date-only string as midnight.
    """
    local_ts = regexp_extract(text, _TIMESTAMP, 1).try_cast("timestamp_ntz")
    utc_ts = local_ts - offset_minutes(text) * expr("INTERVAL '1' MINUTE")
    min_ts = expr("TIMESTAMP_NTZ '0001-01-01'")
    max_ts = expr("TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'")
    return when(utc_ts.between(min_ts, max_ts), utc_ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in seconds, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")
