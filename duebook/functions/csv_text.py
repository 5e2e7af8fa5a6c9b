"""Strict CSV line parsing.

Spark's CSV reader tolerates unclosed quotes and text after a closing quote. Such lines are usually
truncated, so they need to be detected and quarantined instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

# A quoted field, with quotes escaped by doubling, or unquoted text up to the next comma.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    return when(line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), fields)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"(?:[^"]++|"")*+\z')


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Return null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), lit(None))
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
