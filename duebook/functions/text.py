"""Whitespace trimming and case normalization for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower

# Characters with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase the text so that variants of a category or ID compare equal."""
    return lower(strip(text))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return text.rlike(r"(?U)\A\s*+\z")


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty. Whitespace counts as content."""
    return text.isNotNull() & (text != "")
