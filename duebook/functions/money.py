"""Monetary arithmetic with results that are independent of row order.

Amounts are stored as doubles in dollars but summed in cents. A double represents every whole number
of cents up to 90 trillion dollars, so these sums are exact. Unlike decimals, they use primitive
types and cannot raise overflow errors on extreme amounts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint


def to_cents(amount: Column) -> Column:
    """Convert dollars to cents, removing floating-point error but preserving fractional cents."""
    return rint(amount * 1e8) / 1e6


def to_whole_cents(amount: Column) -> Column:
    """Convert dollars to whole cents, rounding half away from zero."""
    return F.round(to_cents(amount))


def to_dollars(total_cents: Column) -> Column:
    """Convert a total in cents to dollars, rounding half cents away from zero. Null becomes 0."""
    return F.round(F.round(coalesce(total_cents, lit(0.0)), 6)) / 100


def money_sum(amount: Column) -> Column:
    """Sum the non-null amounts in a group and round to cents. Return 0 if there are none."""
    return to_dollars(F.sum(to_cents(amount)))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounding the binary value to two decimals."""
    return F.round(part / total * 100 * 100) / 100
