"""Closed-form amortization formulas for loans with level monthly installments.

Each installment can be computed independently, so schedules need no recursion. ``expm1`` and
``log1p`` keep the formulas numerically stable for rates near zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expm1, log1p, when


def monthly_rate(annual_percent: Column) -> Column:
    return annual_percent / 1200


def annuity_factor(rate: Column, months: Column) -> Column:
    """Return the present value of one dollar paid at each month end for ``months`` months."""
    return when(rate == 0, months).otherwise(F.abs(expm1(-months * log1p(rate))) / rate)


def level_payment(principal: Column, rate: Column, months: Column) -> Column:
    """Return the unrounded installment that fully amortizes the principal over ``months``."""
    return principal / annuity_factor(rate, months)


def principal_part(payment: Column, rate: Column, remaining_months: Column) -> Column:
    """Return an installment's principal portion. ``remaining_months`` includes that installment."""
    return payment * exp(-remaining_months * log1p(rate))
