"""Model features from data available at loan origination. Status and ids are never used.

Every feature is finite and roughly unit scale for any input: numbers are clipped to a plausible
range and centred on a typical value, which is also used to impute nulls. No statistics are
computed from the data, so there is no leakage from holdout rows.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from duebook.sources.schemas import PRODUCT_TYPES

CHANNELS = ("online", "branch", "partner", "broker")
EMPLOYMENTS = ("salaried", "self-employed", "unemployed", "retired")

ORIGINATION_COLUMNS = (
    "product_type",
    "principal_amount",
    "interest_rate",
    "term_months",
    "origination_date",
    "origination_channel",
    "credit_score",
    "employment",
    "annual_income",
    "years_employed",
)


def _clipped(value: str, low: int, typical: int, high: int) -> str:
    return f"least(greatest(coalesce({value}, {typical}), {low}), {high})"


def scaled(value: str, low: int, typical: int, high: int, unit: int) -> str:
    """Return SQL that clips to ``[low, high]``, centres on ``typical`` and divides by ``unit``."""
    return f"({_clipped(value, low, typical, high)} - {typical}) / {unit}"


def log_scaled(value: str, low: int, typical: int, high: int) -> str:
    """Return SQL that clips to ``[low, high]`` and takes the log of the ratio to ``typical``."""
    return f"ln({_clipped(value, low, typical, high)} / {typical})"


def indicator(condition: str) -> str:
    return f"if({condition}, 1, 0)"


def one_hot(value: str, categories: Iterable[str]) -> list[str]:
    return [indicator(f"{value} = '{category}'") for category in categories]


CREDIT_SCORE = scaled("credit_score", 300, 690, 850, unit=70)
INTEREST_RATE = scaled("interest_rate", 0, 10, 40, unit=5)

# Loan and borrower features other than the credit score and the interest rate.
BACKGROUND_FEATURES = (
    log_scaled("principal_amount", 500, 20_000, 2_000_000),
    log_scaled("term_months", 6, 60, 480),
    log_scaled("annual_income", 5_000, 65_000, 1_000_000),
    scaled("years_employed", 0, 8, 45, unit=8),
    indicator("credit_score IS NULL"),
    indicator("annual_income IS NULL"),
    *one_hot("product_type", PRODUCT_TYPES),
    *one_hot("lower(origination_channel)", CHANNELS),
    *one_hot("lower(employment)", EMPLOYMENTS),
)


def weighted(features: Iterable[str], weight: float) -> list[str]:
    """Scale features by ``weight``. Under a ridge penalty, a larger weight means less shrinkage."""
    return [f"{weight}D * ({feature})" for feature in features]


def feature_array(features: Iterable[str]) -> Column:
    return expr(
        f"array({', '.join(f'double({feature})' for feature in features)}) AS features"
    )
