"""The star schema: customer and date dimensions and the payment fact table.

The staged loan table is used unchanged as the loan dimension.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    explode,
    expr,
    lit,
    month,
    quarter,
    year,
)

from duebook.functions.dates import date_key, date_range
from duebook.operators.copies import keep_first
from duebook.operators.lookup import lookup_join
from duebook.plans.staging import (
    BORROWER_COLUMNS,
    DETAIL_COLUMNS,
    deduplicate_payments,
    parse_valid_payments,
)

FACT_COLUMNS = (
    "payment_id",
    "loan_id",
    "customer_id",
    "payment_date_key",
    "amount",
    *DETAIL_COLUMNS,
    "timestamp_utc",
)


def payment_date() -> Column:
    """Return the UTC date of a staged payment."""
    return expr("CAST(timestamp_utc AS DATE)")


def latest_loan_first() -> list[Column]:
    """Return ascending sort keys that put the latest loan first, breaking ties by lowest id."""
    return [expr("-unix_date(origination_date)"), col("loan_id")]


def build_customer_dimension(loans: DataFrame) -> DataFrame:
    """Build one row per customer id, including null, from its latest loan's borrower attributes."""
    latest_loans = keep_first(loans, ["customer_id"], latest_loan_first())
    return latest_loans.select("customer_id", *BORROWER_COLUMNS)


def date_attributes(date: Column) -> dict[str, Column]:
    """Return the date dimension attributes for a date. Sunday is day 0 of the week."""
    return {
        "year": year(date),
        "quarter": quarter(date),
        "month": month(date),
        "day": dayofmonth(date),
        "day_of_week": dayofweek(date) - 1,
    }


def compute_date_bounds(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row with the ``first_date`` and ``last_date`` of all originations and payments."""
    dates = loans.selectExpr("origination_date AS date").union(
        payments.select(payment_date())
    )
    return dates.selectExpr("min(date) AS first_date", "max(date) AS last_date")


def build_date_dimension(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Build one row per calendar day from the first origination or payment to the last."""
    date = col("date")
    days = explode(date_range(col("first_date"), col("last_date")))
    return (
        compute_date_bounds(loans, payments)
        .select(days.alias("date"))
        .select(date_key(date).alias("date_key"), date)
        .withColumns(date_attributes(date))
    )


def with_date_key(payments: DataFrame) -> DataFrame:
    return payments.withColumn("payment_date_key", date_key(payment_date()))


def build_payment_facts(
    payments: DataFrame, loans: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Add the customer id and date key to staged payments, keeping those with no matching loan."""
    customer_lookup = loans.select("loan_id", "customer_id")
    enriched = lookup_join(
        payments, customer_lookup, ["loan_id"], key_source=key_source
    )
    return with_date_key(enriched).select(*FACT_COLUMNS)


def build_orphan_facts(raw_payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Build fact rows for payments with no customer, applying the anti join before parsing."""
    loans_with_customer = loans.where("customer_id IS NOT NULL").select("loan_id")
    unmatched = lookup_join(
        deduplicate_payments(raw_payments),
        loans_with_customer,
        ["loan_id"],
        "left_anti",
        raw_payments,
    )
    orphans = parse_valid_payments(unmatched).withColumn(
        "customer_id", lit(None).cast("string")
    )
    return with_date_key(orphans).select(*FACT_COLUMNS)
