"""Delinquency reports based on the gaps between consecutive payments.

Loans are paid monthly, so more than 60 days between two payments means that one of them was at
least 30 days late. See ``duebook.plans.arrears`` for delinquency based on the installment schedule.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    grouping_id,
    lit,
    sort_array,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from duebook.functions.money import percentage
from duebook.operators.rows import nulls_last
from duebook.operators.sequences import Sequences, max_before, sum_before
from duebook.plans.book import AS_OF, open_book
from duebook.plans.star import payment_date

# The statuses of loans on which payments are, or were, owed; closed loans are not reported.
REPORTABLE_STATUSES = ("active", "default", "charged_off")
MAX_GAP_DAYS = 60

FLAG_COLUMNS = (
    "loan_id",
    "product_type",
    "payments",
    "max_gap_days",
    "is_delinquent_30",
)

# Exclusive upper bound of each credit band. Scores of 740 and above fall into 740_plus.
CREDIT_BANDS = {"under_580": 580, "580_669": 670, "670_739": 740}


def is_reportable() -> Column:
    return col("status").isin(*REPORTABLE_STATUSES)


def credit_band(score: Column) -> Column:
    band = when(score.isNull(), "unknown")
    for name, upper_bound in CREDIT_BANDS.items():
        band = band.when(score < upper_bound, name)
    return band.otherwise("740_plus")


def aggregate_payment_activity(payments: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``payments``, ``timed``, ``max_gap_days`` and any extra ``aggregates`` per loan id.

    ``timed`` counts payments with a timestamp. Gaps depend only on the distinct payment dates,
    a set that is bounded by the date range and partially aggregated before the shuffle. This
    avoids a window over all payments, even for a heavily skewed loan id.
    """
    payment_days = sort_array(collect_set(unix_date(payment_date()))).alias("days")
    counts = expr("count(*) AS payments"), expr("count(timestamp_utc) AS timed")
    max_gap = expr(
        "array_max(transform(days, (day, index) -> day - get(days, index - 1)))"
    )
    return (
        payments.groupBy("loan_id")
        .agg(*counts, payment_days, *aggregates)
        .withColumn("max_gap_days", when(col("timed") >= 2, zeroifnull(max_gap)))
        .drop("days")
    )


def has_long_gap(max_gap_days: int = MAX_GAP_DAYS) -> Column:
    """Return a non-null delinquency flag for loans joined with ``aggregate_payment_activity``."""
    return coalesce(is_reportable() & (col("max_gap_days") > max_gap_days), lit(False))


def flag_delinquent_loans(
    loans: DataFrame, activity: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Join eligible loans with their payment activity and add ``is_delinquent_30``.

    A loan is eligible if it is reportable and has two or more payments, at least one timestamped.
    """
    return (
        activity.where("payments >= 2 AND timed >= 1")
        .join(loans.where(is_reportable()), "loan_id")
        .withColumn("is_delinquent_30", has_long_gap(max_gap_days))
    )


def delinquency_rate_aggregates(is_delinquent: Column) -> list[Column]:
    """Return aggregates for the total loan count, delinquent loan count and delinquency rate."""
    total_count = count("*")
    delinquent_count = count_if(is_delinquent)
    return [
        total_count.alias("total_loans"),
        delinquent_count.alias("delinquent_loans"),
        percentage(delinquent_count, total_count).alias("delinquency_rate_pct"),
    ]


def compute_delinquency_by_product(
    loans: DataFrame,
    payments: DataFrame,
    max_gap_days: int = MAX_GAP_DAYS,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Compute the delinquency rate per product, sorted by product.

    Pass a precomputed ``aggregate_payment_activity`` result as ``activity`` to avoid another scan.
    """
    activity = aggregate_payment_activity(payments) if activity is None else activity
    return (
        flag_delinquent_loans(loans, activity, max_gap_days)
        .groupBy("product_type")
        .agg(*delinquency_rate_aggregates(col("is_delinquent_30")))
        .orderBy("product_type")
    )


def compute_delinquency_by_segment(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the delinquency rate over a cube of product, channel and credit band.

    ``total_level`` is the grouping id: a bitmask of the rolled-up columns (4, 2 and 1
    respectively) that distinguishes a subtotal from a null channel.
    """
    segment_cols = ("product_type", "origination_channel", "credit_band")
    return (
        flag_delinquent_loans(loans, aggregate_payment_activity(payments))
        .withColumn("credit_band", credit_band(col("credit_score")))
        .cube(*segment_cols)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            *delinquency_rate_aggregates(col("is_delinquent_30")),
        )
        .select(
            "total_level",
            *segment_cols,
            "total_loans",
            "delinquent_loans",
            "delinquency_rate_pct",
        )
    )


def compute_payment_gaps(payments: DataFrame) -> DataFrame:
    """Add the timestamp of the loan's previous payment and the number of days since it.

    Only payments that directly follow a timestamped one are returned. Null timestamps sort last,
    so only the first of them qualifies. Gaps are in calendar days: 23:59 to 00:01 counts as one.
    """
    timestamp = col("timestamp_utc")
    sort_keys = [*nulls_last("timestamp_utc"), *nulls_last("payment_id")]
    sequences = Sequences.of(payments, ["loan_id"], sort_keys).with_running(
        prev_payment=max_before(timestamp),
        untimed_before=sum_before(timestamp.isNull().cast("int")),
    )
    return (
        sequences.rows.where("prev_payment IS NOT NULL AND untimed_before = 0")
        .withColumn(
            "days_since_prev", datediff(payment_date(), to_date("prev_payment"))
        )
        .drop("untimed_before")
    )


def find_dormant_loans(
    loans: DataFrame,
    payments: DataFrame,
    as_of: date = AS_OF,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Return active loans with no positive payment for more than ``max_gap_days`` up to ``as_of``.

    The gap report misses this inactivity because it only measures gaps between two payments.
    """
    is_qualifying_payment = (col("amount") > 0) & (payment_date() <= as_of)
    last_payment_date = F.max(when(is_qualifying_payment, payment_date())).alias(
        "last_payment_date"
    )
    last_activity_date = greatest("last_payment_date", "origination_date")
    return (
        loans.where("status = 'active'")
        .join(
            aggregate_payment_activity(payments, last_payment_date), "loan_id", "left"
        )
        .select(
            "loan_id",
            "customer_id",
            "product_type",
            "last_payment_date",
            datediff(lit(as_of), last_activity_date).alias("silent_days"),
            has_long_gap(max_gap_days).alias("flagged_by_gaps"),
        )
        .where(col("silent_days") > max_gap_days)
    )


def loan_delinquency_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the longest payment gap and delinquency flag for each eligible loan."""
    book = open_book(spark, data_dir)
    return flag_delinquent_loans(
        book.loans, aggregate_payment_activity(book.payments)
    ).select(*FLAG_COLUMNS)


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days between consecutive payments on reportable loans."""
    book = open_book(spark, data_dir)
    payments = book.payments_on(book.loans.where(is_reportable()), "product_type")
    return compute_payment_gaps(
        payments.select("payment_id", "loan_id", "product_type", "timestamp_utc")
    )


def delinquency_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delinquency rate by product, channel and credit band, with all subtotals."""
    book = open_book(spark, data_dir)
    return compute_delinquency_by_segment(book.loans, book.payments)


def silent_active_loans(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report active loans with more than 60 days since their last payment or origination."""
    book = open_book(spark, data_dir)
    return find_dormant_loans(book.loans, book.payments, as_of)
