"""Arrears against the installment schedule, by month end, installment and delinquency episode.

Payments are aggregated per loan and day or month before any window is applied, so the size of a
window partition is bounded by the date range, regardless of how many payments the loan has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    first,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from duebook.functions.dates import months_apart, whole_months
from duebook.functions.money import to_whole_cents
from duebook.operators.sizing import task_count
from duebook.plans.book import AS_OF, open_book
from duebook.plans.delinquency import (
    MAX_GAP_DAYS,
    is_reportable,
    delinquency_rate_aggregates,
)
from duebook.plans.schedule import GRACE_DAYS, TERM_COLUMNS, get_schedulable_loans
from duebook.plans.star import payment_date
from duebook.sources.layout import Warehouse

# Maximum days past due (inclusive) for each arrears bucket.
BUCKET_LIMITS = {"current": 0, "1_30": 30, "31_60": 60, "61_90": 90}
BUCKETS = (*BUCKET_LIMITS, "over_90")

SNAPSHOT_COLUMNS = (
    "loan_id",
    "month_end",
    "product_type",
    "installments_due",
    "paid_amount",
    "installments_covered",
    "days_past_due",
    "bucket",
)


def arrears_bucket(days_past_due: Column) -> Column:
    bucket_cases = (
        when(days_past_due <= limit, name) for name, limit in BUCKET_LIMITS.items()
    )
    return coalesce(*bucket_cases, lit(BUCKETS[-1]))


def _clamp_to_term(installments: Column) -> Column:
    return least(greatest(installments, lit(0)), col("term_months")).cast("int")


def _installments_covered() -> Column:
    return _clamp_to_term(expr("floor(paid_cents / due_cents)"))


def _build_paid_intervals(
    loans: DataFrame, payments: DataFrame, booking_date: Column
) -> DataFrame:
    """Build the date intervals in which each reportable loan's total paid is constant.

    ``paid_cents`` is valid from ``since`` (inclusive) to ``until`` (exclusive). Each loan's first
    interval has a null ``since`` and nothing paid; its last has a null ``until``.
    """
    payment_totals = (
        payments.where("timestamp_utc IS NOT NULL")
        .groupBy("loan_id", booking_date.alias("since"))
        .agg(F.sum(to_whole_cents(col("amount"))).alias("cents"))
    )
    opening_rows = get_schedulable_loans(loans.where(is_reportable())).select(
        "loan_id",
        struct("product_type", *TERM_COLUMNS).alias("terms"),
        expr("0D AS cents"),
    )
    loan_window = Window.partitionBy("loan_id").orderBy("since")
    cumulative_window = loan_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        opening_rows.unionByName(payment_totals, allowMissingColumns=True)
        .repartition(task_count(payment_totals), "loan_id")
        .withColumns(
            {
                "terms": first("terms").over(cumulative_window),
                "paid_cents": F.sum("cents").over(cumulative_window),
                "until": lead("since").over(loan_window),
            }
        )
        .where("terms IS NOT NULL")
        .select("loan_id", "terms.*", "since", "until", "paid_cents")
    )


def build_month_end_snapshots(
    loans: DataFrame, payments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute each reportable loan's arrears at every month end up to ``as_of``.

    Payments are applied to the oldest installment first, and days past due count from the first
    installment that is not fully covered. In addition to ``SNAPSHOT_COLUMNS``, the result has the
    loan's ``origination_date`` and its age in ``months_on_book``.
    """
    origination_date = col("origination_date")
    age = col("months_on_book")
    num_covered = col("installments_covered")
    first_age = greatest(months_apart(origination_date, col("since")), lit(0))
    last_age = (
        months_apart(origination_date, least("until", date_add(lit(as_of), 1))) - 1
    )
    days_past_due = greatest(
        datediff("month_end", add_months(origination_date, num_covered + 1)), lit(0)
    )
    return (
        _build_paid_intervals(loans, payments, last_day(payment_date()))
        .where(first_age <= last_age)
        .withColumn("months_on_book", explode(sequence(first_age, last_age)))
        .withColumns(
            {
                "month_end": last_day(add_months(origination_date, age)),
                "installments_due": _clamp_to_term(age),
                "paid_amount": expr("paid_cents / 100"),
                "installments_covered": _installments_covered(),
            }
        )
        .withColumn(
            "days_past_due",
            when(num_covered < col("term_months"), days_past_due).otherwise(0),
        )
        .withColumn("bucket", arrears_bucket(col("days_past_due")))
        .select(*SNAPSHOT_COLUMNS, origination_date, age)
    )


def compute_schedule_delinquency_rates(
    loans: DataFrame, payments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute, per product, the rate of loans ever underpaid at the end of a grace period.

    Also counts the loans flagged by the payment-gap rule, and those flagged by both rules.
    """

    def count_deadlines_before(day: Column) -> Column:
        due_date_cutoff = date_sub(least(date_sub(day, 1), lit(as_of)), GRACE_DAYS)
        return _clamp_to_term(whole_months(col("origination_date"), due_date_cutoff))

    # The total paid is constant within an interval, so only its last deadline needs checking.
    since, until = col("since"), col("until")
    deadlines_at_start = when(since.isNull(), 0).otherwise(
        count_deadlines_before(since)
    )
    deadlines_at_end = count_deadlines_before(until)
    is_underpaid = (deadlines_at_end > deadlines_at_start) & (
        col("paid_cents") < deadlines_at_end * col("due_cents")
    )
    return (
        _build_paid_intervals(loans, payments, payment_date())
        .groupBy("loan_id", "product_type")
        .agg(
            bool_or(is_underpaid).alias("ever_short"),
            bool_or(datediff(until, since) > MAX_GAP_DAYS).alias("long_gap"),
        )
        .groupBy("product_type")
        .agg(
            *delinquency_rate_aggregates(col("ever_short")),
            expr("count_if(long_gap) AS gap_flagged_loans"),
            expr("count_if(long_gap AND ever_short) AS flagged_by_both"),
        )
    )


def compute_installment_settlements(
    loans: DataFrame, payments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute the settlement date of each installment due by ``as_of`` on a reportable loan.

    Payments are applied to the oldest installment first; a reversal reopens any no longer covered.
    ``days_late`` runs from the due date to ``settled_on``, or to ``as_of`` for an open installment.
    """
    installment_no = col("installment_no")
    origination_date = col("origination_date")
    num_covered = col("covered_for_good")
    num_due = _clamp_to_term(whole_months(origination_date, lit(as_of)))
    reverse_window = Window.partitionBy("loan_id").orderBy(desc("since"))
    # Each interval emits the installments it settles; the last also emits the open ones.
    installment_range = {
        "first_no": lead(num_covered, default=0).over(reverse_window) + 1,
        "last_no": when(col("until").isNull(), num_due).otherwise(
            least(num_covered, num_due)
        ),
    }
    days_late = datediff(coalesce("settled_on", lit(as_of)), "due_date")
    return (
        _build_paid_intervals(
            loans, payments.where(payment_date() <= as_of), payment_date()
        )
        .withColumn(
            "covered_for_good", F.min(_installments_covered()).over(reverse_window)
        )
        .withColumns(installment_range)
        .where("first_no <= last_no")
        .withColumn("installment_no", expr("explode(sequence(first_no, last_no))"))
        .select(
            "loan_id",
            installment_no,
            "product_type",
            add_months(origination_date, installment_no).alias("due_date"),
            when(installment_no <= num_covered, col("since")).alias("settled_on"),
        )
        .withColumn("days_late", greatest(days_late, lit(0)))
    )


def find_delinquency_episodes(
    loans: DataFrame, payments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Find each run of days up to ``as_of`` on which a reportable loan was past its grace period.

    Payments take effect at the end of the day, so the day on which a loan catches up is the
    ``last_day`` of its episode, which is then marked ``cured``.
    """
    num_covered = _installments_covered()
    as_of_date = lit(as_of)
    oldest_due_date = add_months("origination_date", num_covered + 1)
    # Extend one day past the as-of date to distinguish loans cured on it from those still late.
    late_range = {
        "late_from": greatest(
            date_add("since", 1), date_add(oldest_due_date, GRACE_DAYS + 1)
        ),
        "late_to": coalesce("until", date_add(as_of_date, 1)),
    }
    loan_window = Window.partitionBy("loan_id").orderBy("since")
    is_contiguous = datediff("late_from", lag("late_to").over(loan_window)).eqNullSafe(
        1
    )
    last_late_date = least("late_to", as_of_date)
    return (
        _build_paid_intervals(
            loans, payments.where(payment_date() <= as_of), payment_date()
        )
        .withColumns(late_range)
        .where(
            (num_covered < col("term_months")) & (col("late_from") <= col("late_to"))
        )
        .withColumn("opens_on", when(~is_contiguous, col("late_from")))
        .withColumn("first_day", F.max("opens_on").over(loan_window))
        .where(col("first_day") <= as_of_date)
        .groupBy("loan_id", "product_type", "first_day")
        .agg(
            F.max(last_late_date).alias("last_day"),
            (datediff(F.max(last_late_date), "first_day") + 1).alias("days"),
            F.max(datediff(last_late_date, oldest_due_date)).alias(
                "peak_days_past_due"
            ),
            (F.max("late_to") <= as_of_date).alias("cured"),
        )
    )


def loan_month_arrears(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish each reportable loan's days past due at every month end."""
    book = open_book(spark, data_dir)
    snapshots = build_month_end_snapshots(book.loans, book.payments, as_of).select(
        *SNAPSHOT_COLUMNS
    )
    return (
        Warehouse.at(spark, output)
        .table("loan_month_arrears")
        .replace(snapshots)
        .read()
    )


def schedule_delinquency_by_product(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report schedule-based 30-day delinquency per product, compared with the payment-gap rule."""
    book = open_book(spark, data_dir)
    return compute_schedule_delinquency_rates(book.loans, book.payments, as_of)


def installment_settlements(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report when each due installment was paid in full, and how many days late."""
    book = open_book(spark, data_dir)
    return compute_installment_settlements(book.loans, book.payments, as_of)


def delinquency_episodes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the duration, peak days past due and cure status of episodes over 30 days past due."""
    book = open_book(spark, data_dir)
    return find_delinquency_episodes(book.loans, book.payments, as_of)
