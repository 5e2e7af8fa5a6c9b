"""Amortization schedules and reconciliation of actual payments against loan terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from duebook.functions.amortization import (
    annuity_factor,
    level_payment,
    monthly_rate,
    principal_part,
)
from duebook.functions.dates import month_start
from duebook.functions.money import to_cents, to_dollars, to_whole_cents
from duebook.operators.sizing import repartition_small_input
from duebook.plans.book import LoanBook, open_book
from duebook.plans.delinquency import is_reportable
from duebook.plans.star import payment_date
from duebook.sources.layout import Warehouse

USUAL_TERM_MONTHS = 60
MAX_TERM_MONTHS = 600
GRACE_DAYS = 30
# A payment within this percentage of the installment amount is treated as a match.
TOLERANCE_PERCENT = 10

TERM_COLUMNS = ("origination_date", "term_months", "due_cents")


def get_schedulable_loans(loans: DataFrame) -> DataFrame:
    """Return loans with valid terms, adding the monthly ``rate`` and installment amount.

    ``level_payment`` is the unrounded installment; ``due_cents`` is what the borrower is billed.
    """
    rate = monthly_rate(col("interest_rate"))
    payment = level_payment(col("principal_amount"), rate, col("term_months"))
    return (
        loans.where(
            "principal_amount > 0 AND interest_rate BETWEEN 0 AND 100"
            f" AND term_months BETWEEN 1 AND {MAX_TERM_MONTHS}"
        )
        .withColumns({"rate": rate, "level_payment": payment})
        .withColumn(
            "due_cents", greatest(to_whole_cents(col("level_payment")), lit(1.0))
        )
    )


def installments(loans: DataFrame) -> DataFrame:
    """Explode schedulable loans into one row per installment, split into interest and principal."""
    rate = col("rate")
    payment = col("level_payment")
    installment_no = col("installment_no")
    remaining_months = col("term_months") - installment_no
    return (
        repartition_small_input(
            get_schedulable_loans(loans),
            "origination_date",
            "loan_id",
            growth=USUAL_TERM_MONTHS,
        )
        .withColumn("installment_no", expr("explode(sequence(1, term_months))"))
        .select(
            "loan_id",
            installment_no,
            add_months("origination_date", installment_no).alias("due_date"),
            expr("due_cents / 100 AS amount_due"),
            (rate * payment * annuity_factor(rate, remaining_months + 1)).alias(
                "interest_part"
            ),
            principal_part(payment, rate, remaining_months + 1).alias("principal_part"),
            (payment * annuity_factor(rate, remaining_months)).alias("closing_balance"),
        )
    )


def _finding_conditions() -> dict[str, Column]:
    """Return the condition for each type of loan term violation, most severe first."""
    paid_cents = to_whole_cents(col("amount"))
    due_cents = col("due_cents")
    maturity_date = add_months("origination_date", "term_months")
    return {
        "before_origination": payment_date() < col("origination_date"),
        "after_maturity": datediff(payment_date(), maturity_date) > GRACE_DAYS,
        "non_positive": paid_cents <= 0,
        "underpaid": paid_cents * 100 < due_cents * (100 - TOLERANCE_PERCENT),
        "overpaid": paid_cents * 100 > due_cents * (100 + TOLERANCE_PERCENT),
    }


def with_finding(payments: DataFrame) -> DataFrame:
    """Add each payment's most severe ``finding``, or null if none. Requires ``TERM_COLUMNS``."""
    checks = (
        when(condition, name) for name, condition in _finding_conditions().items()
    )
    return payments.withColumn("finding", coalesce(*checks))


def summarize_findings_by_customer(checked_payments: DataFrame) -> DataFrame:
    """Summarize finding counts, affected loans and the most common finding per flagged customer."""
    finding = col("finding")
    has_finding = finding.isNotNull()
    frequency_sort_keys = (
        struct((-count_if(finding == name)).alias("rarity"), lit(name).alias("name"))
        for name in _finding_conditions()
    )
    return (
        checked_payments.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("judged_payments"),
            count(finding).alias("inconsistent_payments"),
            count_distinct(when(has_finding, col("loan_id"))).alias("affected_loans"),
            (count(finding) / count("*")).alias("inconsistent_share"),
            least(*frequency_sort_keys)["name"].alias("main_finding"),
            F.max(when(has_finding, col("timestamp_utc"))).alias("last_inconsistent"),
        )
        .where("inconsistent_payments > 0")
    )


def compute_monthly_collection_ratio(
    terms: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compare scheduled and collected amounts per product and month.

    ``terms`` is the output of ``get_schedulable_loans``, and ``payments`` holds the payments on
    those loans, with ``product_type``. Loans are pre-aggregated by product, origination month and
    term before being exploded into months.
    """
    expected = (
        terms.groupBy(
            "product_type",
            month_start(col("origination_date")).alias("start"),
            "term_months",
        )
        .agg(expr("count(*) AS installments"), expr("sum(due_cents) AS due_cents"))
        .withColumn("number", expr("explode(sequence(1, term_months))"))
        .selectExpr(
            "product_type",
            "add_months(start, number) AS month_start",
            "installments",
            "due_cents",
        )
    )
    collected = payments.where("timestamp_utc IS NOT NULL").select(
        "product_type",
        month_start(col("timestamp_utc")).alias("month_start"),
        to_cents(col("amount")).alias("paid_cents"),
    )
    return (
        expected.unionByName(collected, allowMissingColumns=True)
        .groupBy("product_type", "month_start")
        .agg(
            expr("coalesce(sum(installments), 0) AS installments"),
            expr("count_if(installments IS NULL) AS payments"),
            to_dollars(F.sum("due_cents")).alias("expected_amount"),
            to_dollars(F.sum("paid_cents")).alias("collected_amount"),
        )
        .withColumn(
            "collection_ratio", try_divide("collected_amount", "expected_amount")
        )
    )


def _get_payments_with_findings(book: LoanBook) -> DataFrame:
    return with_finding(
        book.payments_on(
            get_schedulable_loans(book.loans), "customer_id", *TERM_COLUMNS
        )
    )


def payment_schedule(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every loan's monthly installments, split into interest and principal."""
    schedule = installments(open_book(spark, data_dir).loans)
    return (
        Warehouse.at(spark, output).table("payment_schedule").replace(schedule).read()
    )


def payments_inconsistent_with_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments that fall outside the loan term or the installment amount tolerance."""
    return (
        _get_payments_with_findings(open_book(spark, data_dir))
        .where("finding IS NOT NULL")
        .selectExpr(
            "payment_id",
            "loan_id",
            "customer_id",
            "timestamp_utc",
            "amount",
            "due_cents / 100 AS amount_due",
            "finding",
        )
    )


def customers_with_inconsistent_payments(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report customers whose payments are inconsistent with their loan terms, with counts."""
    return summarize_findings_by_customer(
        _get_payments_with_findings(open_book(spark, data_dir))
    )


def expected_vs_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled versus collected amounts on reportable loans, per product and month."""
    book = open_book(spark, data_dir)
    terms = get_schedulable_loans(book.loans.where(is_reportable()))
    return compute_monthly_collection_ratio(
        terms, book.payments_on(terms, "product_type")
    )
