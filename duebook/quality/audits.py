"""Staging audits: duplicate ids, orphan payments, and reconciliation of raw rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from duebook.functions.dates import month_start
from duebook.functions.money import money_sum
from duebook.functions.text import normalize_text, is_non_empty
from duebook.operators.copies import keep_first
from duebook.operators.hot_keys import HotKeys
from duebook.operators.lookup import lookup_join
from duebook.plans.book import open_book
from duebook.plans.staging import (
    convert_loans,
    convert_payments,
    payment_key,
    payment_dedup_order,
    validate_loans,
    validate_payments,
    with_original,
)
from duebook.sources.schemas import LOAN_FIELDS
from duebook.storage import materialize


def audit_duplicate_loans(raw_loans: DataFrame) -> DataFrame:
    """Summarize conflicts per duplicate loan id, flagging valid rows lost to deduplication."""
    duplicate_ids = (
        raw_loans.where("loan_id != ''")
        .groupBy("loan_id")
        .agg(expr("count(*) AS copies"), expr("min(line_no) AS first_line_no"))
        .where("copies > 1")
    )
    raw_duplicates = lookup_join(raw_loans, duplicate_ids, ["loan_id"], "inner")
    duplicates = convert_loans(with_original(raw_duplicates, LOAN_FIELDS))
    # Wrap values in a struct so that min, max and the comparison take nulls into account.
    column_diff_sql = ", ".join(
        f"if(min(struct(original.{name})) != max(struct(original.{name})), '{name}', NULL)"
        for name in LOAN_FIELDS
        if name != "loan_id"
    )
    return duplicates.groupBy("loan_id", "copies", "first_line_no").agg(
        expr("count(DISTINCT original) AS versions"),
        expr(f"concat_ws(',', {column_diff_sql}) AS differing_columns"),
        expr(
            "coalesce(min(line_no) FILTER (WHERE reason IS NULL) > first_line_no, false)"
            " AS good_copy_lost"
        ),
    )


def audit_duplicate_payments(raw_payments: DataFrame) -> DataFrame:
    """Summarize conflicts per duplicate payment id, and whether the retained row is the earliest.

    Deduplication sorts by the raw timestamp string, which is not chronological across time zones.
    """
    keyed_df = raw_payments.withColumn("payment_key", payment_key())
    duplicate_keys = (
        keyed_df.groupBy("payment_key")
        .agg(expr("count(*) AS copies"))
        .where("copies > 1")
    )
    # Duplicate keys are rare. Materializing them gives Spark their size, which may avoid a shuffle.
    duplicates = convert_payments(
        lookup_join(keyed_df, materialize(duplicate_keys), ["payment_key"], "inner")
    )
    retained_row = F.min(struct(*payment_dedup_order(), "timestamp_utc"))
    return duplicates.groupBy("payment_id", "copies").agg(
        retained_row["line_no"].alias("kept_line_no"),
        expr("count(DISTINCT loan_id) AS distinct_loans"),
        expr("count(DISTINCT amount) AS distinct_amounts"),
        expr("count(DISTINCT timestamp_utc) AS distinct_instants"),
        (retained_row["timestamp_utc"] == F.min("timestamp_utc")).alias(
            "kept_is_earliest"
        ),
    )


def explain_orphans(
    payments: DataFrame, loans: DataFrame, raw_loans: DataFrame
) -> DataFrame:
    """Return the cause and total amount for each loan id whose payments have no customer."""
    payment_totals = payments.groupBy("loan_id").agg(
        expr("count(*) AS payments"),
        money_sum(col("amount")).alias("total_amount"),
        expr("max(timestamp_utc) AS last_payment"),
    )
    accepted_loans = loans.selectExpr("loan_id", "customer_id", "true AS accepted")
    raw_loan_ids = raw_loans.selectExpr("loan_id", "true AS delivered").distinct()
    normalized_id = normalize_text(col("loan_id")).alias("spelling")
    suggested_ids = loans.groupBy(normalized_id).agg(
        expr("min(loan_id) AS alike_loan_id")
    )
    cause = (
        when(~is_non_empty(col("loan_id")), "missing_loan_id")
        .when(col("accepted"), "loan_without_customer")
        .when(col("delivered"), "loan_rejected")
        .when(col("alike_loan_id").isNotNull(), "id_spelling")
        .otherwise("unknown_loan")
    )
    return (
        payment_totals.join(accepted_loans, "loan_id", "left")
        .where("customer_id IS NULL")
        .join(raw_loan_ids, "loan_id", "left")
        .select("*", normalized_id)
        .join(suggested_ids, "spelling", "left")
        .withColumn("cause", cause)
        .selectExpr(
            "loan_id",
            "cause",
            "if(cause = 'id_spelling', alike_loan_id, NULL) AS suggested_loan_id",
            "payments",
            "total_amount",
            "last_payment",
        )
    )


def reconcile_payments(raw_payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Reconcile raw payment row counts and amounts by arrival month and outcome."""
    validated_df = validate_payments(raw_payments).rows.select(
        "loan_id", "received_at", "amount", "reason"
    )
    loan_customers = loans.select("loan_id", "customer_id")
    outcome_sql = (
        "coalesce(reason, if(customer_id IS NULL, 'orphan', 'attributed')) AS outcome"
    )
    return (
        lookup_join(validated_df, loan_customers, ["loan_id"], key_source=raw_payments)
        .groupBy(
            month_start(col("received_at")).alias("received_month"), expr(outcome_sql)
        )
        .agg(
            expr("count(*) AS row_count"),
            money_sum(col("amount")).alias("total_amount"),
        )
    )


def reconcile_loans(raw_loans: DataFrame) -> DataFrame:
    """Reconcile raw loan row counts and parseable principal by product and outcome."""
    return (
        validate_loans(raw_loans)
        .rows.groupBy("product_type", expr("coalesce(reason, 'accepted') AS outcome"))
        .agg(
            expr("count(*) AS row_count"),
            money_sum(col("principal_amount")).alias("total_principal"),
        )
    )


def compute_restatements(raw_payments: DataFrame) -> DataFrame:
    """Compare each month's staged payment totals at month-end close with their current values.

    A month gains late-arriving payments and loses those superseded by a higher-priority duplicate.
    Only the top row per id and arrival month can count, which bounds the window size for hot keys.
    """
    dedup_order = payment_dedup_order()
    arrivals = raw_payments.withColumn("arrived_in", month_start(col("received_at")))
    dedup_window = Window.partitionBy("payment_id").orderBy(*dedup_order)
    superseded_month = F.min("arrived_in").over(
        dedup_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = arrivals
    if hot_keys := HotKeys.of(arrivals, ["payment_id"]):
        deduped_hot_rows = keep_first(
            arrivals.where(hot_keys.is_hot), ["payment_id", "arrived_in"], dedup_order
        )
        candidates = arrivals.where(~hot_keys.is_hot).union(deduped_hot_rows)
    snapshot_conditions = {
        "closing": "arrived_in <= month_start AND (displaced_in <= month_start) IS NOT TRUE",
        "final": "displaced_in IS NULL",
    }
    return (
        convert_payments(candidates.withColumn("displaced_in", superseded_month))
        .where("reason IS NULL AND timestamp_utc IS NOT NULL")
        .withColumn("month_start", month_start(col("timestamp_utc")))
        .withColumns(
            {name: expr(condition) for name, condition in snapshot_conditions.items()}
        )
        .where("closing OR final")
        .groupBy("month_start")
        .agg(
            expr("count_if(closing) AS closing_payments"),
            expr("count_if(NOT closing) AS added_payments"),
            expr("count_if(NOT final) AS withdrawn_payments"),
            expr("count_if(final) AS final_payments"),
            money_sum(expr("if(closing, amount, NULL)")).alias("closing_amount"),
            money_sum(expr("if(final, amount, NULL)")).alias("final_amount"),
        )
    )


def duplicate_loan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate loan ids, their conflicting columns and valid rows lost to deduplication."""
    return audit_duplicate_loans(open_book(spark, data_dir).raw_loans)


def duplicate_payment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate payment ids and any conflicts in loan id, amount or UTC timestamp."""
    return audit_duplicate_payments(open_book(spark, data_dir).raw_payments)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that cannot be matched to a customer."""
    return open_book(spark, data_dir).orphans


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause of orphan payments per loan id, suggesting a match for misspelled ids."""
    book = open_book(spark, data_dir)
    return explain_orphans(book.payments, book.loans, book.raw_loans)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw payment row counts and amounts by arrival month and outcome."""
    book = open_book(spark, data_dir)
    return reconcile_payments(book.raw_payments, book.loans)


def loan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loan counts and principal that staging accepts or rejects, with reasons."""
    return reconcile_loans(open_book(spark, data_dir).raw_loans)


def collection_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month's collections have changed since month-end close."""
    return compute_restatements(open_book(spark, data_dir).raw_payments)
