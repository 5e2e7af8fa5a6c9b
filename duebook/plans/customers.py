"""Customer summaries, borrower history and linked customer groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead, least, min_by, struct

from duebook.functions.money import to_cents, to_dollars, money_sum
from duebook.functions.text import is_non_empty
from duebook.operators.components import connected_components
from duebook.operators.copies import keep_first
from duebook.operators.lookup import lookup_join
from duebook.operators.rows import nulls_last
from duebook.operators.sequences import Sequences, max_before
from duebook.plans.book import open_book
from duebook.plans.delinquency import has_long_gap, aggregate_payment_activity
from duebook.plans.staging import BORROWER_COLUMNS, INSTRUMENT_COLUMNS
from duebook.plans.star import latest_loan_first, payment_date
from duebook.sources.layout import Warehouse
from duebook.storage import materialize


def summarize_customers(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Summarize borrowing, repayment and delinquency per customer, pre-aggregating payments by loan."""
    payment_activity = aggregate_payment_activity(
        payments,
        F.sum(to_cents(col("amount"))).alias("paid_cents"),
        expr("min(timestamp_utc) AS first_payment"),
        expr("max(timestamp_utc) AS last_payment"),
    )
    return (
        loans.where("customer_id IS NOT NULL")
        .join(payment_activity, "loan_id", "left")
        .groupBy("customer_id")
        .agg(
            min_by("credit_score", struct(*latest_loan_first())).alias("credit_score"),
            expr("count(*) AS loans"),
            expr("count_if(status = 'active') AS active_loans"),
            money_sum(col("principal_amount")).alias("total_principal"),
            count_if(has_long_gap()).alias("delinquent_loans"),
            expr("coalesce(sum(payments), 0) AS payments"),
            to_dollars(F.sum("paid_cents")).alias("total_paid"),
            expr("min(first_payment) AS first_payment"),
            expr("max(last_payment) AS last_payment"),
        )
    )


def build_borrower_history(loans: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of borrower attributes, valid over ``[valid_from, valid_to)``.

    Each loan is a snapshot as of its origination date. Snapshots are deduplicated per customer and
    day, so the size of each window partition is bounded by the date range.
    """
    customer_loans = loans.where("customer_id IS NOT NULL")
    snapshots = keep_first(
        customer_loans, ["customer_id", "origination_date"], ["loan_id"]
    ).select(
        "customer_id",
        col("origination_date").alias("valid_from"),
        struct(*BORROWER_COLUMNS).alias("borrower"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return (
        snapshots.withColumn("before", lag("borrower").over(customer_window))
        .where("borrower IS DISTINCT FROM before")
        .withColumn("valid_to", lead("valid_from").over(customer_window))
        .select("customer_id", "valid_from", "valid_to", "borrower.*")
    )


def join_borrower_as_of(payments: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each payment, by ``customer_id``, to the borrower version valid on its date.

    Versions and payments are unioned into one sequence per customer, and each payment takes the
    latest preceding version. The cost is unaffected by skew in versions or payments per customer.
    """
    payment_events = payments.select(
        "payment_id", "customer_id", payment_date().alias("payment_date")
    )
    version_events = versions.select(
        "customer_id",
        col("valid_from").alias("payment_date"),
        struct("valid_from", *BORROWER_COLUMNS).alias("version"),
    )
    is_payment = col("version").isNull()
    sequences = Sequences.of(
        payment_events.unionByName(version_events, allowMissingColumns=True),
        keys=["customer_id"],
        order=[col("payment_date"), is_payment, *nulls_last("payment_id")],
    ).with_running(known=max_before(col("version")))
    return sequences.rows.where(is_payment).select(*payment_events.columns, "known.*")


def build_shared_instrument_edges(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Link each user of a shared payment instrument to its user with the lowest customer ID.

    This gives the same connected components as linking all pairs, with only one edge per user.
    """
    is_complete = least(*(is_non_empty(col(name)) for name in INSTRUMENT_COLUMNS))
    loan_instruments = payments.select("loan_id", *INSTRUMENT_COLUMNS).distinct()
    customer_loans = loans.where("customer_id IS NOT NULL").select(
        "loan_id", "customer_id"
    )
    users = lookup_join(
        materialize(loan_instruments).where(is_complete),
        customer_loans,
        ["loan_id"],
        "inner",
    )
    shared_instruments = (
        users.groupBy(*INSTRUMENT_COLUMNS)
        .agg(
            expr("min(customer_id) AS first_user"),
            expr("max(customer_id) AS last_user"),
        )
        .where("first_user != last_user")
    )
    edges = lookup_join(
        users, materialize(shared_instruments), INSTRUMENT_COLUMNS, "inner"
    )
    return edges.select("customer_id", "first_user")


def group_linked_customers(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Group customers who are linked, directly or transitively, by shared payment instruments."""
    customer_loans = materialize(
        loans.where("customer_id IS NOT NULL").select("loan_id", "customer_id")
    )
    components = connected_components(
        build_shared_instrument_edges(customer_loans, payments)
    )
    members = materialize(
        customer_loans.groupBy("customer_id")
        .agg(expr("count(*) AS loans"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .selectExpr("customer_id", "coalesce(root, customer_id) AS group_id", "loans")
    )
    group_sizes = members.groupBy("group_id").agg(
        expr("count(*) AS group_customers"), expr("sum(loans) AS group_loans")
    )
    return lookup_join(members, group_sizes, ["group_id"], "inner").select(
        "customer_id", "group_id", "group_customers", "group_loans"
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report borrowing, repayment and delinquency, with one row per customer."""
    book = open_book(spark, data_dir)
    return summarize_customers(book.loans, book.payments)


def borrower_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the history of each customer's borrower attributes, with validity dates."""
    history = build_borrower_history(open_book(spark, data_dir).loans)
    return Warehouse.at(spark, output).table("borrower_history").replace(history).read()


def payments_with_borrower_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment with its customer's borrower attributes as of the payment date."""
    book = open_book(spark, data_dir)
    return join_borrower_as_of(
        book.payments_with("customer_id"), build_borrower_history(book.loans)
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by shared payment instruments to identify households and joint exposure."""
    book = open_book(spark, data_dir)
    return group_linked_customers(book.loans, book.payments)
