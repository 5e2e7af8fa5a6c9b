"""Collections and payment method reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    date_add,
    expr,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    lower,
    trunc,
    when,
    year,
    zeroifnull,
)

from duebook.functions.dates import date_range, month_start
from duebook.functions.money import to_cents, to_dollars, money_sum
from duebook.plans.book import open_book
from duebook.plans.star import date_attributes, payment_date
from duebook.storage import materialize

PAYMENT_METHODS = ("ach", "card", "check", "wire")
TRAILING_DAYS = 30
# The levels of the collections rollup, finest first.
GRAINS = ("month", "quarter", "year", "product", "total")


def _aggregate_monthly_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments by product and month, with first-seen customer counts for each grain.

    Counting a customer only in their first month within each grain makes exact distinct counts
    additive, which avoids duplicating the payments for every rollup level.
    """
    month = col("month_start")
    customer_totals = (
        payments.where("timestamp_utc IS NOT NULL")
        .groupBy(
            "customer_id",
            "product_type",
            month_start(payment_date()).alias("month_start"),
        )
        .agg(
            expr("count(*) AS payments"), F.sum(to_cents(col("amount"))).alias("cents")
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("product_type", month)
    same_product = (
        lag("product_type").over(customer_window).eqNullSafe(col("product_type"))
    )
    prev_month = when(same_product, lag(month).over(customer_window))
    is_new = {
        "month": lit(True),
        "quarter": prev_month.isNull() | (prev_month < trunc(month, "quarter")),
        "year": prev_month.isNull() | (prev_month < trunc(month, "year")),
        "product": prev_month.isNull(),
        "total": lag(month).over(customer_window).isNull(),
    }
    counts = (
        f"count(customer_id) FILTER (WHERE new_{grain}) AS new_{grain}"
        for grain in GRAINS
    )
    return (
        customer_totals.withColumns({f"new_{grain}": is_new[grain] for grain in GRAINS})
        .groupBy("product_type", month)
        .agg(*map(expr, ("sum(payments) AS payments", "sum(cents) AS cents", *counts)))
    )


def rollup_by_period(payments: DataFrame) -> DataFrame:
    """Roll up timestamped payments, already joined with product and customer, to all ``GRAINS``.

    ``grain`` labels the level, distinguishing a subtotal from the null product of unmatched loans.
    """
    rollup_cols = ("product_type", "year", "quarter", "month")
    grain_index = bit_count(grouping_id())
    customer_counts = array(*(F.sum(f"new_{grain}") for grain in GRAINS))
    return (
        _aggregate_monthly_totals(payments)
        .withColumns(date_attributes(col("month_start")))
        .rollup(*rollup_cols)
        .agg(
            lit(list(GRAINS))[grain_index].alias("grain"),
            F.sum("payments").alias("payments"),
            customer_counts[grain_index].alias("paying_customers"),
            to_dollars(F.sum("cents")).alias("total_amount"),
        )
        .select("grain", *rollup_cols, "payments", "paying_customers", "total_amount")
    )


def _aggregate_daily_changes(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payment totals and the net change in paying loans by product and day.

    A loan counts as paying for ``TRAILING_DAYS`` from its most recent payment, so the exact
    trailing distinct count is a running sum of +1 and -1 deltas. ``on_calendar`` marks days with
    an origination or a payment, including payments with no matching loan.
    """
    daily_payments = (
        payments.where("timestamp_utc IS NOT NULL")
        .groupBy("loan_id", payment_date().alias("day"))
        .agg(
            expr("count(*) AS payments"), F.sum(to_cents(col("amount"))).alias("cents")
        )
    )
    next_payment_date = lead("day").over(Window.partitionBy("loan_id").orderBy("day"))
    changes_expr = """stack(3,
        origination_date, true, 0L, 0D, 0,
        day, true, payments, cents, 1,
        lapses_on, false, 0L, 0D, -1
    ) AS (payment_date, on_calendar, payments, cents, loans)"""
    return (
        daily_payments.withColumn(
            "lapses_on", least(next_payment_date, date_add("day", TRAILING_DAYS))
        )
        .join(loans, "loan_id", "full")
        .selectExpr("product_type", changes_expr)
        .where("payment_date IS NOT NULL")
        .groupBy("product_type", "payment_date")
        .agg(
            expr("bool_or(on_calendar) AS on_calendar"),
            *(F.sum(name).alias(name) for name in ("payments", "cents", "loans")),
        )
    )


def compute_daily_trend(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute gap-filled daily collections per product, with trailing and year-to-date metrics."""
    changes = materialize(_aggregate_daily_changes(loans, payments))
    days = date_range(F.min("payment_date"), F.max("payment_date"))
    date_spine = changes.where("on_calendar").agg(days).scalar()
    product_window = Window.partitionBy("product_type").orderBy("payment_date")
    ytd_window = Window.partitionBy("product_type", year("payment_date")).orderBy(
        "payment_date"
    )
    trailing_window = product_window.rowsBetween(1 - TRAILING_DAYS, Window.currentRow)
    return (
        changes.select("product_type")
        .where("product_type IS NOT NULL")
        .distinct()
        .withColumn("days", date_spine)
        .selectExpr("product_type", "explode(days) AS payment_date")
        .join(changes, ["product_type", "payment_date"], "left")
        .select(
            "product_type",
            "payment_date",
            zeroifnull("payments").alias("payments"),
            to_dollars(col("cents")).alias("day_amount"),
            to_dollars(F.sum("cents").over(trailing_window)).alias("amount_30d"),
            to_dollars(F.sum("cents").over(ytd_window)).alias("amount_ytd"),
            zeroifnull(F.sum("loans").over(product_window)).alias("paying_loans_30d"),
        )
    )


def count_payments_by_method(payments: DataFrame) -> DataFrame:
    """Count payments by method, per month and source."""
    method = lower("payment_method_type")
    return payments.groupBy(
        month_start(col("timestamp_utc")).alias("month_start"), "source"
    ).agg(
        count("*").alias("payments"),
        *(
            count_if(method == name).alias(f"{name}_payments")
            for name in PAYMENT_METHODS
        ),
        (count("*") - count_if(method.isin(*PAYMENT_METHODS))).alias("other_payments"),
        money_sum(col("amount")).alias("total_amount"),
    )


def collections_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collections by product, year, quarter and month, with subtotals."""
    return rollup_by_period(
        open_book(spark, data_dir).payments_with("product_type", "customer_id")
    )


def daily_collections_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily collections per product, with 30-day and year-to-date totals."""
    book = open_book(spark, data_dir)
    return compute_daily_trend(book.loans, book.payments)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ACH, card, check and wire payment counts per month and source."""
    return count_payments_by_method(open_book(spark, data_dir).payments)
