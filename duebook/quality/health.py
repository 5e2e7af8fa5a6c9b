"""Warehouse health reports: data-quality checks, source freshness and date key coverage."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.plans.book import LoanBook, open_book
from duebook.plans.star import payment_date
from duebook.quality.checks import (
    TableReader,
    find_failing_rows,
    load_suite,
    run_checks,
)
from duebook.sources.layout import Warehouse

WAREHOUSE_SUITE = Path(__file__).parent / "suites" / "warehouse.toml"
ORDER_SUITE = Path(__file__).parent / "suites" / "orders.toml"

RECORD_ID_COLUMNS = {
    "stg_loans": "loan_id",
    "stg_payments": "payment_id",
    "fct_payments": "payment_id",
}


def compute_date_ranges(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per source with its latest date, earliest date and row count."""

    def summarize_dates(source: str, dates: DataFrame) -> DataFrame:
        return dates.toDF("day").selectExpr(
            f"'{source}' AS source",
            "max(day) AS newest",
            "min(day) AS oldest",
            "count(*) AS row_count",
        )

    return summarize_dates("loans", loans.select("origination_date")).union(
        summarize_dates("payments", payments.select(payment_date()))
    )


def compute_calendar_coverage(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Compare fact date keys with the date dimension in both directions, returning one row."""
    key_counts = facts.groupBy("payment_date_key").agg(expr("count(*) AS n"))
    has_date_key = "payment_date_key IS NOT NULL"
    count_conditions = {
        "payments": "true",
        "null_date_keys": f"NOT {has_date_key}",
        "covered_payments": "date_key IS NOT NULL",
        "uncovered_payments": f"{has_date_key} AND date_key IS NULL",
    }
    return key_counts.join(
        date_dim, expr("payment_date_key = date_key"), "full"
    ).selectExpr(
        *(
            f"coalesce(sum(n) FILTER (WHERE {condition}), 0) AS {name}"
            for name, condition in count_conditions.items()
        ),
        "count(date_key) AS calendar_days",
        "count_if(n IS NULL) AS days_without_payments",
    )


def build_check_table_reader(book: LoanBook) -> TableReader:
    """Build a reader for the columns the warehouse suite needs, staging each source only once.

    These columns are identical in the staged payments and the fact table, so both use one DataFrame.
    """
    loans, payments = book.computed_once(
        book.loans.select(
            "loan_id",
            "product_type",
            "principal_amount",
            "interest_rate",
            "origination_date",
        ),
        book.payments.select("payment_id", "loan_id", "amount", "timestamp_utc"),
    )
    tables = dict(
        stg_loans=loans, dim_loans=loans, stg_payments=payments, fct_payments=payments
    )
    return lambda name: tables[name]


def quality_check_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the thirteen warehouse checks and store their results and metrics."""
    results = run_checks(
        load_suite(WAREHOUSE_SUITE),
        build_check_table_reader(open_book(spark, data_dir)),
    )
    stored_results = (
        Warehouse.at(spark, output).table("check_results").replace(results).read()
    )
    return stored_results.withColumnRenamed("invalid_values", "invalid_types").drop(
        "description"
    )


def check_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail each row-level warehouse check."""
    read_table = build_check_table_reader(open_book(spark, data_dir))
    return find_failing_rows(load_suite(WAREHOUSE_SUITE), read_table, RECORD_ID_COLUMNS)


def quality_suite_on_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order tables with a suite defined entirely in configuration."""
    results = run_checks(
        load_suite(ORDER_SUITE),
        lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet"),
    )
    return results.selectExpr(
        "check_name",
        "table_name",
        "severity",
        "passed",
        "row_count",
        "bad_count",
        "CAST(newest_record AS DATE) AS newest_record",
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and row count of the loan and payment sources."""
    book = open_book(spark, data_dir)
    return compute_date_ranges(book.loans, book.payments)


def date_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether every date key in the fact table exists in the date dimension."""
    book = open_book(spark, data_dir)
    return compute_calendar_coverage(book.unjoined_facts, book.dates)
