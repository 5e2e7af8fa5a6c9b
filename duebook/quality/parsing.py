"""Row-level views of how staging parses each raw field, for tracing values to their source line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from duebook.functions.dates import detect_date_format, parse_date
from duebook.functions.text import normalize_text
from duebook.functions.timestamps import (
    offset_minutes,
    parse_timestamp,
    detect_timezone_format,
)
from duebook.operators.sizing import repartition_small_input
from duebook.plans.book import open_book
from duebook.plans.staging import (
    BORROWER_COLUMNS,
    DETAIL_COLUMNS,
    loan_numeric_columns,
    with_borrower,
    with_payment_details,
)
from duebook.sources.schemas import PRODUCT_TYPES


def _classify_format(text: str, parsed_column: str, format_if_valid: Column) -> Column:
    return (
        when(col(text).isNull(), "missing")
        .when(col(parsed_column).isNull(), "invalid")
        .otherwise(format_if_valid)
    )


def parse_loan_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the principal, rate and term of each raw loan row. Unparseable values become null."""
    numeric_columns = loan_numeric_columns()
    return (
        open_book(spark, data_dir)
        .raw_loans.withColumns(numeric_columns)
        .select("line_no", *numeric_columns)
    )


def parse_loan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the origination date of each raw loan row and detect its source format."""
    raw_dates = open_book(spark, data_dir).raw_loans.selectExpr(
        "line_no", "origination_date AS text"
    )
    return (
        raw_dates.withColumn("origination_date", parse_date(col("text")))
        .withColumn(
            "date_form",
            _classify_format(
                "text", "origination_date", detect_date_format(col("text"))
            ),
        )
        .drop("text")
    )


def repair_borrower_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired borrower JSON, outcome and four typed fields for each raw loan row."""
    is_usable = "borrower_outcome IN ('valid', 'repaired')"
    return with_borrower(open_book(spark, data_dir).raw_loans).selectExpr(
        "line_no",
        "repaired_json",
        "borrower_outcome AS outcome",
        *(f"if({is_usable}, {name}, NULL) AS {name}" for name in BORROWER_COLUMNS),
    )


def normalize_payment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw payment timestamp to UTC, with its original time zone format and offset."""
    raw_timestamp = col("timestamp_raw")
    is_valid = col("timestamp_utc").isNotNull()
    raw_payments = open_book(spark, data_dir).raw_payments
    return raw_payments.withColumn(
        "timestamp_utc", parse_timestamp(raw_timestamp)
    ).select(
        "line_no",
        "timestamp_utc",
        _classify_format(
            "timestamp_raw", "timestamp_utc", detect_timezone_format(raw_timestamp)
        ).alias("zone_form"),
        when(is_valid, offset_minutes(raw_timestamp)).alias("offset_minutes"),
    )


def flatten_payment_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the method and metadata JSON of each raw payment row into top-level columns."""
    events = repartition_small_input(open_book(spark, data_dir).raw_payments, "line_no")
    return with_payment_details(events).select("line_no", *DETAIL_COLUMNS)


def product_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw product type, its normalized value and whether that value is accepted."""
    normalized_type = normalize_text(col("raw_value"))
    variants = open_book(spark, data_dir).raw_loans.groupBy(
        expr("product_type AS raw_value")
    )
    return variants.agg(expr("count(*) AS row_count")).select(
        "raw_value",
        normalized_type.alias("product_type"),
        normalized_type.isin(*PRODUCT_TYPES).eqNullSafe(True).alias("accepted"),
        "row_count",
    )
