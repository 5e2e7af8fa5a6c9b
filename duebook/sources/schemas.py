"""Explicit schemas for the source, staging and star schema tables.

Schemas are never inferred from the data.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from duebook.storage import Folder

# The columns of the loan CSV file, in file order.
LOAN_FIELDS = (
    "loan_id",
    "customer_id",
    "product_type",
    "principal_amount",
    "interest_rate",
    "term_months",
    "origination_date",
    "origination_channel",
    "status",
    "borrower_info",
)

# The products that the lender offers.
PRODUCT_TYPES = ("personal", "auto", "mortgage", "student")

# Maps each raw payment column to its JSON key in a payment event.
PAYMENT_KEYS = {
    "payment_id": "payment_id",
    "loan_id": "loan_id",
    "amount": "amount",
    "timestamp_raw": "timestamp",
    "payment_method": "payment_method",
    "metadata": "metadata",
}
PAYMENT_FIELDS = tuple(PAYMENT_KEYS)
JSON_COLUMNS = ("payment_method", "metadata")


def _as_text(fields: tuple[str, ...]) -> str:
    return ", ".join(f"{name} STRING" for name in fields)


SOURCE_SCHEMAS = {
    "raw_loans": f"line_no BIGINT, {_as_text(LOAN_FIELDS)}",
    "raw_payments": f"line_no BIGINT, {_as_text(PAYMENT_FIELDS)}, received_at TIMESTAMP_NTZ",
    "loan_updates": f"update_id BIGINT, changed_at TIMESTAMP_NTZ, {_as_text(LOAN_FIELDS)}",
    "loan_csv_lines": "line_no BIGINT, line_text STRING",
    "payment_json_lines": "line_no BIGINT, line_text STRING",
}

_BORROWER = (
    "credit_score INT, employment STRING, annual_income DOUBLE, years_employed INT"
)
_LOAN = (
    "loan_id STRING, customer_id STRING, product_type STRING, principal_amount DOUBLE,"
    " interest_rate DOUBLE, term_months INT, origination_date DATE, origination_channel STRING,"
    f" status STRING, {_BORROWER}"
)
_DETAILS = (
    "payment_method_type STRING, payment_last_four STRING, payment_bank STRING, source STRING,"
    " user_agent STRING"
)

# Schema contracts for warehouse consumers. Data with a different schema is not published.
TABLE_SCHEMAS = {
    "stg_loans": _LOAN,
    "stg_payments": (
        f"payment_id STRING, loan_id STRING, amount DOUBLE, timestamp_utc TIMESTAMP_NTZ, {_DETAILS}"
    ),
    "dim_loans": _LOAN,
    "dim_customers": f"customer_id STRING, {_BORROWER}",
    "dim_dates": (
        "date_key INT, date DATE, year INT, quarter INT, month INT, day INT, day_of_week INT"
    ),
    "fct_payments": (
        "payment_id STRING, loan_id STRING, customer_id STRING, payment_date_key INT,"
        f" amount DOUBLE, {_DETAILS}, timestamp_utc TIMESTAMP_NTZ"
    ),
    "rpt_delinquency": (
        "product_type STRING, total_loans BIGINT, delinquent_loans BIGINT,"
        " delinquency_rate_pct DOUBLE"
    ),
}


def read_source(spark: SparkSession, data_dir: str, source_name: str) -> DataFrame:
    """Read ``<data_dir>/<source_name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[source_name]).parquet(
        f"{data_dir}/{source_name}.parquet"
    )


def read_deliveries(
    landing_dir: Folder, source_name: str, skip: Callable[[str], bool]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each delivery's name and DataFrame in name order, excluding those matched by ``skip``.

    A delivery is a Parquet file or folder. While it is still being written, its name must begin
    with an underscore or a dot.
    """
    reader = landing_dir.spark.read.schema(SOURCE_SCHEMAS[source_name])
    for name in landing_dir.names():
        if not (name.startswith(("_", ".")) or skip(name)):
            yield name, reader.parquet((landing_dir / name).path)
