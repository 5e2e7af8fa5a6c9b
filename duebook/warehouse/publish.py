"""Load and publish individual warehouse tables.

Every write replaces its table in one commit, and records its row counts in the same pass.
"""

import json
import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.operators.rows import ValidatedRows
from duebook.plans.book import open_book
from duebook.plans.delinquency import compute_delinquency_by_product
from duebook.plans.staging import validate_loans, validate_payments
from duebook.sources.files import (
    LOAN_FILE,
    PAYMENT_FILE,
    parse_loan_lines,
    parse_loans_by_header,
    parse_payment_lines,
)
from duebook.sources.layout import Warehouse
from duebook.sources.lines import SourceFiles, number_lines, scan_lines
from duebook.sources.replay import restore_file
from duebook.sources.schemas import LOAN_FIELDS, PAYMENT_FIELDS, read_source
from duebook.sources.table import Partitioning, Table
from duebook.storage import temporary_folder


def _store_raw(
    warehouse: Warehouse,
    name: str,
    validated: ValidatedRows,
    files: SourceFiles,
    path: str,
) -> Table:
    manifest_name = f"_files-{uuid.uuid4().hex}.json"
    warehouse.table(name).folder.write_text(manifest_name, json.dumps(asdict(files)))
    return warehouse.store_screened(
        name, validated, notes={"source": path, "files": manifest_name}
    )


def get_source_files(raw: Table) -> SourceFiles | None:
    """Return the files a raw table's line numbers refer to, if its last commit was a file load."""
    manifest_name = raw.latest().metrics.get("files")
    return manifest_name and SourceFiles(
        **json.loads(raw.folder.read_text(manifest_name))
    )


def load_loan_file(
    warehouse: Warehouse, path: str, general_csv: bool = False, by_header: bool = True
) -> Table:
    """Replace ``raw_loans`` with the records from a CSV file or a folder of CSV files.

    Columns are mapped by each file's header; a missing or duplicate loan field raises
    ``InvalidHeaderError``. Without ``by_header``, no header is needed and the default order applies.
    ``general_csv`` also allows line breaks in quoted fields, at the cost of a shuffle.
    """
    raw_lines = scan_lines(warehouse.spark, path, "\n" if general_csv else None)
    by_header |= general_csv
    with number_lines(raw_lines, header_with="loan_id" if by_header else None) as lines:
        if by_header:
            validated = parse_loans_by_header(lines, multi_line=general_csv)
        else:
            validated = parse_loan_lines(lines.rows)
        return _store_raw(warehouse, "raw_loans", validated, lines.files, path)


def load_payment_file(warehouse: Warehouse, path: str) -> Table:
    """Replace ``raw_payments`` with the events from a JSON Lines file or a folder of such files."""
    with number_lines(scan_lines(warehouse.spark, path)) as lines:
        validated = parse_payment_lines(lines.rows)
        return _store_raw(warehouse, "raw_payments", validated, lines.files, path)


def publish_facts(
    warehouse: Warehouse, facts: DataFrame, partitioning: Partitioning | None = None
) -> Table:
    """Replace ``fct_payments``, recording how many payments have no customer."""
    metrics = {"orphan_payments": expr("count_if(customer_id IS NULL)")}
    return warehouse.table("fct_payments").replace(
        facts, partitioning, measures=metrics
    )


def ingest_loans_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived loan CSV and load it as strings, quarantining malformed lines."""
    with temporary_folder(spark) as folder:
        path = (folder / LOAN_FILE).path
        restore_file(read_source(spark, data_dir, "loan_csv_lines"), path)
        table = load_loan_file(Warehouse.at(spark, output), path, by_header=False)
    return table.read().select(*LOAN_FIELDS)


def ingest_payments_jsonl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived payment file and load it as strings, quarantining malformed lines."""
    with temporary_folder(spark) as folder:
        path = (folder / PAYMENT_FILE).path
        restore_file(read_source(spark, data_dir, "payment_json_lines"), path)
        return (
            load_payment_file(Warehouse.at(spark, output), path)
            .read()
            .select(*PAYMENT_FIELDS)
        )


def stg_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the typed loans, one row per loan, and quarantine the rejected records."""
    validated = validate_loans(open_book(spark, data_dir).raw_loans)
    return Warehouse.at(spark, output).store_screened("stg_loans", validated).read()


def stg_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the typed payments, one row per payment, and quarantine the rejected events."""
    validated = validate_payments(open_book(spark, data_dir).raw_payments)
    return Warehouse.at(spark, output).store_screened("stg_payments", validated).read()


def loan_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the loan records rejected by staging, each with its first validation error."""
    rejected = validate_loans(open_book(spark, data_dir).raw_loans).rejected
    table = Warehouse.at(spark, output).table("loan_rejects")
    return table.replace(rejected).read().select("line_no", "loan_id", "reason")


def payment_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the payment events rejected by staging, linking duplicates to the retained row."""
    rejected = validate_payments(open_book(spark, data_dir).raw_payments).rejected
    table = Warehouse.at(spark, output).table("payment_rejects")
    return (
        table.replace(rejected)
        .read()
        .select("line_no", "payment_id", "reason", "kept_line_no")
    )


def dim_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the loans, then publish the loan dimension from the stored staging table."""
    warehouse = Warehouse.at(spark, output)
    staged = stg_loans(spark, data_dir, warehouse.folder.path)
    return warehouse.table("dim_loans").replace(staged).read()


def dim_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the customer dimension, with borrower attributes from each customer's latest loan."""
    customers = open_book(spark, data_dir).customers
    return Warehouse.at(spark, output).table("dim_customers").replace(customers).read()


def dim_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a date dimension that spans all originations and payments."""
    dates = open_book(spark, data_dir).dates
    return Warehouse.at(spark, output).table("dim_dates").replace(dates).read()


def fct_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the payment fact table, keeping payments whose loan is unknown."""
    facts = open_book(spark, data_dir).facts
    return publish_facts(Warehouse.at(spark, output), facts).read()


def rpt_delinquency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the 30-day delinquency rate per product, based on the gaps between payments."""
    book = open_book(spark, data_dir)
    table = Warehouse.at(spark, output).table("rpt_delinquency")
    return (
        table.replace(compute_delinquency_by_product(book.loans, book.payments))
        .read()
        .orderBy("product_type")
    )
