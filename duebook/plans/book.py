"""The loan book: the staged and modeled tables that every report is built on."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.lookup import lookup_join
from duebook.plans.staging import (
    deduplicate_payments,
    parse_valid_payments,
    stage_loans,
    stage_payments,
)
from duebook.plans.star import (
    build_customer_dimension,
    build_date_dimension,
    build_orphan_facts,
    build_payment_facts,
    with_date_key,
)
from duebook.sources.layout import Warehouse
from duebook.sources.schemas import LOAN_FIELDS, read_source
from duebook.storage import Folder, materialize_all

# The snapshot date of loan statuses, and the default cutoff for arrears and balances.
AS_OF = date(2025, 12, 31)


class LoanBook:
    """Tables derived lazily from the raw data, so a report computes only the columns it uses."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def raw_loans(self) -> DataFrame:
        return read_source(self.spark, self.data_dir, "raw_loans")

    @cached_property
    def raw_payments(self) -> DataFrame:
        return read_source(self.spark, self.data_dir, "raw_payments")

    @cached_property
    def loans(self) -> DataFrame:
        return stage_loans(self.raw_loans)

    @cached_property
    def payments(self) -> DataFrame:
        return stage_payments(self.raw_payments)

    @cached_property
    def wide_payments(self) -> DataFrame:
        """The same rows as ``payments``, with a query plan suited to jobs that read most columns."""
        return parse_valid_payments(deduplicate_payments(self.raw_payments, wide=True))

    @cached_property
    def customers(self) -> DataFrame:
        return build_customer_dimension(self.loans)

    @cached_property
    def dates(self) -> DataFrame:
        return build_date_dimension(self.loans, self.payments)

    @cached_property
    def facts(self) -> DataFrame:
        return build_payment_facts(
            self.payments, self.loans, key_source=self.raw_payments
        )

    @cached_property
    def unjoined_facts(self) -> DataFrame:
        """The fact table without ``customer_id``, the only column that requires a join."""
        return with_date_key(self.payments)

    @cached_property
    def orphans(self) -> DataFrame:
        return build_orphan_facts(self.raw_payments, self.loans)

    def computed_once(self, *tables: DataFrame) -> list[DataFrame]:
        """Materialize tables of this book so they can be reused without rerunning staging."""
        return materialize_all(*tables)

    def payments_on(self, loans: DataFrame, *columns: str) -> DataFrame:
        """Inner join payments to ``loans``, adding the given loan columns."""
        loan_lookup = loans.select("loan_id", *columns)
        return lookup_join(
            self.payments, loan_lookup, ["loan_id"], "inner", self.raw_payments
        )

    def payments_with(self, *columns: str, wide: bool = False) -> DataFrame:
        """Return all payments with the given loan columns, which are null for unknown loans."""
        loan_lookup = self.loans.select("loan_id", *columns)
        payments = self.wide_payments if wide else self.payments
        return lookup_join(
            payments, loan_lookup, ["loan_id"], "left", self.raw_payments
        )


class WarehouseLoanBook(LoanBook):
    """A loan book read from a warehouse, including incremental loads, without rerunning staging."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.folder.path)
        self.raw_loans = warehouse.read("raw_loans").select("line_no", *LOAN_FIELDS)
        self.raw_payments = warehouse.read("raw_payments")
        self.loans = warehouse.read("dim_loans")
        self.payments = self.wide_payments = warehouse.read("stg_payments")
        self.customers = warehouse.read("dim_customers")
        self.dates = warehouse.read("dim_dates")
        self.facts = warehouse.read("fct_payments")
        self.unjoined_facts = self.facts.drop("customer_id")
        self.orphans = self.facts.where("customer_id IS NULL")

    def computed_once(self, *tables: DataFrame) -> list[DataFrame]:
        return list(tables)


def open_book(spark: SparkSession, data_dir: str) -> LoanBook:
    """Open a warehouse, or a folder with ``raw_loans.parquet`` and ``raw_payments.parquet``."""
    if (Folder(spark, data_dir) / "modeled").exists():
        return WarehouseLoanBook(Warehouse(spark, data_dir))
    return LoanBook(spark, data_dir)
