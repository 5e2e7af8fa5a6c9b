"""Full refresh: build nine tables from two source files, then store check results and metrics."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.operators.rows import create_literal_df
from duebook.plans.delinquency import compute_delinquency_by_product
from duebook.plans.star import (
    build_customer_dimension,
    build_date_dimension,
    build_payment_facts,
)
from duebook.quality.checks import Check, load_suite, run_checks
from duebook.quality.health import WAREHOUSE_SUITE
from duebook.session import run_in_parallel
from duebook.sources.files import LOAN_FILE, PAYMENT_FILE
from duebook.sources.layout import LAYER_BY_TABLE, Warehouse
from duebook.sources.replay import restore_file
from duebook.sources.schemas import read_source
from duebook.storage import Folder, Journal, temporary_folder
from duebook.warehouse.gate import (
    StagingValidationError,
    validate_source,
    stage_strictly,
)
from duebook.warehouse.publish import (
    load_loan_file,
    load_payment_file,
    publish_facts,
    get_source_files,
)

# Tables in build order, mapped to their dependencies. Tables within a stage are independent.
STAGES = (
    {"raw_loans": (), "raw_payments": ()},
    {"stg_loans": ("raw_loans",), "stg_payments": ("raw_payments",)},
    {
        "dim_loans": ("stg_loans",),
        "dim_customers": ("stg_loans",),
        "dim_dates": ("stg_loans", "stg_payments"),
    },
    {"fct_payments": ("stg_payments", "dim_loans")},
    {"rpt_delinquency": ("dim_loans", "fct_payments")},
)
TABLE_DEPENDENCIES = {
    name: inputs for stage in STAGES for name, inputs in stage.items()
}

# Maps each source file to the table that archives its lines.
ARCHIVE_TABLES = {LOAN_FILE: "loan_csv_lines", PAYMENT_FILE: "payment_json_lines"}

METRICS_SCHEMA = (
    "table_name STRING, layer STRING, row_count BIGINT, rows_in BIGINT, rows_rejected BIGINT,"
    " orphan_payments BIGINT, source STRING, seconds DOUBLE"
)


def _get_table_builders(warehouse: Warehouse, strict: bool) -> dict[str, Callable]:
    """Map each non-raw table to a function that writes it from its ``TABLE_DEPENDENCIES``."""

    def build_staging_table(name: str, raw_df: DataFrame) -> None:
        files = get_source_files(warehouse.table(*TABLE_DEPENDENCIES[name]))
        if not strict:
            warehouse.store_screened(name, validate_source(name, raw_df, files))
        elif not (result := stage_strictly(warehouse, name, raw_df, files)).published:
            raise StagingValidationError(result, files)

    def make_builder(name: str, transform: Callable) -> Callable:
        return lambda *inputs: warehouse.table(name).replace(transform(*inputs))

    return {
        "stg_loans": partial(build_staging_table, "stg_loans"),
        "stg_payments": partial(build_staging_table, "stg_payments"),
        "dim_loans": make_builder("dim_loans", lambda loans: loans),
        "dim_customers": make_builder("dim_customers", build_customer_dimension),
        "dim_dates": make_builder("dim_dates", build_date_dimension),
        "fct_payments": lambda *inputs: publish_facts(
            warehouse, build_payment_facts(*inputs)
        ),
        "rpt_delinquency": make_builder(
            "rpt_delinquency", compute_delinquency_by_product
        ),
    }


@dataclass(frozen=True)
class Run:
    """A refresh run. A table is complete once its version is newer than at the start of the run.

    Each commit doubles as a completion marker, so run state is always consistent with the data.
    """

    warehouse: Warehouse
    versions_at_start: dict[str, int]

    @classmethod
    def open(cls, warehouse: Warehouse, resume: bool) -> "Run":
        journal = Journal(warehouse.state("refresh"))
        run_number, versions = journal.latest()
        if not (resume and run_number):
            versions = {
                name: warehouse.table(name).latest().version
                for name in TABLE_DEPENDENCIES
            }
            journal.write(run_number + 1, versions)
        return cls(warehouse, versions)

    def has_built(self, name: str) -> bool:
        return (
            self.warehouse.table(name).latest().version > self.versions_at_start[name]
        )

    def pending(self, requested_tables: Collection[str]) -> set[str]:
        """Return the requested tables not yet built in this run, plus their missing dependencies.

        A requested table is rebuilt if any of its dependencies is pending.
        """
        pending_tables = {name for name in requested_tables if not self.has_built(name)}
        missing = {
            name
            for name in TABLE_DEPENDENCIES
            if not self.warehouse.table(name).exists()
        }
        for name in reversed(TABLE_DEPENDENCIES):
            if name in pending_tables:
                pending_tables |= missing.intersection(TABLE_DEPENDENCIES[name])
        for name, inputs in TABLE_DEPENDENCIES.items():
            if name in requested_tables and pending_tables.intersection(inputs):
                pending_tables.add(name)
        return pending_tables


def refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    *,
    tables: Collection[str] = tuple(TABLE_DEPENDENCIES),
    resume: bool = False,
    strict: bool = False,
    general_csv: bool = False,
    by_header: bool = True,
    checks: Sequence[Check] | None = None,
) -> Warehouse:
    """Build the warehouse in ``output_dir`` from ``loans.csv`` and ``payments.jsonl``.

    ``tables`` limits the run to some tables; those they read are built only if they are missing.
    With ``resume`` the latest run is continued, and the tables it completed are left as they are.
    With ``strict`` a fatal value raises ``StagingRefused`` instead of going to the quarantine.
    ``general_csv`` and ``by_header`` are passed on to ``load_loan_file``.

    The checks run once all nine tables exist. A failed check is stored and stops nothing.
    """
    if unknown := set(tables) - set(TABLE_DEPENDENCIES):
        raise ValueError(f"not a table of the refresh: {', '.join(sorted(unknown))}")
    warehouse = Warehouse.at(spark, output_dir)
    sources = Folder(spark, source_dir)
    loan_file = (sources / LOAN_FILE).path
    payment_file = (sources / PAYMENT_FILE).path
    loaders = {
        "raw_loans": partial(
            load_loan_file, warehouse, loan_file, general_csv, by_header
        ),
        "raw_payments": partial(load_payment_file, warehouse, payment_file),
    }
    pending_tables = Run.open(warehouse, resume).pending(tables)
    return _build_tables(
        warehouse,
        loaders | _get_table_builders(warehouse, strict),
        pending_tables,
        checks,
    )


def refresh_from_rows(
    warehouse: Warehouse, raw_loans: DataFrame, raw_payments: DataFrame
) -> Warehouse:
    """Build the whole warehouse from raw DataFrames already read from the source files."""
    loaders = {
        "raw_loans": partial(warehouse.table("raw_loans").replace, raw_loans),
        "raw_payments": partial(warehouse.table("raw_payments").replace, raw_payments),
    }
    pending_tables = Run.open(warehouse, resume=False).pending(TABLE_DEPENDENCIES)
    return _build_tables(
        warehouse,
        loaders | _get_table_builders(warehouse, strict=False),
        pending_tables,
        checks=None,
    )


def _build_tables(
    warehouse: Warehouse,
    builders: dict[str, Callable],
    pending_tables: Collection[str],
    checks: Sequence[Check] | None,
) -> Warehouse:
    def build_table(name: str) -> None:
        builders[name](*map(warehouse.read, TABLE_DEPENDENCIES[name]))

    for stage in STAGES:
        run_in_parallel(
            warehouse.spark,
            [partial(build_table, name) for name in stage if name in pending_tables],
        )

    reports = {"run_metrics": run_metrics(warehouse)}
    if all(warehouse.table(name).exists() for name in TABLE_DEPENDENCIES):
        reports["check_results"] = run_checks(
            checks or load_suite(WAREHOUSE_SUITE), warehouse.read
        )
    writes = [
        partial(warehouse.table(name).replace, df) for name, df in reports.items()
    ]
    run_in_parallel(warehouse.spark, writes)
    return warehouse


def run_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the metrics recorded in each table's latest commit, without scanning any table."""
    commits = {name: warehouse.table(name).latest() for name in TABLE_DEPENDENCIES}
    records = [
        {"table_name": name, "layer": LAYER_BY_TABLE[name], **commit.metrics}
        for name, commit in commits.items()
        if commit.version
    ]
    # Raw-layer rejects are malformed lines that never parsed into rows, so report them separately.
    return create_literal_df(warehouse.spark, records, METRICS_SCHEMA).withColumns(
        {
            "rows_in": expr("if(layer = 'raw', NULL, rows_in)"),
            "rows_rejected": expr("if(layer = 'raw', NULL, rows_rejected)"),
            "malformed_lines": expr("if(layer = 'raw', rows_rejected, NULL)"),
        }
    )


def restore_sources(spark: SparkSession, data_dir: str, folder: Folder) -> None:
    """Restore both source files into ``folder`` from their archived lines.

    Each is written as multiple part files, which may not start with a header.
    """
    run_in_parallel(
        spark,
        [
            partial(
                restore_file,
                read_source(spark, data_dir, archive),
                (folder / file).path,
            )
            for file, archive in ARCHIVE_TABLES.items()
        ],
    )


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the whole warehouse from the archived source files, and return its row counts."""
    with temporary_folder(spark) as sources:
        restore_sources(spark, data_dir, sources)
        metrics = refresh(spark, sources.path, output, by_header=False).read(
            "run_metrics"
        )
    return metrics.drop("source", "seconds", "malformed_lines")


def warehouse_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse by resuming a partial refresh, and return its delinquency report.

    The partial refresh stops after staging. The source files are deleted before it resumes.
    """
    with temporary_folder(spark) as sources:
        restore_sources(spark, data_dir, sources)
        raw_and_staging_tables = (*STAGES[0], *STAGES[1])
        partial_warehouse = refresh(
            spark, sources.path, output, tables=raw_and_staging_tables, by_header=False
        )
    resumed_warehouse = refresh(
        spark, sources.path, partial_warehouse.folder.path, resume=True
    )
    return resumed_warehouse.read("rpt_delinquency")
