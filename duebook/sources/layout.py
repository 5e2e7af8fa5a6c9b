"""Warehouse layers and table storage locations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.rows import ValidatedRows, create_literal_df
from duebook.sources.schemas import TABLE_SCHEMAS
from duebook.sources.table import Table, store_screened
from duebook.storage import Folder, create_scratch_folder

# Maps each validated table to the quarantine table for its rejected rows.
QUARANTINE_BY_TABLE = {
    "raw_loans": "malformed_loan_lines",
    "raw_payments": "malformed_payment_lines",
    "raw_payment_feed": "malformed_feed_lines",
    "stg_loans": "loan_rejects",
    "stg_payments": "payment_rejects",
    "stg_loan_updates": "loan_update_rejects",
}

LAYERS = {
    "raw": ("raw_loans", "raw_payments", "raw_payment_feed"),
    "staging": (
        "stg_loans",
        "stg_payments",
        "stg_payments_by_month",
        "stg_loan_updates",
        "payment_details",
    ),
    "modeled": (
        "dim_loans",
        "dim_customers",
        "dim_dates",
        "fct_payments",
        "rpt_delinquency",
        "dim_loans_current",
        "borrower_history",
        "loan_status_history",
        "payment_schedule",
        "loan_month_arrears",
        "paying_customer_sketches",
        "daily_collections",
        "delinquency_flags",
        "payment_bursts",
    ),
    "scores": (
        "default_risk_scores",
        "next_gap_risk_scores",
        "interest_rate_gaps",
        "borrower_segment_profiles",
    ),
    "quarantine": (*QUARANTINE_BY_TABLE.values(), "payment_schema_violations"),
    "audit": (
        "run_metrics",
        "check_results",
        "feed_quality",
        "model_quality",
        "schema_changes",
        "table_catalog",
    ),
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}

HISTORY_SCHEMA = (
    "committed_at TIMESTAMP, table_name STRING, version INT, row_count BIGINT,"
    " rows_rejected BIGINT, seconds DOUBLE"
)


class Warehouse:
    """A folder of tables, laid out as ``<layer>/<table>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._tables = {
            name: Table(self.folder / layer / name, TABLE_SCHEMAS.get(name))
            for name, layer in LAYER_BY_TABLE.items()
        }

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "Warehouse":
        """Open the warehouse at ``path`` if given; otherwise create one in shared scratch space."""
        return cls(spark, path or create_scratch_folder(spark).path)

    def table(self, name: str) -> Table:
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store_screened(
        self,
        name: str,
        validated_rows: ValidatedRows,
        batch: str | None = None,
        notes: Mapping | None = None,
    ) -> Table:
        """Write valid rows to the table and quarantine the rest. Append if ``batch`` is given."""
        quarantine_table = self.table(QUARANTINE_BY_TABLE[name])
        return store_screened(
            validated_rows, self.table(name), quarantine_table, batch=batch, notes=notes
        )

    def state(self, job_name: str) -> Folder:
        """Return the dedicated folder where an incremental job checkpoints its progress."""
        return self.folder / "state" / job_name

    def replay(self, job_name: str) -> Folder:
        """Return the folder where an archive is staged as deliveries for an incremental job."""
        return self.folder / "replays" / job_name

    def table_names(self) -> list[str]:
        """Return the names of tables that have a committed version."""
        return [name for name, table in self._tables.items() if table.exists()]

    def history(self, max_versions: int = 100) -> DataFrame:
        """Return the latest versions of each table with their commit timestamps and metrics."""
        records = [
            {
                "table_name": name,
                "version": commit.version,
                "committed_at": commit.committed_at,
                **commit.metrics,
            }
            for name, table in self._tables.items()
            for commit in table.history(max_versions)
        ]
        return create_literal_df(self.spark, records, HISTORY_SCHEMA).orderBy(
            "committed_at"
        )

    def superseded(self) -> list[str]:
        """Return the folders no longer referenced by any current table or job state."""
        state_dir = self.folder / "state"
        state_tables = [
            Table(state_dir / job / name)
            for job in state_dir.names()
            for name in (state_dir / job).names()
        ]
        return [
            path
            for table in (*self._tables.values(), *state_tables)
            for path in table.superseded()
        ]

    def register_views(self) -> None:
        """Register each committed table as a temporary view with the same name."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name)
