"""Upsert loan updates into the loan dimension and build each loan's status history."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, struct, when

from duebook.operators.copies import keep_first
from duebook.operators.rows import ValidatedRows
from duebook.operators.sequences import Sequences, max_before, min_after, sum_before
from duebook.operators.sieve import split_by_bloom_filter
from duebook.operators.sizing import estimate_size_bytes
from duebook.plans.book import open_book
from duebook.plans.staging import LOAN_COLUMNS, convert_loans, with_original
from duebook.session import run_in_parallel
from duebook.sources.layout import Warehouse
from duebook.sources.replay import Replay, seed_table
from duebook.sources.schemas import LOAN_FIELDS, read_deliveries, read_source
from duebook.sources.table import Table, hash_buckets
from duebook.storage import Folder

VERSION_COLUMNS = (*LOAN_COLUMNS, "changed_at", "update_id")


def validate_updates(updates: DataFrame) -> ValidatedRows:
    """Validate loan updates like loan records, but allow duplicate loan ids."""
    rejected_columns = ("update_id", "changed_at", "loan_id", "reason", "original")
    return ValidatedRows(
        convert_loans(with_original(updates, LOAN_FIELDS)),
        VERSION_COLUMNS,
        rejected_columns,
    )


def build_initial_versions(loans: DataFrame) -> DataFrame:
    """Return the staged loans as initial versions that sort before any update."""
    return loans.selectExpr(
        *LOAN_COLUMNS,
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "bigint(NULL) AS update_id",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each loan's latest version by ``changed_at``, then by highest ``update_id``."""
    return keep_first(versions, ["loan_id"], [desc("changed_at"), desc("update_id")])


def _base_version_marker(warehouse: Warehouse) -> str:
    """Return a batch id for the ``dim_loans`` snapshot that the current versions must build on."""
    return f"start-{warehouse.table('dim_loans').latest().origin}"


def has_updates(warehouse: Warehouse) -> bool:
    """Return whether ``dim_loans_current`` is based on the latest refresh."""
    return warehouse.table("dim_loans_current").has_loaded(
        _base_version_marker(warehouse)
    )


def current_loans(warehouse: Warehouse) -> DataFrame:
    """Return the loans, including every update merged since the latest refresh."""
    name = "dim_loans_current" if has_updates(warehouse) else "dim_loans"
    return warehouse.read(name).select(*LOAN_COLUMNS)


def merge_loan_updates(warehouse: Warehouse, updates: DataFrame, batch: str) -> Table:
    """Upsert one batch of updates into ``dim_loans_current``, unless it is already merged.

    The table is seeded from the warehouse's ``dim_loans`` and reseeded after each refresh.
    Invalid updates are quarantined, and a late-arriving version never replaces a newer one.
    ``handed_over_in`` records the batch in which a loan's customer last changed. Only the buckets
    that contain an updated loan are rewritten.
    """
    table = warehouse.table("dim_loans_current")
    staging = warehouse.table("stg_loan_updates")
    if not has_updates(warehouse):
        loans = build_initial_versions(warehouse.read("dim_loans"))
        table.replace(
            loans.selectExpr("*", "string(NULL) AS handed_over_in"),
            hash_buckets("loan_id", estimate_size_bytes(loans)),
            batch=_base_version_marker(warehouse),
        )
    if table.has_loaded(batch):
        return table
    validated = validate_updates(updates)
    if not staging.has_loaded(batch):
        warehouse.store_screened("stg_loan_updates", validated, batch)
    valid = (
        staging.read_last_batch()
        if staging.latest().batch == batch
        else validated.accepted
    )

    buckets = table.tidy("loan_id").partitions_of(valid)
    candidates, unchanged = split_by_bloom_filter(
        table.read(buckets), ["loan_id"], valid.select("loan_id")
    )
    previous = candidates.selectExpr(
        "loan_id", "customer_id AS former_customer", "handed_over_in"
    )
    same_customer = col("customer_id").eqNullSafe(col("former_customer"))
    merged = (
        latest_versions(candidates.select(*VERSION_COLUMNS).unionByName(valid))
        .join(previous, "loan_id", "left")
        .withColumn(
            "handed_over_in",
            when(same_customer, col("handed_over_in")).otherwise(batch),
        )
        .drop("former_customer")
    )
    draft = table.draft(merged, table.latest().partitioning, unchanged=unchanged)
    return table.commit(draft, replacing=buckets, batch=batch)


def get_customer_reassignments(versions: Table) -> DataFrame:
    """Return the loans whose customer changed in the latest merge, with the new ``customer_id``."""
    changed = versions.read_last_batch().where(
        col("handed_over_in") == versions.latest().batch
    )
    return changed.select("loan_id", "customer_id")


def read_pending_updates(
    warehouse: Warehouse, landing: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and rows of each delivery under ``landing`` that has not been merged yet."""

    def is_merged(name: str) -> bool:
        return has_updates(warehouse) and warehouse.table(
            "dim_loans_current"
        ).has_loaded(name)

    return read_deliveries(
        Folder(warehouse.spark, landing), "loan_updates", skip=is_merged
    )


def compare_versions(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Mark each current loan as ``inserted``, ``updated`` or ``unchanged`` since ``baseline``."""
    values = struct(*LOAN_COLUMNS)
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("before") != values, "updated")
        .otherwise("unchanged")
    )
    before = baseline.select("loan_id", values.alias("before"))
    return current.join(before, "loan_id", "left").select(
        *LOAN_COLUMNS,
        expr("update_id AS last_update_id"),
        change_type.alias("change_type"),
    )


def build_status_history(versions: DataFrame) -> DataFrame:
    """Build each loan's SCD Type 2 status periods, ``valid_from`` to ``valid_to`` (exclusive)."""
    latest = keep_first(versions, ["loan_id", "changed_at"], [desc("update_id")])
    changed_at = col("changed_at")
    previous = col("previous")
    return (
        Sequences.of(
            latest.select("loan_id", changed_at, "status"), ["loan_id"], [changed_at]
        )
        .with_running(previous=max_before(struct(changed_at, "status")))
        .where(previous.isNull() | ~previous["status"].eqNullSafe(col("status")))
        .with_running(periods_before=sum_before(lit(1)), valid_to=min_after(changed_at))
        .rows.selectExpr(
            "loan_id",
            "int(periods_before + 1) AS period_no",
            "status",
            "changed_at AS valid_from",
            "valid_to",
        )
    )


def dim_loans_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the archived loan updates into the loan dimension batch by batch, marking changes.

    Each iteration sees every landed batch and skips those that are already merged.
    """
    warehouse = Warehouse.at(spark, output)
    updates = read_source(spark, data_dir, "loan_updates")
    replay, baseline = run_in_parallel(
        spark,
        [
            lambda: Replay.of_updates(updates, warehouse.replay("dim_loans_current")),
            lambda: seed_table(
                warehouse.table("dim_loans"), open_book(spark, data_dir).loans
            ),
        ],
    )
    for _ in replay:
        for name, delivery in read_pending_updates(warehouse, replay.landing.path):
            merge_loan_updates(warehouse, delivery, name)
    return compare_versions(warehouse.read("dim_loans_current"), baseline.read())


def loan_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each loan's status history, built from its initial record and its updates."""
    updates = validate_updates(read_source(spark, data_dir, "loan_updates")).accepted
    versions = build_initial_versions(open_book(spark, data_dir).loans).unionByName(
        updates
    )
    table = Warehouse.at(spark, output).table("loan_status_history")
    return table.replace(build_status_history(versions)).read()
