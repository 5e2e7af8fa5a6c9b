"""Incremental maintenance of the payment fact table.

The full refresh, incremental loads, backfills and the fact stream all write to ``fct_payments``. A
load partitions it by month and a stream buckets it by loan id, whichever is first after a refresh.
"""

import uuid
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from duebook.functions.money import money_sum
from duebook.operators.lookup import lookup_join, prune_dimension
from duebook.operators.sieve import apply_bloom_filter
from duebook.plans.book import open_book
from duebook.plans.staging import (
    PAYMENT_COLUMNS,
    deduplicate_payments,
    parse_valid_payments,
)
from duebook.plans.star import FACT_COLUMNS, build_payment_facts
from duebook.session import run_in_parallel
from duebook.sources.layout import Warehouse
from duebook.sources.replay import Replay, seed_table
from duebook.sources.schemas import read_deliveries, read_source
from duebook.sources.table import Partitioning, Table
from duebook.storage import Folder, materialize, temporary_folder
from duebook.warehouse.changes import CORE_COLUMNS, ChangeLog, Changes
from duebook.warehouse.loans import (
    current_loans,
    get_customer_reassignments,
    has_updates,
    latest_versions,
    merge_loan_updates,
    validate_updates,
    build_initial_versions,
)
from duebook.warehouse.publish import publish_facts

FACT_TABLE = "fct_payments"

BY_MONTH = Partitioning("payment_month", "trunc(CAST(timestamp_utc AS DATE), 'month')")
# Orphans get their own partition so that repairing them leaves all other payments untouched.
BY_ORPHAN_STATUS = Partitioning("orphan", "customer_id IS NULL", rebalance=False)


def with_month(payments: DataFrame) -> DataFrame:
    """Add ``payment_month``: the first day of the UTC month, or null if the timestamp is null."""
    return payments.withColumn(BY_MONTH.name, expr(BY_MONTH.expression))


def merge_payments(
    table: Table,
    added: DataFrame,
    outdated: DataFrame,
    batch: str | None,
    by_loan: bool = False,
) -> Table:
    """Merge payments by id. Only partitions with deletes are rewritten; others are appended to.

    An unpartitioned table gets partitioned by month, or bucketed by loan id if ``by_loan`` is set.
    """
    partitioning = table.latest().partitioning
    if partitioning == BY_MONTH:
        table.tidy()
    elif by_loan or partitioning and partitioning.buckets:
        table.tidy("loan_id", coming=outdated)
    elif table.exists():
        table.split(BY_MONTH)
    else:
        return table.rewrite(added, BY_MONTH, batch=batch)
    return table.merge(added, outdated, ["payment_id"], batch)


class FactLoader:
    """Merges changes into ``fct_payments``, and into ``stg_payments`` if that table exists.

    Every change is logged before it is merged. Entries that were not fully applied, because a job
    was interrupted or a backfill excluded their months, stay in ``unsettled`` until the next load.
    """

    def __init__(self, warehouse: Warehouse, by_loan: bool = False):
        self.warehouse, self.by_loan = warehouse, by_loan
        self.table = warehouse.table(FACT_TABLE)
        self._log = ChangeLog(warehouse.state(FACT_TABLE), PAYMENT_COLUMNS)
        self._unsettled = Table(warehouse.state(FACT_TABLE) / "unsettled")

    def start(self, raw_payments: DataFrame) -> Table:
        """Overwrite the stored payments with facts from ``raw_payments``, partitioned by month."""
        self._unsettled.clear()
        changes = self._log.restart(
            raw_payments, f"start-{self.table.latest().version + 1}"
        )
        for table, rows in self._targets(changes.added):
            table.replace(rows, BY_MONTH)
        return self.table

    def load(
        self,
        raw_payments: DataFrame,
        delivery: str,
        loan_updates: DataFrame | None = None,
    ) -> Table:
        """Merge one delivery, unless it is already loaded. Earlier deliveries are not reread.

        Any ``loan_updates`` are applied to the facts in the same write.
        """
        if self.table.has_loaded(delivery):
            return self.table
        self._resume()
        self._settle()
        raw_table = self.warehouse.table("raw_payments")
        if raw_table.exists() and not raw_table.has_loaded(delivery):
            raw_table.tidy().append(
                raw_payments.select(*raw_table.read(()).columns), delivery
            )
        changes = self._log.record(raw_payments, delivery, again=True)
        if loan_updates is not None:
            return self.update_loans(loan_updates, delivery, changes)
        self._merge(changes.added, changes.withdrawn, delivery)
        return self.table

    def load_landed(self, landing: str) -> Table:
        """Load each delivery of raw payments under ``landing`` that has not been loaded yet."""
        folder = Folder(self.warehouse.spark, landing)
        for name, rows in read_deliveries(
            folder, "raw_payments", skip=self.table.has_loaded
        ):
            self.load(rows, name)
        return self.table

    def backfill(
        self, raw_payments: DataFrame, first_month: date, last_month: date
    ) -> Table:
        """Rebuild a range of monthly partitions, dropping any that end up empty.

        ``raw_payments`` must include every duplicate of the affected ids, since the preferred
        record may be in another month. Other months are not touched, even if that leaves them
        stale; the next load reconciles them.
        """
        if not self.table.exists():
            raise FileNotFoundError(f"no complete table at {self.table.folder.path}")
        first = first_month.replace(day=1)
        last = last_month.replace(day=1)
        self._resume()
        # The date in a raw timestamp differs from its UTC date by at most one day.
        bounds = (first - timedelta(days=1)).isoformat(), (
            last + timedelta(days=32)
        ).isoformat()
        affected_ids = raw_payments.where(col("timestamp_raw").between(*bounds)).select(
            "payment_id"
        )
        with temporary_folder(self.warehouse.spark) as folder:
            candidates = apply_bloom_filter(raw_payments, ["payment_id"], affected_ids)
            deduped = materialize(
                deduplicate_payments(candidates, wide=True), folder / "preferred"
            )
            unseen = materialize(self._log.unseen(deduped), folder / "unseen")
            self._log.record(unseen, f"backfill-{uuid.uuid4().hex}")
            in_range = expr(BY_MONTH.expression).between(first, last)
            for table, rows in self._targets(
                parse_valid_payments(deduped).where(in_range)
            ):
                if table.latest().partitioning != BY_MONTH:
                    table.split(BY_MONTH)
                months = [
                    key
                    for key in table.latest().folders
                    if str(first) <= key <= str(last)
                ]
                table.commit(table.draft(rows, BY_MONTH), replacing=months)
        return self.table

    def update_loans(
        self, updates: DataFrame, batch: str, changes: Changes | None = None
    ) -> Table:
        """Merge loan updates, then update the stored payments of new or reassigned loans.

        The facts are only read for this if a loan's customer has changed. After an interruption,
        retry the same batch or call ``follow_handovers``, which also accepts ``changes``.
        """
        merge_loan_updates(self.warehouse, updates, batch)
        return self.follow_handovers(changes, batch)

    def follow_handovers(
        self, changes: Changes | None = None, delivery: str | None = None
    ) -> Table:
        """Apply the latest loan merge's customer reassignments to the facts, unless already done.

        The logged ``changes`` of a payment ``delivery`` are merged in the same write.
        """
        versions = self.warehouse.table("dim_loans_current")
        batch = f"handovers-{versions.latest().batch}"
        is_pending = self.table.exists() and not self.table.has_loaded(batch)
        with temporary_folder(self.warehouse.spark) as folder:
            reassigned = self._moved(versions, folder) if is_pending else None
            if changes is not None:
                self._merge(changes.added, changes.withdrawn, delivery, reassigned)
            elif reassigned is not None and (
                self.by_loan or self.table.latest().partitioning
            ):
                merge_payments(self.table, reassigned, reassigned, batch, self.by_loan)
            elif reassigned is not None:
                # Loans are paid over many months; partitioning first would write most facts twice.
                self.table.merge(
                    reassigned, reassigned, ["payment_id"], batch, first_layout=BY_MONTH
                )
        return self.table

    def _moved(self, versions: Table, folder: Folder) -> DataFrame | None:
        """Return the reassigned facts with their new customer, or None if no loan is reassigned."""
        if (
            not has_updates(self.warehouse)
            or (owners := get_customer_reassignments(versions)).isEmpty()
        ):
            return None
        partitioning = self.table.latest().partitioning
        loan_ids = owners.select("loan_id")
        buckets = (
            self.table.partitions_of(loan_ids)
            if partitioning and partitioning.buckets
            else None
        )
        stored = apply_bloom_filter(self.table.read(buckets), ["loan_id"], loan_ids)
        stored = stored.withColumnRenamed("customer_id", "former")
        matched = lookup_join(
            materialize(stored, folder / "stored"), owners, ["loan_id"], "inner"
        )
        reassigned = matched.where("customer_id IS DISTINCT FROM former").select(
            *FACT_COLUMNS
        )
        return materialize(reassigned, folder / "moved")

    def _targets(self, payments: DataFrame) -> list[tuple[Table, DataFrame]]:
        """Return (table, rows) pairs to write. Facts go last, as they mark a batch as loaded."""
        staging_table = self.warehouse.table("stg_payments")
        owners = current_loans(self.warehouse).select("loan_id", "customer_id")
        fact_target = self.table, build_payment_facts(
            payments, prune_dimension(payments, owners, ["loan_id"])
        )
        return (
            [(staging_table, payments), fact_target]
            if staging_table.exists()
            else [fact_target]
        )

    def _merge(
        self,
        added: DataFrame,
        outdated: DataFrame,
        batch: str | None,
        reassigned: DataFrame | None = None,
    ) -> None:
        """Merge payments into all targets, and unretracted ``reassigned`` rows into the facts."""
        with temporary_folder(self.warehouse.spark) as folder:
            if self.table.exists():
                # Retractions are a small part of a batch, and each merge reads them repeatedly.
                outdated = materialize(outdated, folder)
            for table, rows in self._targets(added):
                to_delete = outdated
                if reassigned is not None and table is self.table:
                    retracted_ids = outdated.selectExpr("payment_id AS withdrawn_id")
                    retained = reassigned.join(
                        retracted_ids, expr("payment_id <=> withdrawn_id"), "left_anti"
                    )
                    rows = rows.unionByName(retained)
                    to_delete = outdated.unionByName(reassigned.select(*CORE_COLUMNS))
                merge_payments(table, rows, to_delete, batch, self.by_loan)

    def _resume(self) -> None:
        """Reset the change log after a refresh; otherwise queue its last batch if unapplied."""
        origin = self.table.latest().origin
        log_commit = self._log.table.latest()
        start_batch = f"start-{origin}"
        if origin and not self._log.table.has_loaded(start_batch):
            self._unsettled.clear()
            self._log.start_after(self.warehouse.read("raw_payments"), start_batch)
        elif log_commit.batch not in ("", start_batch) and not self.table.has_loaded(
            log_commit.batch
        ):
            if not self._unsettled.has_loaded(log_commit.batch_write):
                self._unsettled.append(
                    self._log.table.read_last_batch(), log_commit.batch_write
                )

    def _settle(self) -> None:
        """Apply pending changes, replacing any stored record of a payment with the preferred one."""
        if self._unsettled.paths():
            pending = Changes(self._unsettled.read(), PAYMENT_COLUMNS)
            delete_candidates = pending.signed.select(*CORE_COLUMNS)
            self._merge(pending.final.added, delete_candidates, batch=None)
            self._unsettled.clear()


def repair_orphans(table: Table, loans: DataFrame) -> Table:
    """Fill in the missing ``customer_id`` of stored payments from their loan's current customer.

    Payments that have a customer keep it, and only partitions with orphans are rewritten. The
    commit records ``orphans_before`` and ``orphans_after``.
    """
    partitioning = table.latest().partitioning
    is_orphan = col("customer_id").isNull()
    if partitioning == BY_ORPHAN_STATUS:
        partitions = ["true"]
    else:
        partitions = table.partitions_of(table.read().where(is_orphan))
    rows = table.read(partitions)
    orphans = rows.where(is_orphan).drop("customer_id")
    enriched = lookup_join(orphans, loans.select("loan_id", "customer_id"), ["loan_id"])
    draft = table.draft(
        rows.where(~is_orphan).unionByName(enriched),
        partitioning,
        {"orphans_after": count_if(is_orphan)},
    )
    return table.commit(
        draft, replacing=partitions, notes={"orphans_before": orphans.count()}
    )


def fct_payments_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the payment archive into the month-partitioned fact table, one delivery at a time.

    Like a scheduled job, each load reopens the warehouse and sees every landed delivery.
    Deliveries that are already loaded are skipped.
    """
    book = open_book(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    replay, _ = run_in_parallel(
        spark,
        [
            partial(
                Replay.of_payments, book.raw_payments, warehouse.replay("deliveries")
            ),
            lambda: seed_table(warehouse.table("dim_loans"), book.loans),
        ],
    )
    for _ in replay:
        FactLoader(Warehouse(spark, warehouse.folder.path)).load_landed(
            replay.landing.path
        )
    return with_month(warehouse.read(FACT_TABLE))


def fct_payments_month_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    received_before: date = date(2025, 7, 1),
    first_month: date = date(2025, 4, 1),
    last_month: date = date(2025, 6, 1),
) -> DataFrame:
    """Load the payments received before a cutoff date, then backfill a quarter's late arrivals.

    Returns each month's payment count before and after the backfill, and its final total amount.
    """
    book = open_book(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    cutoff = lit(received_before).cast("timestamp_ntz")
    initial_payments = book.raw_payments.where(col("received_at") < cutoff)
    warehouse.table("dim_loans").replace(book.loans)
    loader = FactLoader(warehouse)
    before = with_month(loader.start(initial_payments).read())
    after = with_month(
        loader.backfill(book.raw_payments, first_month, last_month).read()
    )
    is_backfilled = (
        col("payment_month").between(first_month, last_month).eqNullSafe(True)
    )
    return (
        before.selectExpr("payment_month", "false AS final", "0D AS amount")
        .union(after.selectExpr("payment_month", "true", "amount"))
        .groupBy("payment_month", is_backfilled.alias("backfilled"))
        .agg(
            expr("count_if(NOT final) AS payments_before"),
            expr("count_if(final) AS payments"),
            money_sum(col("amount")).alias("total_amount"),
        )
        .where("payments > 0")
    )


def late_loan_orphan_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the facts, repair orphans from late-arriving loan records, and return the outcome."""
    book = open_book(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    updates = validate_updates(read_source(spark, data_dir, "loan_updates")).accepted
    table = publish_facts(warehouse, book.facts, BY_ORPHAN_STATUS)
    repair_orphans(
        table, latest_versions(build_initial_versions(book.loans).unionByName(updates))
    )
    # The repair rewrote exactly the rows that had been orphans.
    return table.read_last_write().selectExpr(
        "payment_id",
        "loan_id",
        "customer_id",
        "amount",
        "customer_id IS NOT NULL AS repaired",
    )
