"""Incremental updates that keep facts, dimensions, report and checks consistent after a refresh.

Each delivery updates only the affected facts and current loans. The small tables derived from them
are then recomputed.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    date_from_unix_date,
    expr,
    lit,
    unix_date,
)

from duebook.plans.book import open_book
from duebook.plans.delinquency import (
    aggregate_payment_activity,
    compute_delinquency_by_product,
)
from duebook.plans.star import (
    build_customer_dimension,
    build_date_dimension,
    payment_date,
)
from duebook.quality.checks import Check, load_suite, run_checks
from duebook.quality.health import WAREHOUSE_SUITE
from duebook.session import run_in_parallel
from duebook.sources.layout import Warehouse
from duebook.sources.replay import Replay
from duebook.sources.schemas import read_source
from duebook.storage import Journal, materialize, temporary_folder
from duebook.warehouse.facts import FACT_TABLE, FactLoader
from duebook.warehouse.loans import current_loans, has_updates, read_pending_updates
from duebook.warehouse.refresh import TABLE_DEPENDENCIES, refresh_from_rows


def ingest_deliveries(
    warehouse: Warehouse,
    payment_landing: str | None = None,
    loan_landing: str | None = None,
    checks: Sequence[Check] | None = None,
) -> Warehouse:
    """Merge new deliveries from the landing folders, then run ``update_derived``."""
    loader = FactLoader(warehouse)
    loader.follow_handovers()
    for batch, updates in (
        read_pending_updates(warehouse, loan_landing) if loan_landing else ()
    ):
        loader.update_loans(updates, batch)
    if payment_landing:
        loader.load_landed(payment_landing)
    return update_derived(warehouse, checks)


def update_derived(
    warehouse: Warehouse, checks: Sequence[Check] | None = None
) -> Warehouse:
    """Recompute the dimensions, report and check results of a previously refreshed warehouse.

    This is a no-op if neither the facts nor the loans have changed since the last run. Otherwise a
    single scan aggregates the facts by loan for the date dimension, report and loan ID check.
    """
    journal = Journal(warehouse.state("derived"))
    journal_version, processed_versions = journal.latest()
    current_versions = {
        name: warehouse.table(name).latest().version
        for name in (FACT_TABLE, "dim_loans_current")
    }
    if processed_versions == current_versions or not all(
        warehouse.table(name).exists() for name in TABLE_DEPENDENCIES
    ):
        return warehouse

    def overwrite_tables(**tables: DataFrame) -> None:
        writes = [
            partial(warehouse.table(name).rewrite, df) for name, df in tables.items()
        ]
        run_in_parallel(warehouse.spark, writes)

    loans = current_loans(warehouse)
    facts = warehouse.read(FACT_TABLE)
    if (
        has_updates(warehouse)
        and processed_versions.get("dim_loans_current")
        != current_versions["dim_loans_current"]
    ):
        overwrite_tables(
            stg_loans=loans,
            dim_loans=loans,
            dim_customers=build_customer_dimension(loans),
        )
    # The activity aggregation already collects this set, so its min and max add no shuffle data.
    payment_days = collect_set(unix_date(payment_date()))
    min_max_cols = array_min(payment_days).alias("first_day"), array_max(
        payment_days
    ).alias("last_day")
    with temporary_folder(warehouse.spark) as folder:
        activity = materialize(aggregate_payment_activity(facts, *min_max_cols), folder)
        boundary_days = activity.selectExpr(
            "explode(array(first_day, last_day)) AS day"
        )
        boundary_dates = boundary_days.select(
            date_from_unix_date("day").alias("timestamp_utc")
        )
        counts = {(FACT_TABLE, "loan_id"): activity.select("loan_id", "payments")}
        overwrite_tables(
            dim_dates=build_date_dimension(loans, boundary_dates),
            rpt_delinquency=compute_delinquency_by_product(
                loans, facts, activity=activity
            ),
            check_results=run_checks(
                checks or load_suite(WAREHOUSE_SUITE), warehouse.read, counts
            ),
        )
    journal.write(journal_version + 1, current_versions)
    return warehouse


def build_product_overview(warehouse: Warehouse) -> DataFrame:
    """Summarize loans, payments and delinquency by product. Unknown loans have a null product."""
    per_loan = warehouse.read(FACT_TABLE).groupBy("loan_id")
    payment_stats = per_loan.agg(
        expr("count(*) AS payments"), expr("max(timestamp_utc) AS newest")
    )
    return (
        warehouse.read("dim_loans")
        .join(payment_stats, "loan_id", "full")
        .groupBy("product_type")
        .agg(
            expr("count(product_type) AS loans"),
            expr("zeroifnull(sum(payments)) AS payments"),
            expr("max(newest) AS newest_payment"),
        )
        .join(warehouse.read("rpt_delinquency"), "product_type", "left")
    )


def warehouse_keep_current(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    refreshed_on: date = date(2025, 7, 1),
    first_month: date = date(2025, 4, 1),
    last_month: date = date(2025, 6, 1),
) -> DataFrame:
    """Refresh as of a past date, run incremental loads and a backfill, and summarize by product.

    Each step sees every landed delivery. Loads are idempotent, so already merged ones are no-ops.
    """
    book = open_book(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    is_before_refresh = col("received_at") < lit(refreshed_on).cast("timestamp_ntz")
    archived_updates = read_source(spark, data_dir, "loan_updates")
    folder = warehouse.replay("warehouse")
    payment_replay, update_replay, _ = run_in_parallel(
        spark,
        [
            partial(
                Replay.of_payments,
                book.raw_payments.where(~is_before_refresh),
                folder / "payments",
            ),
            partial(
                Replay.of_updates, archived_updates, folder / "loans", deliveries=2
            ),
            lambda: refresh_from_rows(
                warehouse, book.raw_loans, book.raw_payments.where(is_before_refresh)
            ),
        ],
    )
    for step, _ in enumerate(zip_longest(payment_replay, update_replay)):
        if step == 1:
            FactLoader(warehouse).backfill(book.raw_payments, first_month, last_month)
        ingest_deliveries(
            warehouse, payment_replay.landing.path, update_replay.landing.path
        )
    return build_product_overview(warehouse)
