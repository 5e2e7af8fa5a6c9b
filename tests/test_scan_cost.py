"""Tests that warehouse updates avoid redundant scans of large tables.

All records, including the corrupted ones, are synthetic.
"""

import pytest
from pyspark.sql import DataFrame, SparkSession

from duebook.operators.lookup import prune_dimension
from duebook.plans.delinquency import compute_delinquency_by_product
from duebook.plans.staging import stage_loans, stage_payments
from duebook.plans.star import build_date_dimension, build_payment_facts
from duebook.quality.checks import load_suite, run_checks
from duebook.quality.health import WAREHOUSE_SUITE
from duebook.sources.layout import Warehouse
from duebook.sources.schemas import read_source
from duebook.storage import Folder, materialize
from duebook.streaming.ingest import PaymentFactSink, union_feeds
from duebook.warehouse.current import update_derived
from duebook.warehouse.facts import BY_MONTH, FACT_TABLE, FactLoader
from duebook.warehouse.loans import current_loans
from duebook.warehouse.refresh import refresh_from_rows
from tests.books import make_loan, make_payment, make_source_df, update, write_dataset
from tests.compare import assert_tables_equal
from tests.failures import Stopped, fail_before_commit
from tests.metering import capture_metrics

FACT_TABLE_PATH = "modeled/fct_payments/"

LOANS = [make_loan("L1"), make_loan("L2"), make_loan("L3")]
EVENTS = [
    make_payment("P1", "L1", "2025-01-20"),
    make_payment("P2", "L1", "2025-04-20"),
    make_payment("P2", "L1", "2025-04-20"),
    make_payment("P3", "L2", "2025-04-10"),
    make_payment("untimed", "L2", None),
    make_payment("unreadable", "L2", "2025-04-11", amount="n/a"),
    make_payment("untouched", "L3", "2025-04-12"),
    make_payment("earliest", None, "2024-12-01"),
    make_payment("latest", "L9", "2025-08-01"),
    make_payment(None, "L9", "2025-04-01"),
]
CUSTOMER_REASSIGNMENTS = [
    update(1, 1, "L1", customer_id="C2"),
    update(2, 1, "L2", customer_id=None),
    update(3, 1, "L9", customer_id="C9"),
]
# New payments and higher-priority duplicates that affect the reassigned loans.
LATER_EVENTS = [
    make_payment("P1", "L3", "2025-01-01"),
    make_payment("P3", "L2", "2025-01-01", amount="n/a"),
    make_payment(None, "L1", "2025-01-01"),
    make_payment("new", "L9", "2025-09-01"),
    make_payment("new", "L9", "2025-09-01"),
]


@pytest.fixture(autouse=True)
def every_input_is_large(monkeypatch):
    monkeypatch.setattr("duebook.operators.sizing.SMALL_INPUT_BYTES", 0)


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("scans"), raw_loans=LOANS, raw_payments=EVENTS
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.table("dim_loans").replace(
        stage_loans(read_source(spark, data_dir, "raw_loans"))
    )
    return warehouse


def build_facts(warehouse: Warehouse, raw_payments: DataFrame) -> DataFrame:
    return build_payment_facts(stage_payments(raw_payments), current_loans(warehouse))


def test_date_dimension_report_and_checks_share_one_fact_scan(spark, warehouse, book):
    def assert_derived_tables_up_to_date() -> None:
        loans = warehouse.read("dim_loans")
        facts = warehouse.read(FACT_TABLE)
        check_results = run_checks(load_suite(WAREHOUSE_SUITE), warehouse.read)
        assert_tables_equal(
            warehouse.read("dim_dates"), build_date_dimension(loans, facts)
        )
        assert_tables_equal(
            warehouse.read("rpt_delinquency"),
            compute_delinquency_by_product(loans, facts),
        )
        assert_tables_equal(warehouse.read("check_results"), check_results)

    raw_tables = (
        read_source(spark, book, name) for name in ("raw_loans", "raw_payments")
    )
    refresh_from_rows(warehouse, *raw_tables)
    with capture_metrics(spark) as metrics:
        update_derived(warehouse)
    assert metrics.scans_of(FACT_TABLE_PATH) == 1
    assert_derived_tables_up_to_date()

    warehouse.table(FACT_TABLE).clear()
    update_derived(warehouse)
    assert_derived_tables_up_to_date()


@pytest.mark.parametrize("session, scans", [("spark", 2), ("unbroadcast", 3)])
def test_reassignments_and_monthly_partitioning_share_one_write(
    request, book, tmp_path, session, scans
):
    spark = request.getfixturevalue(session)
    warehouse = build_warehouse(spark, book, str(tmp_path))
    raw_payments = read_source(spark, book, "raw_payments")
    table = warehouse.table(FACT_TABLE).replace(build_facts(warehouse, raw_payments))
    with capture_metrics(spark) as metrics:
        for _ in range(2):
            FactLoader(warehouse).update_loans(
                make_source_df(spark, "loan_updates", CUSTOMER_REASSIGNMENTS), "sold"
            )
    assert metrics.scans_of(FACT_TABLE_PATH) == scans
    assert (table.latest().version, table.latest().partitioning) == (2, BY_MONTH)
    assert_tables_equal(table.read(), build_facts(warehouse, raw_payments))


def test_load_scans_partitions_with_superseded_payments_once(spark, book, tmp_path):
    loader = FactLoader(build_warehouse(spark, book, str(tmp_path)))
    initial = read_source(spark, book, "raw_payments")
    loader.load(initial, "first")
    superseding_events = [
        make_payment("P3", "L1", "2025-03-01"),
        make_payment(None, None, "2025-02-01"),
    ]
    incoming = make_source_df(spark, "raw_payments", superseding_events)
    with capture_metrics(spark) as metrics:
        table = loader.load(incoming, "second")
    assert metrics.scans_of(FACT_TABLE_PATH) == 1
    assert_tables_equal(
        table.read(), build_facts(loader.warehouse, initial.union(incoming))
    )


def test_prune_dimension_scans_batch_only_when_smaller_than_dimension(
    unbroadcast, tmp_path
):
    def materialize_keys(name: str, num_rows: int) -> DataFrame:
        keys = unbroadcast.range(num_rows, numPartitions=1).selectExpr(
            "md5(string(id)) AS loan_id"
        )
        return materialize(keys, Folder(unbroadcast, str(tmp_path / name)))

    small = materialize_keys("few", 5)
    loans = materialize_keys("loans", 200)
    large = materialize_keys("many", 2000)
    with capture_metrics(unbroadcast) as metrics:
        assert [
            prune_dimension(batch, loans, ["loan_id"]).count()
            for batch in (small, large)
        ] == [5, 200]
    assert (metrics.scans_of("/few"), metrics.scans_of("/many")) == (1, 0)


@pytest.mark.parametrize(
    "session, stop_at",
    [("spark", None), ("unbroadcast", None), ("spark", "dim_loans_current")],
)
def test_micro_batch_writes_fact_table_once(request, book, tmp_path, session, stop_at):
    spark = request.getfixturevalue(session)
    sink = PaymentFactSink(build_warehouse(spark, book, str(tmp_path)))
    initial = read_source(spark, book, "raw_payments")
    incoming = make_source_df(spark, "raw_payments", LATER_EVENTS)
    sink.process(union_feeds(initial, make_source_df(spark, "loan_updates", [])), 0)
    batch = union_feeds(
        incoming, make_source_df(spark, "loan_updates", CUSTOMER_REASSIGNMENTS)
    )
    if stop_at:
        with fail_before_commit(stop_at), pytest.raises(Stopped):
            sink.process(batch, 1)
    sink.process(batch, 1)
    # Changes logged before a failure are applied in a separate write on retry.
    assert sink.table.latest().version == (3 if stop_at else 2)
    assert_tables_equal(
        sink.table.read(), build_facts(sink.warehouse, initial.union(incoming))
    )
