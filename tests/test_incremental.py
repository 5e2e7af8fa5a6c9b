"""Test the write scope and failure recovery of incremental merges, backfills and repairs.

All test records, including the malformed ones, are synthetic.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from duebook.cli import main
from duebook.plans.staging import stage_loans, stage_payments
from duebook.plans.star import build_payment_facts
from duebook.sources.layout import Warehouse
from duebook.sources.replay import ArchiveChangedError
from duebook.sources.table import Table
from duebook.warehouse.facts import (
    BY_MONTH,
    BY_ORPHAN_STATUS,
    FactLoader,
    fct_payments_incremental,
    fct_payments_month_backfill,
    repair_orphans,
    with_month,
)
from duebook.warehouse.loans import dim_loans_upsert, merge_loan_updates
from tests.books import (
    make_loan,
    add_line_numbers,
    make_payment,
    make_source_df,
    update,
    write_dataset,
    write_source,
)
from tests.compare import to_sorted_tuples, assert_tables_equal, collect_columns
from tests.failures import Stopped, fail_before_commit

EVENTS = add_line_numbers(
    [
        make_payment("steady", "L1", "2025-01-10"),
        make_payment("moves", "L1", "2025-03-10"),
        make_payment("spoils", "L1", "2025-03-11"),
        make_payment("blocked", "L1", "2025-03-12", amount="n/a"),
        make_payment(None, "L1", None),
        make_payment("moves", "L2", "2025-02-10"),
        make_payment("spoils", "L1", "2025-03-01", amount="n/a"),
        make_payment("blocked", "L1", "2025-04-12"),
        make_payment(None, "L1", "2025-04-01"),
        make_payment("late", "L1", "2025-01-20"),
    ]
)
FIRST, SECOND = EVENTS[:5], EVENTS[5:]
EXPECTED_PAYMENTS = [
    ("late", "C1", date(2025, 1, 1)),
    ("moves", None, date(2025, 2, 1)),
    ("steady", "C1", date(2025, 1, 1)),
    (None, "C1", date(2025, 4, 1)),
]


@pytest.fixture
def lender(spark, warehouse) -> Warehouse:
    warehouse.table("dim_loans").replace(
        stage_loans(make_source_df(spark, "raw_loans", [make_loan("L1")]))
    )
    return warehouse


def load_batch(warehouse: Warehouse, raw_payments: DataFrame, batch_id: str) -> Table:
    return FactLoader(warehouse).load(raw_payments, batch_id)


def read_stored_payments(warehouse: Warehouse) -> list[tuple]:
    facts_df = with_month(warehouse.read("fct_payments"))
    return collect_columns(facts_df, "payment_id", "customer_id", "payment_month")


@pytest.mark.parametrize("earlier, later", [(FIRST, SECOND), (SECOND, FIRST)])
def test_batches_merge_in_any_order_without_rewriting_unaffected_files(
    spark, lender, earlier, later
):
    table = load_batch(
        lender, make_source_df(spark, "raw_payments", earlier), "earlier"
    )
    january_files = set(table.read(["2025-01-01"]).inputFiles())
    for _ in range(2):
        load_batch(lender, make_source_df(spark, "raw_payments", later), "later")
    assert read_stored_payments(lender) == EXPECTED_PAYMENTS
    assert january_files and january_files < set(table.read().inputFiles())
    assert table.latest().version == 2


def test_log_compaction_preserves_deduplication_state(spark, lender, monkeypatch):
    monkeypatch.setattr("duebook.sources.table.MOST_APPENDS", 2)
    for batch_id, events in {
        "one": FIRST[:2],
        "two": FIRST[2:],
        "three": SECOND,
    }.items():
        load_batch(lender, make_source_df(spark, "raw_payments", events), batch_id)
    assert read_stored_payments(lender) == EXPECTED_PAYMENTS
    assert sum("/changes/" in path for path in lender.superseded()) == 2


def test_next_load_recovers_interrupted_batch(spark, lender, tmp_path):
    with fail_before_commit("fct_payments"), pytest.raises(Stopped):
        load_batch(lender, make_source_df(spark, "raw_payments", FIRST), "stopped")
    write_source(tmp_path / "landing" / "next.parquet", "raw_payments", SECOND)
    (tmp_path / "landing" / "_uploading").write_text("half a file")
    main(["load", str(tmp_path / "landing"), lender.folder.path])
    assert read_stored_payments(lender) == EXPECTED_PAYMENTS


@pytest.mark.parametrize("stop_at", [None, "fct_payments", "unsettled"])
def test_loads_interleaved_with_backfill_store_each_payment_once(
    spark, lender, stop_at
):
    events = add_line_numbers(
        [
            make_payment("stays", "L1", "2025-04-10"),
            make_payment("moves in", "L1", "2025-05-10"),
            make_payment("moves out", "L1", "2025-04-11"),
            make_payment("late", "L1", "2025-04-12"),
            make_payment("moves in", "L1", "2025-04-13"),
            make_payment("moves out", "L1", "2025-02-11"),
            make_payment("backfilled", "L1", "2025-06-14"),
            make_payment("backfilled", "L1", "2025-04-14"),
        ]
    )
    archive_df = make_source_df(spark, "raw_payments", events)
    loader = FactLoader(lender)
    loader.load(make_source_df(spark, "raw_payments", events[:3]), "first")
    steps = {
        "fct_payments": lambda: loader.backfill(
            archive_df, date(2025, 4, 1), date(2025, 4, 1)
        ),
        "unsettled": lambda: loader.load(
            make_source_df(spark, "raw_payments", events[3:-1]), "second"
        ),
    }
    for table_name, step in steps.items():
        if table_name == stop_at:
            with fail_before_commit(table_name), pytest.raises(Stopped):
                step()
        else:
            step()
    facts_df = steps["unsettled"]().read()
    assert_tables_equal(
        facts_df,
        build_payment_facts(stage_payments(archive_df), lender.read("dim_loans")),
    )


def test_backfill_overwrites_only_target_months_even_if_one_becomes_empty(
    spark, warehouse, tmp_path
):
    on_time = {"received_at": datetime(2025, 6, 30)}
    events = [
        make_payment("stale", "L1", "2025-03-10", **on_time),
        make_payment("leaves", "L1", "2025-04-10", **on_time),
        make_payment("stale", "L1", "2025-02-10"),
        make_payment("leaves", "L1", "2025-01-10"),
        make_payment("enters", "L1", "2025-07-01T09:00:00+10:00"),
        make_payment("outside", "L1", "2025-06-30T23:00:00-02:00"),
    ]
    data_dir = write_dataset(
        tmp_path / "book", raw_loans=[make_loan("L1")], raw_payments=events
    )
    assert to_sorted_tuples(
        fct_payments_month_backfill(spark, data_dir, warehouse.folder.path)
    ) == [
        (date(2025, 3, 1), False, 1, 1, 100.0),
        (date(2025, 6, 1), True, 0, 1, 100.0),
    ]
    table = warehouse.table("fct_payments")
    before_df = table.read()
    march_files = table.read(["2025-03-01"]).inputFiles()
    main(["backfill", data_dir, warehouse.folder.path, "2025-04", "2025-06"])
    assert_tables_equal(table.read(), before_df)
    assert table.read(["2025-03-01"]).inputFiles() == march_files


@pytest.mark.parametrize("partitioning", [None, BY_MONTH, BY_ORPHAN_STATUS])
def test_repair_orphans_fills_only_missing_customer_ids(spark, lender, partitioning):
    events = [make_payment(f"P{i}", f"L{i}", "2025-03-10") for i in (1, 2, 3)]
    staged_df = stage_payments(make_source_df(spark, "raw_payments", events))
    facts_df = build_payment_facts(staged_df, lender.read("dim_loans"))
    table = lender.table("fct_payments").replace(facts_df, partitioning)
    updated_loans_df = make_source_df(
        spark,
        "raw_loans",
        [make_loan(loan_id, customer_id="C2") for loan_id in ("L1", "L2")],
    )
    for orphans_before in (2, 1):
        metrics = repair_orphans(table, updated_loans_df).latest().metrics
        assert (metrics["orphans_before"], metrics["orphans_after"]) == (
            orphans_before,
            1,
        )
        payment_customers = collect_columns(table.read(), "payment_id", "customer_id")
        assert payment_customers == [("P1", "C1"), ("P2", "C2"), ("P3", None)]


def test_cli_links_existing_payments_to_late_arriving_loan(spark, lender, tmp_path):
    write_source(tmp_path / "payments" / "1.parquet", "raw_payments", SECOND[:1])
    main(["load", str(tmp_path / "payments"), lender.folder.path])
    merge_loan_updates(
        lender, make_source_df(spark, "loan_updates", [update(1, 1, "L2")]), "late"
    )
    assert read_stored_payments(lender) == [("moves", None, date(2025, 2, 1))]
    assert main(["repair", lender.folder.path]) == 0
    assert read_stored_payments(lender) == [("moves", "C1", date(2025, 2, 1))]

    customer_update = update(2, 2, "L2", customer_id="C2")
    write_source(tmp_path / "loans" / "1.parquet", "loan_updates", [customer_update])
    command = ["update-loans", str(tmp_path / "loans"), lender.folder.path]
    with fail_before_commit("fct_payments"), pytest.raises(Stopped):
        main(command)
    main(command)
    assert read_stored_payments(lender) == [("moves", "C2", date(2025, 2, 1))]


def test_loan_update_replay_is_idempotent(spark, warehouse, tmp_path):
    updates = [
        update(1, 1, "L1", status="closed"),
        update(2, 1, "L2"),
        update(3, 1, "L3"),
    ]
    data_dir = write_dataset(
        tmp_path / "book",
        raw_loans=[make_loan("L1"), make_loan("L2")],
        loan_updates=updates,
    )
    for _ in range(2):
        merged_df = dim_loans_upsert(spark, data_dir, warehouse.folder.path)
        assert collect_columns(merged_df, "change_type", "loan_id") == [
            ("inserted", "L3"),
            ("unchanged", "L2"),
            ("updated", "L1"),
        ]
    batch_ids = [
        commit.batch for commit in warehouse.table("dim_loans_current").history()
    ]
    assert batch_ids == ["start-1", "000000", "000001", "000002"]


def test_replay_rejects_warehouse_built_from_different_source_data(
    spark, warehouse, tmp_path
):
    def replay(name: str, loans: list[dict], events: list[dict]) -> DataFrame:
        data_dir = write_dataset(tmp_path / name, raw_loans=loans, raw_payments=events)
        return fct_payments_incremental(spark, data_dir, warehouse.folder.path)

    assert (
        replay("first", [], FIRST[:1]).count()
        == replay("same", [], FIRST[:1]).count()
        == 1
    )
    with pytest.raises(ArchiveChangedError, match="replays"):
        replay("more payments", [], FIRST[:2])
    with pytest.raises(ArchiveChangedError, match="dim_loans"):
        replay("more loans", [make_loan("L1")], FIRST[:1])
