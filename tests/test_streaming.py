"""Tests that streaming jobs apply late-arriving events and do not double-count after a crash.

All events, including the corrupted ones, are synthetic.
"""

from collections.abc import Callable
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from duebook.cli import STREAMING_JOBS, main
from duebook.plans.staging import stage_loans
from tests.books import (
    to_json_line,
    make_loan,
    make_payment,
    make_source_df,
    update,
    write_source,
)
from tests.compare import to_sorted_tuples, collect_columns
from tests.failures import fail_before_commit


@pytest.fixture
def follow(spark, warehouse, tmp_path) -> Callable[..., DataFrame]:
    """Return a helper that writes landing files, runs a streaming job and reads its output table.

    With ``crash_at``, the first attempt fails before that table is committed and the job is rerun.
    """
    loans = make_source_df(
        spark, "raw_loans", [make_loan("L1"), make_loan("L2", product_type="student")]
    )
    warehouse.table("dim_loans").replace(stage_loans(loans))
    payment_landing = tmp_path / "payments"
    loan_landing = tmp_path / "loans"
    counter = count()
    payment_landing.mkdir()
    loan_landing.mkdir()

    def run_job(
        job: str, payments=(), updates=(), lines=(), crash_at: str | None = None
    ) -> DataFrame:
        if payments:
            events = [{"line_no": next(counter), **event} for event in payments]
            write_source(
                payment_landing / f"{next(counter)}.parquet", "raw_payments", events
            )
        if updates:
            write_source(
                loan_landing / f"{next(counter)}.parquet", "loan_updates", updates
            )
        if lines:
            (payment_landing / f"{next(counter)}.jsonl").write_text("\n".join(lines))
        paths = [str(payment_landing), warehouse.folder.path]
        command = ["follow", *paths, job, "--loan-landing", str(loan_landing)]
        if crash_at:
            with fail_before_commit(crash_at):
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    main(command)
        main(command)
        return warehouse.read(STREAMING_JOBS[job].table_name)

    return run_job


def test_payment_lines_are_ingested_exactly_once(follow, warehouse):
    first_batch = [
        make_payment("P1", "L1", "2025-03-01"),
        make_payment("P2", "L1", "2025-03-01"),
    ]
    second_batch = [
        make_payment("P1", "L2", "2025-02-01"),
        make_payment("P2", "L2", "2025-03-01"),
    ]
    follow(
        "payment-files",
        lines=[*map(to_json_line, first_batch), "{"],
        crash_at="raw_payment_feed",
    )
    staged = follow(
        "payment-files", lines=[*map(to_json_line, second_batch)], crash_at="changes"
    )
    assert collect_columns(staged, "payment_id", "loan_id") == [
        ("P1", "L2"),
        ("P2", "L1"),
    ]
    assert warehouse.read("raw_payment_feed").count() == 4
    assert collect_columns(warehouse.read("malformed_feed_lines"), "line_text") == [
        ("{",)
    ]


def test_loan_updates_propagate_to_existing_payment_facts(follow):
    events = [
        make_payment(f"P{i}", loan_id, "2025-03-01")
        for i, loan_id in enumerate(["L1", "L9"])
    ]
    facts = follow("payment-facts", [*events, make_payment(None, "L1", "2025-03-01")])
    assert collect_columns(facts, "payment_id", "customer_id") == [
        ("P0", "C1"),
        ("P1", None),
        (None, "C1"),
    ]

    updates = [
        update(1, 1, "L1", customer_id="C2"),
        update(2, 1, "L9", customer_id="C9"),
    ]
    superseding_event = make_payment(None, "L2", "2025-01-01")
    facts = follow(
        "payment-facts", [superseding_event], updates, crash_at="fct_payments"
    )
    assert collect_columns(facts, "payment_id", "customer_id") == [
        ("P0", "C2"),
        ("P1", "C9"),
        (None, "C1"),
    ]


def test_superseding_duplicate_moves_amount_to_new_date_and_product(follow):
    follow("daily-collections", [make_payment("P1", "L1", "2025-03-02", amount="0.1")])
    events = [
        make_payment("P1", "L2", "2025-03-01"),
        make_payment("P2", "L2", "2025-03-01", amount=None),
    ]
    totals = follow("daily-collections", events, crash_at="daily_collections")
    assert to_sorted_tuples(totals.drop("total_cents")) == [
        (date(2025, 3, 1), "student", 2, 100.0)
    ]


def test_late_arriving_payment_clears_flag_and_superseded_payment_deletes_it(follow):
    days = ("2025-01-01", "2025-04-01")
    events = [
        make_payment(f"{loan_id} {day}", loan_id, day)
        for loan_id in ("L1", "L2")
        for day in days
    ]
    flags = follow("delinquency-flags", events)
    assert collect_columns(flags, "loan_id", "is_delinquent_30") == [
        ("L1", True),
        ("L2", True),
    ]

    late_events = [
        make_payment("late", "L1", "2025-02-15"),
        make_payment("L2 2025-04-01", "L7", "2025-03-01"),
    ]
    flags = follow("delinquency-flags", late_events, crash_at="delinquency_flags")
    assert to_sorted_tuples(flags) == [("L1", "auto", 3, 45, False)]


def test_daily_alert_fires_only_above_five_percent_error_rate(follow):
    valid = make_payment("P1", "L9", "2025-03-01")
    invalid = make_payment(None, "L1", "noon", amount="0")
    assert follow("feed-quality", [invalid, *[valid] * 18]).first().alert
    daily_metrics = follow("feed-quality", [valid], crash_at="feed_quality")
    assert to_sorted_tuples(daily_metrics) == [
        (date(2026, 1, 1), 20, 1, 0, 1, 1, 19, 1, False)
    ]


def test_late_arriving_event_merges_two_bursts(follow):
    def make_events(*times: str) -> list[dict]:
        return [make_payment(time, "L1", f"2025-03-01T{time}") for time in times]

    bursts = follow(
        "payment-bursts",
        make_events("09:50", "10:00", "10:00", "11:00", "11:30", "12:00"),
    )
    assert collect_columns(bursts, "event_count", "distinct_payments") == [
        (3, 2),
        (3, 3),
    ]
    bursts = follow(
        "payment-bursts",
        make_events("10:30", "12:30:00.000001"),
        crash_at="payment_bursts",
    )
    start = datetime(2025, 3, 1, 9, 50)
    end = datetime(2025, 3, 1, 12)
    assert to_sorted_tuples(bursts.drop("slot", "last_slot")) == [
        ("L1", start, end, 7, 6)
    ]


def test_new_events_extend_long_burst_and_promote_pair_to_burst(follow):
    def make_events(*minutes: int) -> list[dict]:
        return [
            make_payment(None, "L1", f"2025-03-01T{minute // 60:02d}:{minute % 60:02d}")
            for minute in minutes
        ]

    follow("payment-bursts", make_events(*range(0, 301, 30), 600, 630))
    bursts = follow("payment-bursts", make_events(330, 660))
    assert collect_columns(bursts, "burst_start", "event_count") == [
        (datetime(2025, 3, 1), 12),
        (datetime(2025, 3, 1, 10), 3),
    ]
