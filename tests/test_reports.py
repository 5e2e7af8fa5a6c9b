"""Report tests with hand-computed results, plus tests for reports that have no reference SQL."""

from collections import defaultdict
from datetime import date

import pytest

from duebook.catalog import JOBS
from duebook.plans.arrears import build_month_end_snapshots
from duebook.plans.book import open_book
from duebook.plans.delinquency import compute_delinquency_by_product
from tests.books import make_card_json, make_loan, make_payment, write_dataset
from tests.compare import to_sorted_tuples, collect_columns, run_reference_sql


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    """Write a dataset with a delinquent loan, a loan repaid after a year and a new loan.

    The delinquent loan has one on-time payment, a catch-up payment in June and none after that.
    """
    repaid_fields = {
        "status": "closed",
        "interest_rate": "12",
        "origination_date": "2024-12-31",
    }
    return write_dataset(
        tmp_path_factory.mktemp("book"),
        raw_loans=[
            make_loan("late"),
            make_loan("repaid", customer_id="C2", **repaid_fields),
            make_loan("new", customer_id="C3", origination_date="2025-12-20"),
        ],
        raw_payments=[
            make_payment(
                "P1", "late", "2025-02-15", payment_method=make_card_json("1111")
            ),
            make_payment("P2", "late", "2025-06-20", amount="450"),
            make_payment("P3", "repaid", "2025-12-31", amount="1320"),
        ],
    )


def test_payment_gap_is_delinquent_only_above_threshold(spark, book):
    gaps = JOBS["payment_gaps"](spark, book)
    assert collect_columns(gaps, "payment_id", "days_since_prev") == [("P2", 125)]
    tables = open_book(spark, book)
    assert to_sorted_tuples(
        compute_delinquency_by_product(tables.loans, tables.payments, 124)
    ) == [("auto", 1, 1, 100)]
    assert to_sorted_tuples(
        compute_delinquency_by_product(tables.loans, tables.payments, 125)
    ) == [("auto", 1, 0, 0)]


def test_snapshots_report_days_past_due_up_to_as_of_date(spark, book):
    tables = open_book(spark, book)
    snapshots = build_month_end_snapshots(
        tables.loans, tables.payments, as_of=date(2025, 7, 30)
    )
    assert collect_columns(snapshots, "month_end", "days_past_due", "bucket") == [
        (date(2025, 1, 31), 0, "current"),
        (date(2025, 2, 28), 0, "current"),
        (date(2025, 3, 31), 16, "1_30"),
        (date(2025, 4, 30), 46, "31_60"),
        (date(2025, 5, 31), 77, "61_90"),
        (date(2025, 6, 30), 0, "current"),
    ]


def test_one_payment_settles_several_installments(spark, book):
    settlements = JOBS["installment_settlements"](spark, book)
    days_late = [
        days for _, days in collect_columns(settlements, "installment_no", "days_late")
    ]
    assert days_late == [0, 97, 66, 36, 5, 169, 138, 107, 77, 46, 16]
    assert settlements.where("settled_on IS NULL").count() == 6


def test_delinquency_after_cure_starts_new_episode(spark, book):
    episodes = JOBS["delinquency_episodes"](spark, book)
    assert to_sorted_tuples(episodes.drop("loan_id", "product_type")) == [
        (date(2025, 4, 15), date(2025, 6, 20), 67, 97, True),
        (date(2025, 8, 15), date(2025, 12, 31), 139, 169, False),
    ]


def test_episodes_settlements_and_schedule_delinquency_flag_same_loans(spark, tmp_path):
    """Each loan has a unique product type and a single $100 installment due on 15 February."""
    payments = {
        "in grace": [("2025-03-17", "100")],
        "a day over": [("2025-03-18", "100")],
        "between month ends": [("2025-03-20", "50"), ("2025-03-28", "50")],
        "reversed": [("2025-02-01", "10000"), ("2025-02-02", "-10000")],
        "on the last day": [("2025-12-31", "100")],
    }
    loans = [
        make_loan(key, product_type=key, principal_amount="100", term_months="1")
        for key in payments
    ]
    events = [
        make_payment(key + day, key, day, amount=amount)
        for key in payments
        for day, amount in payments[key]
    ]
    data_dir = write_dataset(tmp_path, raw_loans=loans, raw_payments=events)
    assert collect_columns(
        JOBS["installment_settlements"](spark, data_dir), "days_late", "settled_on"
    ) == [
        (30, date(2025, 3, 17)),
        (31, date(2025, 3, 18)),
        (41, date(2025, 3, 28)),
        (319, date(2025, 12, 31)),
        (319, None),
    ]
    episodes = JOBS["delinquency_episodes"](spark, data_dir)
    episode_rows = collect_columns(episodes, "loan_id", "peak_days_past_due", "cured")
    assert episode_rows == [
        ("a day over", 31, True),
        ("between month ends", 41, True),
        ("on the last day", 319, True),
        ("reversed", 319, False),
    ]
    delinquent = JOBS["schedule_delinquency_by_product"](spark, data_dir).where(
        "delinquent_loans = 1"
    )
    assert collect_columns(delinquent, "product_type") == [
        row[:1] for row in episode_rows
    ]


def test_balances_and_yield(spark, book):
    balances = dict(
        collect_columns(
            JOBS["loan_outstanding_balance"](spark, book), "loan_id", "balance"
        )
    )
    assert balances == pytest.approx(
        {"late": 650, "repaid": 1200 * 1.01**12 - 1320, "new": 1200}
    )
    assert JOBS["loan_realized_yield"](
        spark, book
    ).first().growth_factor == pytest.approx(1.1)


def test_shared_card_links_two_customers(spark, book):
    groups = JOBS["linked_customer_groups"](spark, book)
    assert to_sorted_tuples(groups) == [
        ("C1", "C1", 2, 2),
        ("C2", "C1", 2, 2),
        ("C3", "C3", 1, 1),
    ]


@pytest.mark.parametrize("folder", ["small_book", "awkward_book", "empty_book"])
def test_reversals_match_charges_in_lifo_order(request, spark, folder):
    def sort_key(row: dict) -> tuple:
        return (
            row["timestamp_utc"],
            row["amount"] < 0,
            row["payment_id"] is None,
            row["payment_id"],
        )

    data_dir = request.getfixturevalue(folder)
    payments = run_reference_sql("stg_payments", data_dir).to_pylist()
    transactions = [row for row in payments if row["loan_id"] and row["timestamp_utc"]]
    unmatched_charges = defaultdict(list)
    expected = {}
    for row in sorted((row for row in transactions if row["amount"]), key=sort_key):
        stack = unmatched_charges[row["loan_id"], abs(row["amount"])]
        if row["amount"] > 0:
            stack.append((True, row["payment_id"], row["timestamp_utc"]))
        else:
            expected[row["payment_id"]] = stack.pop() if stack else (False, None, None)

    matches = JOBS["reversal_matches"](spark, data_dir)
    actual = collect_columns(
        matches, "payment_id", "matched", "charge_payment_id", "charged_at"
    )
    assert len(actual) == len(expected)
    assert {row[0]: row[1:] for row in actual} == expected
