"""Test report boundary conditions and ties against hand-computed values on small synthetic datasets.

Unless a case overrides the defaults, each loan has a 100-dollar installment due on the 15th of each
month from February 2025 to January 2026, and each payment is 100 dollars, made at noon.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pytest

from duebook.catalog import JOBS
from duebook.plans.book import open_book
from duebook.quality.health import compute_calendar_coverage
from tests.books import (
    make_borrower_json,
    make_loan,
    make_payment,
    update,
    write_dataset,
)
from tests.compare import to_sorted_tuples


@dataclass(frozen=True)
class JobCase:
    """A job's input tables and its expected output rows after applying the ``where`` filter."""

    tables: dict
    expected: list[tuple]
    where: str = "true"


def day(month: int, day_of_month: int) -> date:
    return date(2025, month, day_of_month)


def noon(month: int, day_of_month: int) -> datetime:
    return datetime(2025, month, day_of_month, 12)


def make_loan_with_score(
    loan_id: str, credit_score: int | None, **overrides: object
) -> dict:
    return make_loan(
        loan_id,
        borrower_info=make_borrower_json(credit_score=credit_score),
        **overrides,
    )


def make_loan_payments(loan_id: str | None, *events: str | None | tuple) -> list[dict]:
    """Build a loan's payments in 2025, each from a timestamp without the year or a (timestamp, amount) pair."""
    pairs = (event if isinstance(event, tuple) else (event, "100") for event in events)
    return [
        make_payment(
            f"{loan_id}-{number}",
            loan_id,
            timestamp and f"2025-{timestamp}",
            amount=amount,
        )
        for number, (timestamp, amount) in enumerate(pairs, 1)
    ]


SMALL_STAR_DATASET = {
    "raw_loans": [
        make_loan("A"),
        make_loan("B", origination_date="01/17/2025"),
        make_loan("C", term_months="x"),
    ],
    "raw_payments": [
        *make_loan_payments("A", "01-16", None, ("03-01", "n/a")),
        *make_loan_payments("unknown", "01-18T23:30:00-01:00"),
        make_payment("A-1", "A", "2025-02-01"),
    ],
}
TERM_MISMATCH_DATASET = {
    "raw_loans": [
        make_loan("A"),
        make_loan("B"),
        make_loan("C", customer_id=None),
        make_loan("D", term_months="0"),
    ],
    "raw_payments": [
        *make_loan_payments(
            "A", ("01-14", "0"), ("01-15", "90"), ("02-15", "89.99"), (None, "110.005")
        ),
        *make_loan_payments("B", ("02-15", "110.004"), ("03-15", None)),
        make_payment("last day", "B", "2026-02-14"),
        make_payment("too late", "B", "2026-02-15"),
        *make_loan_payments("C", ("02-15", "0")),
        *make_loan_payments("D", ("02-15", "1")),
    ],
}
# Both loans are first due on 15 October. Days past due: 0, 16, 46, 77 for A (never pays); 0, 16, 0, 0 for B.
AUTUMN_LOANS_DATASET = {
    "raw_loans": [
        make_loan(loan_id, origination_date="2025-09-15") for loan_id in "AB"
    ],
    "raw_payments": make_loan_payments("B", ("11-30", "300")),
}
BORROWER_CHANGES_DATASET = {
    "raw_loans": [
        make_loan_with_score("B", 610),
        make_loan_with_score("A", 600),
        make_loan_with_score("C", 600, origination_date="2025-02-01"),
        make_loan_with_score("D", None, origination_date="2025-03-01"),
        make_loan("E", customer_id=None),
    ],
    "raw_payments": [
        *make_loan_payments("B", "01-14", "02-28", "03-01", None),
        *make_loan_payments("E", "03-01"),
    ],
}

CASES = {
    "source_freshness": JobCase(
        SMALL_STAR_DATASET,
        [("loans", day(1, 17), day(1, 15), 2), ("payments", day(1, 19), day(1, 16), 3)],
    ),
    "date_key_coverage": JobCase(SMALL_STAR_DATASET, [(3, 1, 2, 0, 5, 3)]),
    "loan_status_history": JobCase(
        {
            "raw_loans": [make_loan("A")],
            "loan_updates": [
                update(1, 2, "A"),
                update(3, 5, "A", status="Active"),
                update(2, 5, "A", status="closed"),
                *[update(4, 9, "A", status=None)] * 2,
                update(5, 10, "A", status="closed", term_months="x"),
                update(6, 3, "B"),
            ],
        },
        [
            ("A", 1, "active", None, datetime(2026, 1, 5)),
            ("A", 2, "Active", datetime(2026, 1, 5), datetime(2026, 1, 9)),
            ("A", 3, None, datetime(2026, 1, 9), None),
            ("B", 1, "active", datetime(2026, 1, 3), None),
        ],
    ),
    "delinquency_by_segment": JobCase(
        {
            "raw_loans": [
                make_loan_with_score("A", 579),
                make_loan_with_score("B", 580, origination_channel=None),
            ],
            "raw_payments": [
                *make_loan_payments("A", "02-01", "04-03"),
                *make_loan_payments("B", "02-01", "04-02"),
            ],
        },
        [
            (0, "auto", "online", "under_580", 1, 1, 100),
            (0, "auto", None, "580_669", 1, 0, 0),
            (5, None, "online", None, 1, 1, 100),
            (5, None, None, None, 1, 0, 0),
            (7, None, None, None, 2, 1, 50),
        ],
        where="total_level IN (0, 5, 7)",
    ),
    "silent_active_loans": JobCase(
        {
            "raw_loans": [
                make_loan("A"),
                make_loan("B"),
                make_loan("C"),
                make_loan("D", status="default"),
            ],
            "raw_payments": [
                *make_loan_payments("A", "11-01"),
                *make_loan_payments("B", "02-01", "10-31", ("12-01", "-5")),
                make_payment("next year", "C", "2026-01-01"),
            ],
        },
        [
            ("B", "C1", "auto", day(10, 31), 61, True),
            ("C", "C1", "auto", None, 350, False),
        ],
    ),
    "payments_inconsistent_with_terms": JobCase(
        TERM_MISMATCH_DATASET,
        [
            ("A-1", "A", "C1", noon(1, 14), 0, 100, "before_origination"),
            ("A-3", "A", "C1", noon(2, 15), 89.99, 100, "underpaid"),
            ("A-4", "A", "C1", None, 110.005, 100, "overpaid"),
            ("C-1", "C", None, noon(2, 15), 0, 100, "non_positive"),
            (
                "too late",
                "B",
                "C1",
                datetime(2026, 2, 15, 12),
                100,
                100,
                "after_maturity",
            ),
        ],
    ),
    "customers_with_inconsistent_payments": JobCase(
        TERM_MISMATCH_DATASET,
        [("C1", 8, 4, 2, 0.5, "after_maturity", datetime(2026, 2, 15, 12))],
    ),
    "expected_vs_collected": JobCase(
        {
            "raw_loans": [
                make_loan("A", term_months="2"),
                make_loan("B", status="closed"),
            ],
            "raw_payments": make_loan_payments(
                "A", "01-31", ("02-01", "400"), ("02-02", "-100"), None
            ),
        },
        [
            ("auto", day(1, 1), 0, 1, 0, 100, None),
            ("auto", day(2, 1), 1, 2, 600, 300, 0.5),
            ("auto", day(3, 1), 1, 0, 600, 0, 0),
        ],
    ),
    "schedule_delinquency_by_product": JobCase(
        {
            "raw_loans": [
                *(make_loan(loan_id) for loan_id in "AB"),
                make_loan("due on the last day", origination_date="2025-11-01"),
                make_loan("due a day later", origination_date="2025-11-02"),
            ],
            "raw_payments": [
                *make_loan_payments("A", ("03-17", "1200"), "09-01"),
                *make_loan_payments("B", ("03-17", "99.99"), ("06-01", "1200")),
            ],
        },
        [("auto", 4, 2, 50, 2, 1)],
    ),
    "delinquency_roll_rates": JobCase(
        AUTUMN_LOANS_DATASET,
        [
            ("auto", "1_30", "31_60", 1, 0.5),
            ("auto", "1_30", "current", 1, 0.5),
            ("auto", "31_60", "61_90", 1, 1),
            ("auto", "current", "1_30", 2, 2 / 3),
            ("auto", "current", "current", 1, 1 / 3),
        ],
    ),
    "arrears_projection": JobCase(
        AUTUMN_LOANS_DATASET,
        [
            ("auto", 2, "1_30", pytest.approx(2 / 9)),
            ("auto", 2, "31_60", pytest.approx(1 / 3)),
            ("auto", 2, "61_90", 1),
            ("auto", 2, "current", pytest.approx(4 / 9)),
            ("auto", 2, "over_90", 0),
        ],
        where="months_ahead = 2",
    ),
    "vintage_delinquency_curves": JobCase(
        {
            "raw_loans": [
                make_loan("31 days, then cured", origination_date="2025-09-30"),
                make_loan("30 days", origination_date="2025-11-01"),
            ],
            "raw_payments": make_loan_payments("31 days, then cured", ("12-01", "300")),
        },
        [
            *(
                ("auto", day(7, 1), age, 1, delinquent, delinquent)
                for age, delinquent in enumerate([0, 0, 1, 1])
            ),
            *(("auto", day(10, 1), age, 1, 0, 0) for age in (0, 1)),
        ],
    ),
    "origination_mix": JobCase(
        {
            "raw_loans": [
                make_loan_with_score(
                    "A", 600, principal_amount="100", interest_rate="100"
                ),
                make_loan_with_score("B", 701, principal_amount="300"),
                make_loan_with_score(
                    "C", None, principal_amount="600", interest_rate="100.1"
                ),
                make_loan_with_score(
                    "D", None, principal_amount="3000", origination_channel=None
                ),
                make_loan("E", principal_amount="0"),
            ]
        },
        [
            (day(1, 1), "auto", "online", 3, 1000, 0.25, 25, 650.5),
            (day(1, 1), "auto", None, 1, 3000, 0.75, 0, None),
        ],
    ),
    "top_customers_by_product": JobCase(
        {
            "raw_loans": [
                *(make_loan(loan_id, customer_id=loan_id) for loan_id in "abcdefghiJK"),
                make_loan("second", customer_id="i", status="default"),
                make_loan("nobody's", customer_id=None, principal_amount="9600"),
                make_loan("written off", customer_id="h", status="charged_off"),
            ]
        },
        [("auto", 1, "i", 2, 2400, 0.1), ("auto", 2, "J", 1, 1200, 0.05)]
        + [("auto", 10, "g", 1, 1200, 0.05)],
        where="customer_rank NOT BETWEEN 3 AND 9",
    ),
    "loan_running_totals": JobCase(
        {
            "raw_loans": [
                make_loan("A", principal_amount="200"),
                make_loan("B", principal_amount="0"),
            ],
            "raw_payments": [
                make_payment(None, "A", "2025-02-01", amount="-50"),
                *make_loan_payments("A", "02-01", ("02-01", None), None),
                *make_loan_payments("B", "02-01"),
                *make_loan_payments("unknown", "02-01"),
            ],
        },
        [
            ("A", 1, "A-1", noon(2, 1), 100, 100, 0.5),
            ("A", 2, "A-2", noon(2, 1), None, 100, 0.5),
            ("A", 3, None, noon(2, 1), -50, 50, 0.25),
            ("B", 1, "B-1", noon(2, 1), 100, 100, None),
        ],
    ),
    "collections_rollup": JobCase(
        {
            "raw_loans": [make_loan("A")],
            "raw_payments": make_loan_payments("A", "03-31", ("04-01", None), None)
            + make_loan_payments("X", ("04-01", "-1")),
        },
        [
            ("product", "auto", None, None, None, 2, 1, 100),
            ("product", None, None, None, None, 1, 0, -1),
            ("quarter", "auto", 2025, 1, None, 1, 1, 100),
            ("quarter", "auto", 2025, 2, None, 1, 1, 0),
            ("quarter", None, 2025, 2, None, 1, 0, -1),
            ("total", None, None, None, None, 3, 1, 99),
        ],
        where="grain NOT IN ('month', 'year')",
    ),
    "daily_collections_trend": JobCase(
        {
            "raw_loans": [make_loan("A"), make_loan("B")],
            "raw_payments": [
                make_payment("P", "A", "2024-12-31"),
                *make_loan_payments("B", ("01-01", "5"), "02-01"),
            ],
        },
        [
            ("auto", day(1, 1), 1, 5, 105, 5, 2),
            ("auto", day(1, 29), 0, 0, 105, 5, 2),
            ("auto", day(1, 30), 0, 0, 5, 5, 1),
            ("auto", day(1, 31), 0, 0, 0, 5, 0),
        ],
        where="month(payment_date) = 1 AND day(payment_date) IN (1, 29, 30, 31)",
    ),
    "payment_method_mix": JobCase(
        {
            "raw_payments": [
                *(
                    make_payment(
                        method,
                        "A",
                        "2025-02-28",
                        payment_method=f'{{"type": "{method}"}}',
                    )
                    for method in ("ACH", "Wire", " card", "check")
                ),
                make_payment("P", "A", None, amount="0.125", metadata=None),
            ]
        },
        [
            (day(2, 1), "web", 4, 1, 0, 1, 1, 1, 400),
            (None, None, 1, 0, 1, 0, 0, 0, 0.13),
        ],
    ),
    "double_charge_suspects": JobCase(
        {
            "raw_payments": [
                *make_loan_payments(
                    "A",
                    "02-01T11:50",
                    "02-01T12:00",
                    "02-01T12:10:00.5",
                    ("02-08", "-100"),
                ),
                *make_loan_payments(
                    "B", "02-01", "02-01", ("02-01", "99"), ("02-08T12:00:01", "-100")
                ),
            ]
        },
        [
            ("A-2", "A", 100, noon(2, 1), "A-1", 600, True),
            ("B-2", "B", 100, noon(2, 1), "B-1", 0, False),
        ],
    ),
    "customer_summary": JobCase(
        {
            "raw_loans": [
                make_loan_with_score("A", 640),
                make_loan("B", status="closed", principal_amount="-200"),
                make_loan("C", customer_id="C2"),
                make_loan("D", customer_id=None),
            ],
            "raw_payments": [
                *make_loan_payments("A", "02-01", ("04-03", "-0.5"), (None, None)),
                *make_loan_payments("B", "05-01"),
            ],
        },
        [
            ("C1", 640, 2, 1, 1000, 1, 4, 199.5, noon(2, 1), noon(5, 1)),
            ("C2", 700, 1, 1, 1200, 0, 0, 0, None, None),
        ],
    ),
    "borrower_history": JobCase(
        BORROWER_CHANGES_DATASET,
        [
            ("C1", day(1, 15), day(3, 1), 600, "salaried", 50000, 4),
            ("C1", day(3, 1), None, None, "salaried", 50000, 4),
        ],
    ),
    "payments_with_borrower_asof": JobCase(
        BORROWER_CHANGES_DATASET,
        [
            ("B-1", "C1", day(1, 14), *[None] * 5),
            ("B-2", "C1", day(2, 28), day(1, 15), 600, "salaried", 50000, 4),
            ("B-3", "C1", day(3, 1), day(3, 1), None, "salaried", 50000, 4),
            ("B-4", "C1", None, *[None] * 5),
            ("E-1", None, day(3, 1), *[None] * 5),
        ],
    ),
    "duplicate_loan_conflicts": JobCase(
        {
            "raw_loans": [
                make_loan("A", term_months="x", status=None),
                *map(make_loan, ["A", "A", "B", "B", "b", "", ""]),
            ]
        },
        [("A", 3, 3, 2, "term_months,status", True), ("B", 2, 12, 1, "", False)],
    ),
    "duplicate_payment_conflicts": JobCase(
        {
            "raw_payments": [
                make_payment("P", "A", "2025-02-01T12:00:00Z", amount="5"),
                make_payment("P", "B", "2025-02-01T09:00:00-05:00", amount="5.0"),
                make_payment("P", None, "2025-02-01T14:00", amount="x"),
                *[make_payment(None, "A", None)] * 2,
                make_payment("p", "A", None),
            ]
        },
        [("P", 3, 6, 2, 1, 2, False), (None, 2, 12, 1, 1, 0, None)],
    ),
    "loan_reconciliation": JobCase(
        {
            "raw_loans": [
                make_loan("A", principal_amount="lots"),
                make_loan("A"),
                make_loan("B", product_type="AUTO", principal_amount="$1,000.50"),
                make_loan(None, product_type=None),
            ]
        },
        [
            ("auto", "accepted", 1, 1000.5),
            ("auto", "bad_amount", 1, 0),
            ("auto", "duplicate_id", 1, 1200),
            (None, "missing_id", 1, 1200),
        ],
    ),
    "collection_restatements": JobCase(
        {
            "raw_payments": [
                make_payment(
                    "in time",
                    "A",
                    "2025-03-05",
                    received_at=datetime(2025, 3, 31, 23, 59),
                ),
                make_payment(
                    "late",
                    "A",
                    "2025-03-05",
                    amount="7",
                    received_at=datetime(2025, 4, 1),
                ),
                make_payment(
                    "moves", "A", "2025-03-05", amount="20", received_at=noon(3, 5)
                ),
                make_payment(
                    "moves", "A", "2025-02-05", amount="21", received_at=noon(4, 5)
                ),
            ]
        },
        [(day(2, 1), 0, 1, 0, 1, 0, 21), (day(3, 1), 2, 1, 1, 2, 120, 107)],
    ),
    "product_type_variants": JobCase(
        {
            "raw_loans": [
                make_loan("A", product_type=raw)
                for raw in ("\xa0AUTO\t", "É X", None, None)
            ]
        },
        [
            ("\xa0AUTO\t", "auto", True, 1),
            ("É X", "é x", False, 1),
            (None, None, False, 2),
        ],
    ),
    "source_completeness": JobCase(
        {
            "raw_loans": [
                make_loan(loan_id, status=status)
                for loan_id, status in zip("AABC", [*"aA\xa0", None])
            ]
        },
        [
            ("raw_loans", "status", 4, 1, 1, 3, 0.5),
            ("raw_payments", "amount", 0, 0, 0, 0, None),
            ("stg_loans", "status", 3, 1, 1, 2, 1 / 3),
            ("stg_payments", "amount", 0, 0, 0, 0, None),
        ],
        where="column_name IN ('status', 'amount')",
    ),
    "daily_volume_anomalies": JobCase(
        {
            "raw_payments": [
                make_payment(
                    "P", "A", None, received_at=noon(2, 1) + timedelta(days=offset)
                )
                for offset, count in enumerate([4] * 28 + [2, 1, 0, 6, 7])
                for _ in range(count)
            ]
        },
        [
            (day(2, 28), 4, None, "no_baseline"),
            (day(3, 1), 2, 4, "normal"),
            (day(3, 2), 1, 4, "low"),
            (day(3, 3), 0, 4, "low"),
            (day(3, 4), 6, 4, "normal"),
            (day(3, 5), 7, 4, "high"),
        ],
        where="received_date >= '2025-02-28'",
    ),
    "late_arrival_profile": JobCase(
        {
            "raw_payments": [
                make_payment("P", "A", timestamp, received_at=noon(3, 2))
                for timestamp in [
                    "2025-03-03",
                    *["2025-03-02", "2025-03-01"] * 9,
                    "2025-02-28",
                    "soon",
                ]
            ]
        },
        [("web", 20, 1, 1, 0, 1, 2, 2)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Map each case to a future of its rows. Planning dominates small jobs, so they run concurrently."""

    def run_case(name: str, case_dir) -> list[tuple]:
        dataset_dir = write_dataset(case_dir, **CASES[name].tables)
        return to_sorted_tuples(JOBS[name](spark, dataset_dir).where(CASES[name].where))

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in CASES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_values(results, name):
    assert results[name].result(timeout=300) == CASES[name].expected


def test_calendar_coverage_flags_payment_dates_missing_from_date_dimension(
    spark, tmp_path
):
    book = open_book(spark, write_dataset(tmp_path, **SMALL_STAR_DATASET))
    coverage_df = compute_calendar_coverage(
        book.facts, book.dates.where("date_key != 20250116")
    )
    assert to_sorted_tuples(coverage_df) == [(3, 1, 1, 1, 4, 3)]
