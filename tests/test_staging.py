"""Tests for staging raw records and assigning rejection reasons. All records are synthetic."""

import json
import math
from datetime import date, datetime

import numpy as np

from duebook.plans.staging import (
    BORROWER_COLUMNS,
    DETAIL_COLUMNS,
    validate_loans,
    validate_payments,
    stage_loans,
    stage_payments,
    with_borrower,
    with_payment_details,
)
from tests.books import (
    make_borrower_json,
    make_card_json,
    make_loan,
    generate_mutations,
    make_payment,
    make_source_df,
)
from tests.compare import to_sorted_tuples, assert_tables_equal, collect_columns


def test_stage_loans_casts_types_and_repairs_borrower_json(spark):
    record = make_loan(
        "L1",
        product_type=" AUTO",
        principal_amount="$18,250.40",
        interest_rate="6.25",
        origination_date="07/04/2022",
        borrower_info=make_borrower_json()[:-1] + ",",
    )
    loan_values = (
        "L1",
        "C1",
        "auto",
        18250.4,
        6.25,
        12,
        date(2022, 7, 4),
        "online",
        "active",
    )
    assert to_sorted_tuples(
        stage_loans(make_source_df(spark, "raw_loans", [record]))
    ) == [(*loan_values, 700, "salaried", 50000.0, 4)]


def test_borrower_values_are_cast_or_left_null(spark):
    cases = {
        " ": (None, None, None, None),
        make_borrower_json(credit_score=640.5, years_employed="1.5"): (
            640,
            "salaried",
            50000.0,
            2,
        ),
        make_borrower_json(employment="12", annual_income=None): (700, "12", None, 4),
        '{"credit_score": 1, "Credit_Score": 3, "credit_score": 2}': (
            2,
            None,
            None,
            None,
        ),
    }
    loans = [make_loan(f"L{i}", borrower_info=text) for i, text in enumerate(cases)]
    staged = collect_columns(
        stage_loans(make_source_df(spark, "raw_loans", loans)),
        "loan_id",
        *BORROWER_COLUMNS,
    )
    assert [row[1:] for row in staged] == list(cases.values())


def read_borrower(repaired_json: str) -> tuple | str:
    """Parse borrower JSON in Python and return its four field values or the failure outcome."""

    def to_float(value: object) -> float | None:
        if isinstance(value, bool):
            raise ValueError(value)
        return None if value is None else float(value)

    def to_int(value: object) -> int | None:
        return None if value is None else int(np.int32(round(to_float(value))))

    try:
        fields = json.loads(repaired_json)
    except ValueError:
        return "bad_json"
    score, employment, income, years = map(fields.get, BORROWER_COLUMNS)
    try:
        values = to_int(score), employment, to_float(income), to_int(years)
    except (ValueError, TypeError, OverflowError):
        return "bad_value"
    return (
        values
        if isinstance(employment, str | None) and math.isfinite(values[2] or 0)
        else "bad_value"
    )


def test_fuzzed_borrower_json_matches_python_parser_after_repair(spark):
    seeds = [
        make_borrower_json(),
        '{"employment": "1", "credit_score": "2.5"}',
        '{"employment": true, "employment": "[]", "annual_income": 1e30}',
        '{"years_employed": 214748364, "credit_score": [1], "credit_score": null}',
    ]
    payloads = sorted(generate_mutations(seeds, '{}[]",:\\ 19e.-', 8000))
    raw = make_source_df(
        spark, "raw_loans", [make_loan("L", borrower_info=text) for text in payloads]
    )
    parsed = collect_columns(
        with_borrower(raw), "repaired_json", "borrower_outcome", *BORROWER_COLUMNS
    )
    assert {row[1] for row in parsed} == {"valid", "repaired", "bad_json", "bad_value"}
    for repaired_json, outcome, *values in parsed:
        actual = outcome if outcome.startswith("bad") else tuple(values)
        assert actual == read_borrower(repaired_json), repaired_json


def test_loan_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (make_loan(None), "missing_id"),
        (make_loan(""), "missing_id"),
        (make_loan(""), "missing_id"),
        (make_loan(" "), None),
        (make_loan("A", principal_amount=None, origination_date="soon"), "bad_amount"),
        (make_loan("A"), "duplicate_id"),
        (make_loan("a"), None),
        (make_loan("B", origination_date=None), "null_required"),
        (make_loan("C", origination_date="soon", product_type=None), "bad_date"),
        (make_loan("D", borrower_info=None), "null_required"),
        (
            make_loan(
                "E", borrower_info=make_borrower_json(employment=""), term_months="x"
            ),
            "bad_borrower_json",
        ),
        (
            make_loan("F", borrower_info=make_borrower_json() + " junk}"),
            "bad_borrower_json",
        ),
        (
            make_loan(
                "G", borrower_info=make_borrower_json(employment=1), term_months="12.0"
            ),
            "bad_number",
        ),
        (
            make_loan("H", borrower_info=make_borrower_json(employment=1)),
            "bad_borrower_value",
        ),
    ]
    raw = make_source_df(spark, "raw_loans", [record for record, _ in cases])
    validated = validate_loans(raw)
    reasons = [
        reason for _, reason in collect_columns(validated.rows, "line_no", "reason")
    ]
    assert reasons == [reason for _, reason in cases]
    assert (
        validated.rejected.where("loan_id = 'C'").first().original.origination_date
        == "soon"
    )
    assert_tables_equal(validated.accepted, stage_loans(raw))


def test_payment_deduplication_orders_by_timestamp_string_before_parsing(spark):
    events = [
        make_payment("earlier instant", "L1", "2025-01-01T11:00:00Z"),
        make_payment("earlier instant", "L2", "2025-01-01T10:00:00-08:00"),
        make_payment("untimed", "L1", None),
        make_payment("untimed", "L2", "2025-01-02", amount=None),
        make_payment("lost", "L1", "2025-01-03", amount="$5"),
        make_payment("lost", "L1", "2025-01-04"),
        make_payment(None, "L1", None),
        make_payment(None, "L2", None),
        make_payment("", "L1", "noon"),
    ]
    raw = make_source_df(spark, "raw_payments", events)
    assert collect_columns(
        stage_payments(raw), "payment_id", "loan_id", "amount", "timestamp_utc"
    ) == [
        ("earlier instant", "L2", 100.0, datetime(2025, 1, 1, 18)),
        ("untimed", "L2", None, datetime(2025, 1, 2, 12)),
        (None, "L1", 100.0, None),
    ]
    validated = validate_payments(raw)
    assert collect_columns(validated.rejected, "line_no", "reason", "kept_line_no") == [
        (3, "duplicate_id", 6),
        (9, "duplicate_id", 12),
        (15, "bad_amount", None),
        (18, "duplicate_id", 15),
        (24, "duplicate_id", 21),
        (27, "bad_timestamp", None),
    ]
    assert_tables_equal(validated.accepted, stage_payments(raw))


def get_json_value(text: str, *keys: str) -> str | None:
    try:
        value = json.loads(text, object_pairs_hook=lambda pairs: dict(reversed(pairs)))
    except ValueError:
        return None
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if value is None or isinstance(value, str) else json.dumps(value)


def test_flattening_matches_python_parser_on_valid_and_malformed_json(spark):
    seeds = [
        make_card_json(),
        make_card_json(bank='Zür "Bank"'),
        '{"type":"bank","details":{"last_four":null,"bank":":"}}',
        '{"type": "a", "type": "b", "details": {"last_four": 12, "bank": false}}',
        '{"source": "web", "user_agent": null, "app": {"source": "x"}, "source": "y"}',
        '{"source": "", "user_agent": " Kite/2 ", "retry": 1}',
    ]
    payloads = sorted(generate_mutations(seeds, '{}",:\\ é', 6000))
    events = [
        make_payment("P", "L", None, payment_method=text, metadata=text)
        for text in payloads
    ]
    flattened = with_payment_details(make_source_df(spark, "raw_payments", events))
    paths = [
        ["type"],
        ["details", "last_four"],
        ["details", "bank"],
        ["source"],
        ["user_agent"],
    ]
    assert collect_columns(flattened, "metadata", *DETAIL_COLUMNS) == [
        (text, *(get_json_value(text, *path) for path in paths)) for text in payloads
    ]
