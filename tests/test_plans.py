"""Test the physical plan properties that matter for performance on the largest tables."""

import re

import pytest
from pyspark.sql import DataFrame

from duebook.plans.arrears import build_month_end_snapshots
from duebook.plans.book import LoanBook, open_book
from duebook.plans.delinquency import compute_delinquency_by_product
from duebook.plans.migration import compute_roll_rates
from duebook.quality.health import quality_check_suite
from duebook.sources.files import parse_payment_lines
from duebook.sources.lines import number_lines, scan_lines
from tests.metering import capture_metrics


@pytest.fixture
def book(unbroadcast, small_book) -> LoanBook:
    return open_book(unbroadcast, small_book)


@pytest.fixture
def explain(capsys):
    def get_validated_plan(df: DataFrame) -> str:
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
        return plan

    return get_validated_plan


def extract_shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\),", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_delinquency_report_prunes_payment_json_and_avoids_lag_window(book, explain):
    plan = explain(compute_delinquency_by_product(book.loans, book.payments))
    assert "payment_method" not in plan and "lag(" not in plan
    assert extract_shuffle_keys(plan) == [
        "loan_id",
        "loan_id",
        "payment_id",
        "product_type",
    ]


def test_ids_are_partially_deduplicated_before_shuffle(book, explain):
    for df in (book.loans, book.payments):
        assert "row_number(), 1, Partial" in explain(df)


def test_fact_join_salts_hot_loan_id_when_broadcast_is_disabled(book, explain):
    plan = explain(book.facts)
    assert (
        "Broadcast" not in plan
        and extract_shuffle_keys(plan).count("loan_id, _salt") == 2
    )


def test_roll_rates_reuse_snapshot_partitioning(book, explain):
    snapshots_df = build_month_end_snapshots(book.loans, book.payments)
    for df in (snapshots_df, compute_roll_rates(snapshots_df)):
        assert extract_shuffle_keys(explain(df)).count("loan_id") == 2


def test_file_is_parsed_once_without_shuffle(spark, tmp_path, explain):
    (tmp_path / "payments.jsonl").write_text("{}")
    with number_lines(scan_lines(spark, str(tmp_path))) as lines:
        plan = explain(parse_payment_lines(lines.rows).accepted)
    assert not re.search(r"\bExchange", plan) and plan.count("ArrayType(MapType") == 1


def test_quality_check_suite_scans_each_source_once(unbroadcast, small_book):
    with capture_metrics(unbroadcast) as metrics:
        quality_check_suite(unbroadcast, small_book)
    assert [
        metrics.scans_of(name) for name in ("raw_loans.parquet", "raw_payments.parquet")
    ] == [1, 1]
