"""Tests that sketch-based estimates are within tolerance of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from duebook.quality.sketches import (
    QUANTILES,
    approx_heavy_loan_ids,
    approx_paying_customers,
    approx_payment_quantiles,
    approx_source_cardinality,
)
from tests.compare import to_sorted_tuples, collect_records, run_reference_sql


@pytest.fixture(scope="module", params=["large_book", "awkward_book", "empty_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def products(book) -> dict[str, str]:
    return {
        row["loan_id"]: row["product_type"]
        for row in run_reference_sql("dim_loans", book).to_pylist()
    }


@pytest.fixture(scope="module")
def facts(book) -> list[dict]:
    return run_reference_sql("fct_payments", book).to_pylist()


def test_approx_paying_customers(spark, book, products, facts):
    payers = defaultdict(list)
    for fact in facts:
        if fact["customer_id"] is not None and (timestamp := fact["timestamp_utc"]):
            for period in (f"{timestamp:%Y-%m}", f"{timestamp:%Y}", "all"):
                payers[products[fact["loan_id"]], period].append(fact["customer_id"])
    assert to_sorted_tuples(approx_paying_customers(spark, book)) == [
        (*key, len(customers), pytest.approx(len(set(customers)), rel=0.05, abs=2))
        for key, customers in sorted(payers.items())
    ]


def test_approx_payment_quantiles(spark, book, products, facts):
    groups = defaultdict(list)
    for fact in facts:
        if fact["amount"] is not None:
            key = products.get(fact["loan_id"]), fact["payment_method_type"]
            groups[key].append(fact["amount"])
    for row in collect_records(approx_payment_quantiles(spark, book)):
        amounts = sorted(groups.pop((row["product_type"], row["payment_method_type"])))
        size = len(amounts)
        tolerance = 0.002 * len(amounts) + 1
        assert row["payments"] == size
        assert (row["min_amount"], row["max_amount"]) == (amounts[0], amounts[-1])
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )
    assert not groups


def test_approx_heavy_loan_ids(spark, book, products):
    loan_ids = (
        pq.read_table(f"{book}/raw_payments.parquet")["loan_id"].drop_null().to_pylist()
    )
    counts, total = Counter(loan_ids), len(loan_ids)
    actual = to_sorted_tuples(approx_heavy_loan_ids(spark, book))
    assert {loan_id for loan_id in counts if counts[loan_id] * 1000 >= total} <= {
        row[0] for row in actual
    }
    for loan_id, estimate, total_rows, is_known_loan in actual:
        assert counts[loan_id] >= total / 2000 >= abs(estimate - counts[loan_id])
        assert (total_rows, is_known_loan) == (total, loan_id in products)


def test_approx_source_cardinality(spark, book):
    actual = to_sorted_tuples(approx_source_cardinality(spark, book))
    assert len(actual) == 16
    for table, column, non_null_count, estimate in actual:
        values = pq.read_table(f"{book}/{table}.parquet", columns=[column])[
            column
        ].drop_null()
        assert min(non_null_count, 1) <= estimate <= non_null_count == len(values)
        assert estimate == pytest.approx(len(values.unique()), rel=0.05, abs=2)
