"""Test that large inputs avoid a full shuffle or sort when only a few rows determine the result.

All payments are synthetic.
"""

import json
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from duebook.models.anomalies import compute_anomaly_scores
from duebook.operators.hot_keys import HotKeys
from duebook.plans.book import open_book
from duebook.plans.staging import validate_payments, stage_loans, stage_payments
from duebook.plans.star import build_payment_facts
from duebook.sources.layout import Warehouse
from duebook.sources.replay import Replay
from duebook.sources.schemas import read_source
from duebook.sources.table import Table
from duebook.storage import Folder, materialize
from duebook.warehouse.facts import BY_MONTH, FactLoader
from duebook.warehouse.refresh import refresh_from_rows
from tests.books import make_loan, make_payment, make_source_df, update, write_dataset
from tests.compare import assert_tables_equal, collect_columns
from tests.metering import capture_metrics

NUM_PAYMENTS = 2000
# Each payment has a unique random user agent that cannot be compressed below this size.
USER_AGENT_BYTES = 500


@pytest.fixture(autouse=True)
def every_input_is_large(monkeypatch):
    monkeypatch.setattr("duebook.operators.sizing.SMALL_INPUT_BYTES", 0)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> DataFrame:
    def make_event(index: int) -> dict:
        metadata = {
            "source": "web",
            "user_agent": Random(index).randbytes(USER_AGENT_BYTES).hex(),
        }
        payment_date = f"2025-0{index % 7 + 1}-10"
        return make_payment(
            f"P{index}", f"L{index % 200}", payment_date, metadata=json.dumps(metadata)
        )

    events = map(make_event, range(NUM_PAYMENTS))
    duplicates = [
        make_payment("P3", "L1", "2025-02-01"),
        make_payment("P4", "L1", "2025-09-01"),
        make_payment(None, "L1", "2025-04-02"),
        make_payment(None, None, "2025-04-01"),
    ]
    dataset_dir = write_dataset(
        tmp_path_factory.mktemp("bulk"), raw_payments=[*events, *duplicates]
    )
    return read_source(spark, dataset_dir, "raw_payments")


@pytest.fixture
def lender(spark, warehouse) -> Warehouse:
    warehouse.table("dim_loans").replace(
        stage_loans(make_source_df(spark, "raw_loans", [make_loan("L1")]))
    )
    return warehouse


def test_staging_shuffles_only_rows_with_duplicate_ids(spark, warehouse, archive):
    with capture_metrics(spark) as metrics:
        staged_table = warehouse.store_screened(
            "stg_payments", validate_payments(archive)
        )
    assert metrics.shuffled_bytes < NUM_PAYMENTS * USER_AGENT_BYTES / 4
    assert_tables_equal(staged_table.read(), stage_payments(archive))
    assert collect_columns(warehouse.read("payment_rejects"), "payment_id") == [
        ("P3",),
        ("P4",),
        (None,),
    ]
    parquet_metadata = pq.read_metadata(
        next(Path(staged_table.paths()[0]).glob("*.parquet"))
    )
    assert parquet_metadata.row_group(0).column(0).compression == "ZSTD"


def test_first_load_after_refresh_does_not_shuffle_history(spark, warehouse, archive):
    refresh_from_rows(
        warehouse, make_source_df(spark, "raw_loans", [make_loan("L1")]), archive
    )
    events = [
        make_payment("P3", "L2", "2025-03-01"),
        make_payment("P4", "L1", "2025-01-01"),
    ]
    batch_df = make_source_df(spark, "raw_payments", events)
    with capture_metrics(spark) as metrics:
        fact_table = FactLoader(warehouse).load(batch_df, "first")
    assert metrics.shuffled_records < NUM_PAYMENTS / 10
    assert fact_table.latest().partitioning == BY_MONTH
    staged_df = stage_payments(archive.union(batch_df))
    assert_tables_equal(warehouse.read("stg_payments"), staged_df)
    assert_tables_equal(
        fact_table.read(), build_payment_facts(staged_df, warehouse.read("dim_loans"))
    )


def test_bucketing_is_deferred_until_a_batch_can_prune_buckets(
    spark, lender, archive, monkeypatch
):
    monkeypatch.setattr(
        "duebook.sources.table.BUCKET_BYTES", NUM_PAYMENTS * USER_AGENT_BYTES // 4
    )
    loader = FactLoader(lender, by_loan=True)
    loan_updates_df = make_source_df(
        spark, "loan_updates", [update(i, 1, f"L{i}") for i in range(200)]
    )
    with capture_metrics(spark) as metrics:
        loader.load(archive.where("line_no % 4 != 0"), "first")
    assert metrics.shuffled_bytes < NUM_PAYMENTS * USER_AGENT_BYTES / 4
    assert not loader.update_loans(loan_updates_df, "sold").latest().partitioning
    loader.load(archive.where("line_no % 4 = 0"), "second")
    change_log = Table(lender.state("fct_payments") / "changes")
    assert not change_log.latest().partitioning

    earlier_duplicate_df = make_source_df(
        spark, "raw_payments", [make_payment("P5", "L1", "2025-01-01")]
    )
    fact_table = loader.load(earlier_duplicate_df, "small")
    assert (
        change_log.latest().partitioning.buckets
        > 2
        < fact_table.latest().partitioning.buckets
    )
    staged_df = stage_payments(archive.union(earlier_duplicate_df))
    assert_tables_equal(
        fact_table.read(),
        build_payment_facts(staged_df, lender.read("dim_loans_current")),
    )


def test_anomaly_baselines_and_ranking_each_shuffle_once(spark, archive):
    payments_df = materialize(
        stage_payments(archive).selectExpr("*", "'auto' AS product_type")
    )
    with capture_metrics(spark) as metrics:
        assert compute_anomaly_scores(payments_df).count() == NUM_PAYMENTS + 1
    assert metrics.shuffled_records < 2.1 * NUM_PAYMENTS


def test_anomaly_scores_are_independent_of_hot_keys(spark, tmp_path, monkeypatch):
    choice = Random(0).choice
    dates = [
        None,
        *(f"2025-0{month}-{day}" for month in range(1, 10) for day in (10, 10, 11, 25)),
    ]
    events = [
        make_payment(
            f"P{i}" if i else None,
            choice([None, *(f"L{number}" for number in range(40))]),
            choice(dates),
            amount=choice([*["100"] * 9, "-100", "5000", None]),
            metadata=choice([*['{"source": "web"}'] * 9, None]),
        )
        for i in range(600)
    ]
    book = open_book(
        spark, write_dataset(tmp_path, raw_loans=[make_loan("L1")], raw_payments=events)
    )
    payments_df = materialize(book.payments_with("product_type", wide=True))
    hashes = [
        row[0]
        for row in payments_df.selectExpr("xxhash64(loan_id)").distinct().collect()
    ]

    def score_with_hot_keys(hot_key_hashes: dict) -> DataFrame:
        monkeypatch.setattr(
            HotKeys, "of", lambda _, keys: HotKeys(keys, hot_key_hashes)
        )
        return compute_anomaly_scores(payments_df)

    window_scores_df = score_with_hot_keys({})
    assert window_scores_df.select("main_reason").distinct().count() > 4
    assert_tables_equal(window_scores_df, score_with_hot_keys({2: hashes}))


def test_replay_splits_archive_into_batches_without_sorting(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(conf_key)
    events_df = make_source_df(
        session, "raw_payments", [make_payment(f"P{i}", "L1", None) for i in range(9)]
    )
    with capture_metrics(session) as metrics:
        replay = Replay.of_payments(events_df, Folder(session, str(tmp_path)))
    (write_plan,) = (plan for plan in metrics.plans if "WriteFiles" in plan)
    assert "Sort" not in write_plan and session.conf.get(conf_key, None) is None
    assert [session.read.parquet(batch.path).count() for batch in replay] == [3, 3, 3]


def test_backfill_shuffles_payments_only_to_partition_by_month(spark, lender, archive):
    facts_df = materialize(
        build_payment_facts(stage_payments(archive), lender.read("dim_loans"))
    )
    with capture_metrics(spark) as baseline_metrics:
        Table(lender.folder / "copy").replace(facts_df, BY_MONTH)
    loader = FactLoader(lender)
    with capture_metrics(spark) as start_metrics:
        loader.start(archive.where("line_no > 20"))
    with capture_metrics(spark) as backfill_metrics:
        table = loader.backfill(archive, date(2025, 1, 1), date(2025, 9, 1))
    assert (
        max(start_metrics.shuffled_bytes, backfill_metrics.shuffled_bytes)
        < 1.3 * baseline_metrics.shuffled_bytes
    )
    assert_tables_equal(table.read(), facts_df)
