"""Streaming jobs that incrementally update the staged payments and the payment fact table."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from duebook.plans.book import open_book
from duebook.plans.staging import PAYMENT_COLUMNS
from duebook.session import run_in_parallel
from duebook.sources.files import parse_payment_lines
from duebook.sources.layout import Warehouse
from duebook.sources.lines import ORIGIN_COLUMNS, number_lines
from duebook.sources.replay import Replay, seed_table
from duebook.sources.schemas import read_source
from duebook.streaming.feeds import FeedJob, line_feed, table_feed
from duebook.warehouse.changes import ChangeLog
from duebook.warehouse.facts import FACT_TABLE, FactLoader, merge_payments


class PaymentFileSink(FeedJob):
    """Load JSON Lines files from ``line_feed`` into a raw table and the staged payments.

    Files are ordered by path, regardless of which micro-batch they arrive in.
    """

    table_name = "stg_payments_by_month"
    reads_loans = False

    def apply(self, rows: DataFrame, batch: str) -> None:
        raw_table = self.warehouse.table("raw_payment_feed")
        if not raw_table.has_loaded(batch):
            with number_lines(rows) as lines:
                lines_df = lines.rows.withColumn("line_no", struct(*ORIGIN_COLUMNS))
                validated = parse_payment_lines(lines_df)
                self.warehouse.store_screened("raw_payment_feed", validated, batch)
        changes = ChangeLog(self.state, PAYMENT_COLUMNS).record(
            raw_table.read_last_batch(), batch
        )
        merge_payments(self.table, changes.added, changes.withdrawn, batch)


def union_feeds(payments: DataFrame, loan_updates: DataFrame) -> DataFrame:
    """Union both streams so that the fact table has a single writer and a single checkpoint."""
    return payments.selectExpr("struct(*) AS payment").unionByName(
        loan_updates.selectExpr("struct(*) AS loan"), allowMissingColumns=True
    )


class PaymentFactSink(FeedJob):
    """Load the ``union_feeds`` stream into ``dim_loans_current`` and ``fct_payments``.

    A payment is written immediately, even if its loan has not arrived. When a loan arrives or is
    reassigned, its existing payments are updated. Payments are bucketed by loan, so only the
    affected buckets are read and rewritten.
    """

    table_name = FACT_TABLE

    def apply(self, rows: DataFrame, batch: str) -> None:
        payments = rows.where("payment IS NOT NULL").select("payment.*")
        updates = rows.where("loan IS NOT NULL").select("loan.*")
        FactLoader(self.warehouse, by_loan=True).load(payments, batch, updates)


def stream_payment_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the archived payment file into the staged payments, restarting for each delivery."""
    warehouse = Warehouse.at(spark, output)
    archive = read_source(spark, data_dir, "payment_json_lines")
    replay = Replay.of_lines(archive, warehouse.replay(PaymentFileSink.table_name))
    for _ in replay:
        PaymentFileSink(warehouse).catch_up(line_feed(spark, replay.landing.path))
    return warehouse.read(PaymentFileSink.table_name)


def stream_fct_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the archived payments and loan updates together into the fact table."""
    book = open_book(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    archived_updates = read_source(spark, data_dir, "loan_updates")
    folder = warehouse.replay(PaymentFactSink.table_name)
    payment_replay, update_replay, _ = run_in_parallel(
        spark,
        [
            lambda: Replay.of_payments(book.raw_payments, folder / "payments"),
            lambda: Replay.of_updates(archived_updates, folder / "loans"),
            lambda: seed_table(warehouse.table("dim_loans"), book.loans),
        ],
    )
    feed = union_feeds(
        table_feed(spark, payment_replay.landing.path),
        table_feed(spark, update_replay.landing.path, "loan_updates"),
    )
    for _ in zip_longest(payment_replay, update_replay):
        PaymentFactSink(warehouse).catch_up(feed)
    return warehouse.read(PaymentFactSink.table_name)
