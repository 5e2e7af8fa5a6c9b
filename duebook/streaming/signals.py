"""Streaming jobs that compute per-loan signals: delinquency flags and event bursts.

A late event can clear a flag or merge two bursts, so each batch recomputes the affected rows and
leaves the rest unchanged. Job state is bucketed by loan and Bloom-filtered on the batch's keys
before any shuffle. Events are pre-aggregated by day or time slot before being partitioned by loan,
so the rows per loan are bounded by the time range rather than the event count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, floor, lag, lit, when

from duebook.functions.text import is_non_empty
from duebook.operators.lookup import lookup_join, prune_dimension
from duebook.operators.sieve import apply_bloom_filter
from duebook.plans.delinquency import FLAG_COLUMNS, flag_delinquent_loans
from duebook.plans.staging import with_timestamp_utc
from duebook.plans.star import payment_date
from duebook.sources.table import Table
from duebook.storage import materialize, temporary_folder
from duebook.streaming.feeds import FeedJob, replay_payments
from duebook.warehouse.changes import ChangeLog

BURST_GAP = timedelta(minutes=30)
MIN_BURST_EVENTS = 3

SLOT_KEYS = ("loan_id", "slot")


def compute_net_activity(days: DataFrame, loan_ids: DataFrame) -> DataFrame:
    """Compute ``aggregate_payment_activity`` for ``loan_ids`` from daily count deltas ``n``."""
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("loan_id").orderBy("day"))
    )
    return (
        days.groupBy("loan_id", "day")
        .agg(expr("sum(n) AS n"))
        .where("n > 0")
        .join(loan_ids, "loan_id", "left_semi")
        .withColumn("gap", gap_days)
        .groupBy("loan_id")
        .agg(
            expr("sum(n) AS payments"),
            expr("sum(if(day IS NULL, 0, n)) AS timed"),
            expr("max(gap) AS longest"),
        )
        .withColumn("max_gap_days", expr("if(timed >= 2, zeroifnull(longest), NULL)"))
    )


class DelinquencyFlags(FeedJob):
    """Maintain the longest payment gap and the delinquency flag for each reportable loan."""

    table_name = "delinquency_flags"

    def apply(self, rows: DataFrame, batch: str) -> None:
        daily_deltas = Table(self.state / "days")
        if not daily_deltas.has_loaded(batch):
            changes = (
                ChangeLog(self.state)
                .record(rows, batch)
                .signed.dropna(subset="loan_id")
            )
            per_day = changes.groupBy("loan_id", payment_date().alias("day"))
            daily_deltas.tidy("loan_id").append(
                per_day.agg(expr("sum(sign) AS n")), batch
            )
        affected_ids = daily_deltas.read_last_batch().select("loan_id").distinct()
        loans = prune_dimension(
            affected_ids, self.warehouse.read("dim_loans"), ["loan_id"]
        )
        activity = compute_net_activity(
            daily_deltas.read_around(affected_ids), affected_ids
        )
        flags = flag_delinquent_loans(loans, activity).select(*FLAG_COLUMNS)
        self.table.tidy("loan_id").merge(flags, affected_ids, ["loan_id"], batch)


def get_timestamped_events(raw_payments: DataFrame) -> DataFrame:
    """Return events with a loan ID and a valid timestamp, each assigned to a time ``slot``.

    Slots are ``BURST_GAP`` long, so a loan's events in one slot are never split across bursts.
    """
    elapsed_seconds = expr("CAST(timestamp_utc - TIMESTAMP_NTZ '0001-01-01' AS BIGINT)")
    return (
        with_timestamp_utc(raw_payments.where(is_non_empty(col("loan_id"))))
        .where("timestamp_utc IS NOT NULL")
        .select(
            "loan_id",
            floor(elapsed_seconds / BURST_GAP.total_seconds()).alias("slot"),
            "payment_id",
            "timestamp_utc",
        )
    )


def find_candidate_slots(new_slots: DataFrame, bursts: DataFrame) -> DataFrame:
    """Return every slot whose events could belong to the same burst as a new event.

    Such events are either in one of the existing ``bursts`` near a new event, or in a sequence of
    fewer than ``MIN_BURST_EVENTS`` events, which spans at most ``MIN_BURST_EVENTS - 1`` slots.
    """
    radius = MIN_BURST_EVENTS - 1
    nearby_slots = new_slots.selectExpr(
        "loan_id", f"explode(sequence(slot - {radius}, slot + {radius}))"
    )
    exploded_slots = expr("explode(sequence(slot, last_slot))")
    nearby_bursts = apply_bloom_filter(
        bursts.withColumn("inside", exploded_slots), ["loan_id", "inside"], nearby_slots
    )
    burst_slots = (
        nearby_bursts.select(*SLOT_KEYS, "last_slot")
        .distinct()
        .select("loan_id", exploded_slots)
    )
    return nearby_slots.union(burst_slots).toDF(*SLOT_KEYS)


def find_changed_burst_slots(events: DataFrame, batch: str) -> DataFrame:
    """Return the slots and ``burst_start`` of each burst containing an event from ``batch``."""
    is_new = col("batch") == batch
    loan_window = Window.partitionBy("loan_id").orderBy("slot")
    burst_window = Window.partitionBy("loan_id", "burst_start")
    is_within_gap = (
        col("first") - lag("last").over(loan_window) <= BURST_GAP
    ).eqNullSafe(True)
    is_changed_burst = F.max("has_new").over(burst_window) & (
        F.sum("n").over(burst_window) >= MIN_BURST_EVENTS
    )
    return (
        events.groupBy(*SLOT_KEYS)
        .agg(
            expr("min(timestamp_utc) AS first"),
            expr("max(timestamp_utc) AS last"),
            expr("count(*) AS n"),
            F.max(is_new).alias("has_new"),
        )
        .withColumn("opens_at", when(~is_within_gap, col("first")))
        .withColumn("burst_start", F.max("opens_at").over(loan_window))
        .withColumn("changed", is_changed_burst)
        .where("changed")
        .select(*SLOT_KEYS, "burst_start")
    )


def summarize_bursts(events: DataFrame, burst_slots: DataFrame) -> DataFrame:
    """Return one row per burst in ``burst_slots``, with its first ``slot`` and ``last_slot``."""
    return (
        lookup_join(events, burst_slots, SLOT_KEYS, "inner")
        .groupBy("loan_id", "burst_start")
        .agg(
            expr("max(timestamp_utc) AS burst_end"),
            expr("count(*) AS event_count"),
            expr("count(DISTINCT payment_id) AS distinct_payments"),
            expr("min(slot) AS slot"),
            expr("max(slot) AS last_slot"),
        )
    )


class PaymentBursts(FeedJob):
    """Detect per-loan bursts, such as retry storms, with at most ``BURST_GAP`` between events.

    Duplicate events are counted. Bursts can only grow or merge, so an existing burst is stale if
    and only if it starts in a slot of a changed burst.
    """

    table_name = "payment_bursts"
    reads_loans = False

    def apply(self, rows: DataFrame, batch: str) -> None:
        event_log = Table(self.state / "events")
        if not event_log.has_loaded(batch):
            event_log.tidy("loan_id").append(
                get_timestamped_events(rows).withColumn("batch", lit(batch)), batch
            )
        events = event_log.read_last_batch()
        with temporary_folder(self.warehouse.spark) as folder:
            if self.table.tidy("loan_id").exists():
                new_slots = events.select(*SLOT_KEYS)
                existing_bursts = self.table.read(self.table.partitions_of(new_slots))
                candidate_events = event_log.read_around(
                    find_candidate_slots(new_slots, existing_bursts)
                )
                events = materialize(candidate_events, folder / "events")
            changed_slots = materialize(
                find_changed_burst_slots(events, batch), folder / "slots"
            )
            bursts = summarize_bursts(events, changed_slots)
            self.table.merge(bursts, changed_slots, SLOT_KEYS, batch)


def stream_delinquency_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the payment archive into delinquency flags. Late-arriving payments can clear them."""
    return replay_payments(spark, data_dir, output, DelinquencyFlags)


def stream_payment_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the payment archive into bursts of three or more closely spaced events on a loan."""
    return replay_payments(spark, data_dir, output, PaymentBursts).drop(
        "slot", "last_slot"
    )
