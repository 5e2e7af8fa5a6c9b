"""Double charge detection and reversal matching.

Charges and reversals with the same loan and absolute amount form one chronological sequence.
Matches are found with running aggregates over that sequence, which avoids a self-join of payments.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from duebook.functions.timestamps import seconds_between
from duebook.operators.lookup import lookup_join
from duebook.operators.rows import nulls_last
from duebook.operators.sequences import (
    RunningAggregate,
    Sequences,
    max_before,
    min_after,
    sum_before,
)
from duebook.plans.book import open_book
from duebook.storage import materialize

DOUBLE_CHARGE_WINDOW = timedelta(minutes=10)
REVERSAL_WINDOW = timedelta(days=7)

SEQUENCE_KEYS = ("loan_id", "size")


def _select_charges_and_reversals(payments: DataFrame) -> DataFrame:
    transactions = payments.where(
        "loan_id != '' AND timestamp_utc IS NOT NULL AND amount != 0"
    )
    columns = ("payment_id", "loan_id", "amount", "timestamp_utc")
    return transactions.selectExpr(*columns, "abs(amount) AS size")


def _chronological_order() -> list[Column]:
    """Return the sort columns. Charges sort before reversals with the same timestamp."""
    return [col("timestamp_utc"), col("amount") < 0, *nulls_last("payment_id")]


def _previous_charge() -> RunningAggregate:
    charge = struct("timestamp_utc", *nulls_last("payment_id"))
    return max_before(when(col("amount") > 0, charge))


def find_double_charges(
    payments: DataFrame,
    charge_window: timedelta = DOUBLE_CHARGE_WINDOW,
    reversal_window: timedelta = REVERSAL_WINDOW,
) -> DataFrame:
    """Find charges within ``charge_window`` of a previous charge with the same loan and amount."""
    amount = col("amount")
    timestamp = col("timestamp_utc")
    sequences = Sequences.of(
        _select_charges_and_reversals(payments), SEQUENCE_KEYS, _chronological_order()
    ).with_running(
        previous=_previous_charge(),
        next_reversal=min_after(when(amount < 0, timestamp)),
    )
    previous_timestamp = col("previous.timestamp_utc")
    return sequences.rows.where(
        (amount > 0) & (timestamp - previous_timestamp <= charge_window)
    ).select(
        "payment_id",
        "loan_id",
        amount,
        timestamp,
        col("previous.payment_id").alias("previous_payment_id"),
        seconds_between(previous_timestamp, timestamp).alias("seconds_apart"),
        (col("next_reversal") - timestamp <= reversal_window)
        .eqNullSafe(True)
        .alias("reversed"),
    )


def match_reversals(payments: DataFrame) -> DataFrame:
    """Match each reversal to the latest preceding unmatched charge of the same absolute amount.

    Matching is LIFO. A running count of unreversed charges gives each transaction a ``depth``.
    Charges and reversals alternate at each depth, so every reversal follows its matching charge.
    """
    transactions = materialize(_select_charges_and_reversals(payments))
    is_reversal = col("amount") < 0
    reversal_keys = materialize(
        transactions.where(is_reversal).select(*SEQUENCE_KEYS).distinct()
    )
    candidates = lookup_join(transactions, reversal_keys, SEQUENCE_KEYS, "left_semi")
    candidates_with_depth = (
        Sequences.of(candidates, SEQUENCE_KEYS, _chronological_order())
        .with_running(standing=sum_before(when(is_reversal, -1).otherwise(1)))
        .rows.withColumn("depth", col("standing") - is_reversal.cast("int"))
    )
    return (
        Sequences.of(
            candidates_with_depth, [*SEQUENCE_KEYS, "depth"], _chronological_order()
        )
        .with_running(charge=_previous_charge())
        .rows.where(is_reversal)
        .selectExpr(
            "payment_id",
            "loan_id",
            "amount",
            "timestamp_utc",
            "charge IS NOT NULL AS matched",
            "charge.payment_id AS charge_payment_id",
            "charge.timestamp_utc AS charged_at",
        )
    )


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely double charges with different payment IDs, and whether they were reversed."""
    return find_double_charges(open_book(spark, data_dir).payments)


def reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reversal's original charge. Unmatched reversals refund money never received."""
    return match_reversals(open_book(spark, data_dir).payments)
