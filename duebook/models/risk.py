"""Credit risk models: the probability of default, and of a long gap before the next payment.

Both models are evaluated on an out-of-time holdout, to match how they would be used.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count_if, datediff, expr, lag, to_date, when

from duebook.models.features import (
    BACKGROUND_FEATURES,
    CREDIT_SCORE,
    INTEREST_RATE,
    ORIGINATION_COLUMNS,
    feature_array,
    indicator,
    log_scaled,
    scaled,
    weighted,
)
from duebook.models.training import publish_probabilities
from duebook.operators.lookup import lookup_join
from duebook.plans.book import open_book
from duebook.plans.delinquency import MAX_GAP_DAYS, compute_payment_gaps, is_reportable
from duebook.plans.star import payment_date
from duebook.sources.layout import Warehouse
from duebook.storage import materialize

DEFAULT_HOLDOUT_FROM = date(2024, 1, 1)
GAP_HOLDOUT_FROM = date(2025, 1, 1)

# The credit score is a known predictor, so the other features are regularized more strongly.
ORIGINATION_FEATURES = (
    *weighted([CREDIT_SCORE], 2.0),
    *weighted([INTEREST_RATE, *BACKGROUND_FEATURES], 0.1),
)

PAYMENT_HISTORY_FEATURES = (
    indicator("last_gap IS NULL"),
    log_scaled("last_gap", 1, 30, 365),
    log_scaled("mean_gap", 1, 30, 365),
    scaled("long_gaps", 0, 0, 4, unit=1),
    scaled("datediff(prev_day, origination_date)", 0, 365, 1825, unit=365),
)


def build_default_examples(
    loans: DataFrame, holdout_from: date = DEFAULT_HOLDOUT_FROM
) -> DataFrame:
    """Build one example per loan, labelled 1 on default. Unknown statuses are ``unlabeled``."""
    label = """CASE WHEN status IN ('default', 'charged_off') THEN 1
                    WHEN status IN ('active', 'closed') THEN 0 END"""
    split = (
        when(col("label").isNull(), "unlabeled")
        .when(col("origination_date") < holdout_from, "train")
        .otherwise("holdout")
    )
    return loans.withColumn("label", expr(label)).select(
        "loan_id", split.alias("split"), "label", feature_array(ORIGINATION_FEATURES)
    )


def _aggregate_gap_history(gaps: DataFrame) -> DataFrame:
    """Aggregate each loan's completed payment gaps as of each gap start date."""
    start_dates = gaps.select("loan_id", "prev_day").distinct()
    history_window = Window.partitionBy("loan_id").orderBy("prev_day")
    last_gap = datediff("prev_day", lag("prev_day").over(history_window))
    return start_dates.withColumn("last_gap", last_gap).withColumns(
        {
            "mean_gap": avg("last_gap").over(history_window),
            "long_gaps": count_if(col("last_gap") > MAX_GAP_DAYS).over(history_window),
        }
    )


def build_gap_examples(
    gaps: DataFrame, loans: DataFrame, holdout_from: date = GAP_HOLDOUT_FROM
) -> DataFrame:
    """Build one example per gap between timestamped payments, with features as of its start."""
    gaps = materialize(
        gaps.where("days_since_prev IS NOT NULL").select(
            "payment_id",
            "loan_id",
            to_date("prev_payment").alias("prev_day"),
            when(payment_date() < holdout_from, "train")
            .otherwise("holdout")
            .alias("split"),
            (col("days_since_prev") > MAX_GAP_DAYS).cast("int").alias("label"),
        )
    )
    loan_history = _aggregate_gap_history(gaps).join(
        loans.select("loan_id", *ORIGINATION_COLUMNS), "loan_id"
    )
    features = feature_array(
        [*ORIGINATION_FEATURES, *weighted(PAYMENT_HISTORY_FEATURES, 0.5)]
    )
    enriched_gaps = lookup_join(
        gaps, materialize(loan_history), ["loan_id", "prev_day"], "inner"
    )
    return enriched_gaps.select("payment_id", "loan_id", "split", "label", features)


def default_risk_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a probability of default model on origination features, and score every loan."""
    examples = build_default_examples(open_book(spark, data_dir).loans)
    warehouse = Warehouse.at(spark, output)
    return publish_probabilities(
        warehouse, "default_risk_scores", examples, "default_probability"
    )


def next_gap_risk_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict, at each payment, the probability that the next one is more than 60 days later."""
    book = open_book(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    loans = materialize(book.loans.where(is_reportable()))
    gaps = compute_payment_gaps(
        book.payments_on(loans).select("payment_id", "loan_id", "timestamp_utc")
    )
    examples = build_gap_examples(gaps, loans)
    return publish_probabilities(
        warehouse, "next_gap_risk_scores", examples, "gap_probability"
    )
