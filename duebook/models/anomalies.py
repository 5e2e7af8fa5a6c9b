"""Anomaly scoring of payments against a per-loan baseline.

Each loan's baseline is estimated from its own payments. A payment's *deviation* in each feature is
the log-likelihood ratio of a typical payment on that loan to this payment:

amount, spacing
    Distance of its amount, and of the days since the loan's previous charge, from the loan's
    median, scaled by half the interquartile range, under Student's t with two degrees of freedom.
    Quartiles are robust to the outliers being detected.
timing
    Its distance from the loan's mean day of the month, weighted by how regular the loan is.
direction, instrument, source
    How rare the value is relative to the loan's most frequent one. Direction distinguishes a
    reversal from a charge.

Deviations are not comparable across features, so each is converted to a *surprisal*: the negative
log of the share of all payments with a deviation at least as large. A pooled account with no
regular pattern, or a loan with one payment, has zero surprisal.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    datediff,
    expr,
    floor,
    greatest,
    lag,
    lit,
    log1p,
    posexplode,
    rint,
    struct,
    to_json,
    when,
)

from duebook.operators.hot_keys import HotKeys
from duebook.operators.lookup import lookup_join
from duebook.operators.ranking import with_rank
from duebook.operators.rows import nulls_last
from duebook.plans.book import open_book
from duebook.plans.staging import INSTRUMENT_COLUMNS
from duebook.plans.star import payment_date
from duebook.storage import materialize

# Flag a payment for review if it is at least as rare as one in this many.
REVIEW_ODDS_THRESHOLD = 1000

# Lower bounds on a loan's spread: about 5% in amount, 10% in spacing and two days in timing.
MIN_AMOUNT_SPREAD = 0.05
MIN_SPACING_SPREAD = 0.1
MIN_PHASE_VARIANCE = 0.15
# Deviations are bucketed in steps of 0.1, and those below 1 are treated as 0.
STEPS_PER_UNIT = 10

QUARTILES = "array(0.25D, 0.5D, 0.75D)"

CATEGORICAL_FEATURES = ("direction", "instrument", "source")
ANOMALY_FEATURES = ("amount", "spacing", "timing", *CATEGORICAL_FEATURES)
OUTPUT_COLUMNS = ("payment_id", "loan_id", "product_type", "timestamp_utc", "amount")


def _extract_features(payments: DataFrame) -> DataFrame:
    """Derive the per-payment features used to estimate baselines.

    ``size`` is the log amount rounded to steps of one percent, so a loan's exact quartiles need
    only a small histogram. Instrument and source are JSON-encoded so that null is its own category.
    """
    is_reversal = expr("(amount < 0) IS TRUE")
    return payments.select(
        *OUTPUT_COLUMNS,
        expr("rint(log1p(abs(amount)) * 100) / 100 AS size"),
        expr("2 * pi() * day(timestamp_utc) / 31 AS phase"),
        when(~is_reversal, payment_date()).alias("charged_on"),
        is_reversal.alias("direction"),
        to_json(array(*INSTRUMENT_COLUMNS)).alias("instrument"),
        to_json(array("source")).alias("source"),
    )


def _chronological_sort_key() -> Column:
    return struct("timestamp_utc", *nulls_last("payment_id"))


def _compute_charge_intervals(features: DataFrame) -> DataFrame:
    """Compute ``first_charge``, ``pause`` and the loan's interval quartiles per loan and day.

    ``pause`` is log1p of the days since the previous charge, so it is 0 for later same-day charges.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("charged_on")
    daily_charges = (
        features.dropna(subset=["loan_id", "charged_on"])
        .groupBy("loan_id", "charged_on")
        .agg(
            F.min(_chronological_sort_key()).alias("first_charge"),
            expr("count(*) - 1 AS further"),
        )
        .withColumn(
            "pause", log1p(datediff("charged_on", lag("charged_on").over(loan_window)))
        )
    )
    interval_quartiles = (
        daily_charges.selectExpr(
            "loan_id", "stack(2, pause, 1L, 0D, further) AS (pause, charges)"
        )
        .groupBy("loan_id")
        .agg(expr(f"percentile(pause, {QUARTILES}, charges) AS usual_pauses"))
    )
    return daily_charges.drop("further").join(interval_quartiles, "loan_id")


def _baseline_aggregates(over_clause: str = "") -> list[Column]:
    """Build the amount and day-of-month baseline aggregates, windowed by any ``over_clause``."""
    mean_vector = f"avg(sin(phase)) {over_clause}, avg(cos(phase)) {over_clause}"
    return [
        expr(f"percentile(size, {QUARTILES}) {over_clause} AS usual_sizes"),
        expr(f"atan2({mean_vector}) AS usual_phase"),
        expr(f"hypot({mean_vector}) AS regularity"),
    ]


def _compute_baselines(features: DataFrame) -> DataFrame:
    """Compute category counts and loan baselines per loan and ``CATEGORICAL_FEATURES`` values."""
    loan_stats = features.groupBy("loan_id").agg(*_baseline_aggregates())
    combinations = baselines = materialize(
        features.groupBy("loan_id", *CATEGORICAL_FEATURES).count()
    )
    for name in CATEGORICAL_FEATURES:
        value_counts = combinations.groupBy("loan_id", name).agg(
            expr(f"sum(count) AS {name}_uses")
        )
        max_counts = value_counts.groupBy("loan_id").agg(
            expr(f"max({name}_uses) AS {name}_most")
        )
        baselines = lookup_join(
            baselines, value_counts, ["loan_id", name], "inner", key_source=combinations
        )
        loan_stats = loan_stats.join(max_counts, "loan_id")
    return lookup_join(
        baselines, loan_stats, ["loan_id"], "inner", key_source=combinations
    )


def _with_baselines_by_join(features: DataFrame) -> DataFrame:
    """Add ``pause`` and the loan baselines using skew-aware joins, for loans of any size."""
    df = lookup_join(
        features, _compute_baselines(features), ["loan_id", *CATEGORICAL_FEATURES]
    )
    df = lookup_join(
        df,
        _compute_charge_intervals(features),
        ["loan_id", "charged_on"],
        "left",
        features,
    )
    is_first = _chronological_sort_key() == col("first_charge")
    return df.withColumn("pause", when(is_first, col("pause")).otherwise(0.0))


def _with_baselines_by_window(features: DataFrame) -> DataFrame:
    """Add ``pause`` and the loan baselines in one shuffle, for loans that fit in a single task."""
    over_loan = "OVER (PARTITION BY loan_id)"
    charge_date = col("charged_on")
    loan_window = Window.partitionBy("loan_id").orderBy(
        "timestamp_utc", asc_nulls_last("payment_id")
    )
    prev_charge_date = F.max(charge_date).over(
        loan_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    df = features.select(
        "*",
        log1p(datediff(charge_date, prev_charge_date)).alias("pause"),
        *(
            expr(f"count(*) OVER (PARTITION BY loan_id, {name}) AS {name}_uses")
            for name in CATEGORICAL_FEATURES
        ),
    )
    interval_quartiles = expr(f"percentile(pause, {QUARTILES}) {over_loan}")
    return df.select(
        "*",
        *_baseline_aggregates(over_loan),
        when(charge_date.isNotNull(), interval_quartiles).alias("usual_pauses"),
        *(
            expr(f"max({name}_uses) {over_loan} AS {name}_most")
            for name in CATEGORICAL_FEATURES
        ),
    )


def _deviation_columns() -> dict[str, Column]:
    """Return each feature's deviation as an integer bucket."""

    def student_t_deviation(
        value: Column, quartiles: Column, min_spread: float
    ) -> Column:
        spread = greatest((quartiles[2] - quartiles[0]) / 2, lit(min_spread))
        return 1.5 * log1p(((value - quartiles[1]) / spread) ** 2 / 2)

    concentration = (
        f"2 * regularity / greatest(1 - pow(regularity, 2), {MIN_PHASE_VARIANCE}D)"
    )
    deviations = {
        "amount": student_t_deviation(
            col("size"), col("usual_sizes"), MIN_AMOUNT_SPREAD
        ),
        "spacing": student_t_deviation(
            col("pause"), col("usual_pauses"), MIN_SPACING_SPREAD
        ),
        "timing": expr(
            f"log1p(pow({concentration}, 2) * (1 - cos(phase - usual_phase)) / 2)"
        ),
        **{
            name: expr(f"ln({name}_most / {name}_uses)")
            for name in CATEGORICAL_FEATURES
        },
    }
    return {
        feature: when(value >= 1, floor(value * STEPS_PER_UNIT))
        .otherwise(0)
        .cast("int")
        for feature, value in deviations.items()
    }


def _compute_deviations(features: DataFrame) -> DataFrame:
    """Return each payment's ``OUTPUT_COLUMNS`` and a ``departures`` array of its deviations."""
    hot_keys = HotKeys.of(features, ["loan_id"])
    has_loan = col("loan_id").isNotNull()
    columns = *OUTPUT_COLUMNS, array(*_deviation_columns().values()).alias("departures")
    df = _with_baselines_by_window(features.where(has_loan & ~hot_keys.is_hot)).select(
        *columns
    )
    if hot_keys:
        hot_key_rows = materialize(features.where(has_loan & hot_keys.is_hot))
        df = df.union(_with_baselines_by_join(hot_key_rows).select(*columns))
    return df.union(
        features.where(~has_loan).select(
            *OUTPUT_COLUMNS, lit([0] * len(ANOMALY_FEATURES))
        )
    )


def _compute_surprisals(deviations: DataFrame) -> dict[str, Column]:
    """Build a surprisal column per feature from the empirical distribution of its deviations.

    A deviation is the log of a ratio of counts or doubles, so there are only on the order of a
    hundred buckets to collect.
    """
    buckets = deviations.select(posexplode("departures").alias("aspect", "step"))
    histograms = [{} for _ in ANOMALY_FEATURES]
    for feature_index, bucket, count in (
        buckets.groupBy("aspect", "step").count().collect()
    ):
        histograms[feature_index][bucket] = count

    def build_surprisal_lookup(histogram: dict[int, int]) -> Column:
        total = tail_count = sum(histogram.values())
        surprisals = ["0D"]
        for bucket in range(max(histogram, default=0)):
            tail_count -= histogram.get(bucket, 0)
            surprisals.append(f"{math.log(total / tail_count):.3f}D")
        return expr(f"array({', '.join(surprisals)})")

    return {
        f"{feature}_surprise": build_surprisal_lookup(histograms[i])[
            col("departures")[i]
        ]
        for i, feature in enumerate(ANOMALY_FEATURES)
    }


def compute_anomaly_scores(payments: DataFrame) -> DataFrame:
    """Score payments and rank them for review. The input must include ``product_type``.

    ``anomaly_score`` is the sum of the surprisals and ``main_reason`` names the feature with the
    largest. Payments without a loan id have no baseline and score 0.
    """
    features = materialize(_extract_features(payments))
    deviations = materialize(_compute_deviations(features))

    surprisals = _compute_surprisals(deviations)
    score = col("anomaly_score")
    top_feature = greatest(
        *(
            struct(
                col(f"{feature}_surprise").alias("surprise"),
                lit(feature).alias("aspect"),
            )
            for feature in ANOMALY_FEATURES
        )
    )
    scored = (
        deviations.withColumns(surprisals)
        .withColumn("anomaly_score", rint(sum(map(col, surprisals)) * 1000) / 1000)
        .select(
            *OUTPUT_COLUMNS,
            *surprisals,
            score,
            when(score > 0, top_feature["aspect"]).alias("main_reason"),
            (score >= math.log(REVIEW_ODDS_THRESHOLD)).alias("needs_review"),
        )
    )
    return with_rank(
        scored, [score.desc(), asc_nulls_last("payment_id")], "review_rank"
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all payments, orphans included, by their deviation from their loan's baseline."""
    return compute_anomaly_scores(
        open_book(spark, data_dir).payments_with("product_type", wide=True)
    )
