"""Test the models for holdout performance, data leakage and robustness to bad input."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from duebook.models.anomalies import payment_anomaly_scores
from duebook.models.pricing import interest_rate_model
from duebook.models.risk import (
    default_risk_scores,
    build_gap_examples,
    next_gap_risk_scores,
)
from duebook.models.segments import borrower_segments
from duebook.plans.delinquency import compute_payment_gaps
from duebook.plans.staging import stage_loans, stage_payments
from tests.books import (
    make_borrower_json,
    make_card_json,
    make_loan,
    make_payment,
    make_source_df,
    write_dataset,
)
from tests.compare import collect_columns, run_reference_sql

MODELS = (
    default_risk_scores,
    next_gap_risk_scores,
    interest_rate_model,
    borrower_segments,
    payment_anomaly_scores,
)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(labels) - num_positives)


@pytest.fixture(scope="module")
def loans(large_book) -> pd.DataFrame:
    return (
        run_reference_sql("dim_loans", large_book)
        .to_pandas()
        .drop(columns="interest_rate")
    )


@pytest.mark.parametrize(
    "job, probability",
    [
        (default_risk_scores, "default_probability"),
        (next_gap_risk_scores, "gap_probability"),
    ],
)
def test_risk_scores_are_calibrated_and_meet_credit_score_auc_baseline(
    spark, large_book, loans, warehouse, job, probability
):
    scores = to_pandas(job(spark, large_book, warehouse.folder.path)).merge(loans)
    train, holdout = (scores[scores.split == name] for name in ("train", "holdout"))
    assert scores[probability].between(0, 1).all()
    assert train[probability].mean() == pytest.approx(train.label.mean(), abs=0.005)
    credit_scored = holdout.dropna(subset="credit_score")
    baseline_auc = compute_auc(-credit_scored.credit_score, credit_scored.label)
    assert (
        compute_auc(credit_scored[probability], credit_scored.label)
        > baseline_auc - 0.02
    )

    stored_metrics = dict(
        collect_columns(warehouse.read("model_quality"), "metric", "value")
    )
    holdout_auc = compute_auc(holdout[probability], holdout.label)
    assert stored_metrics["holdout_auc"] == pytest.approx(holdout_auc, abs=0.002)


def test_holdout_labels_do_not_affect_predictions(spark, tmp_path):
    def predict_probabilities(holdout_status: str) -> list[float]:
        statuses = {
            "2023-05-01": ["default", "closed"] * 3,
            "2024-01-01": [holdout_status] * 6,
        }
        records = [
            make_loan(
                f"{day} {i}",
                origination_date=day,
                status=status,
                borrower_info=make_borrower_json(credit_score=600 + 30 * i),
            )
            for day in statuses
            for i, status in enumerate(statuses[day])
        ]
        data_dir = write_dataset(tmp_path / holdout_status, raw_loans=records)
        scores = collect_columns(
            default_risk_scores(spark, data_dir), "loan_id", "default_probability"
        )
        return [probability for _, probability in scores]

    assert predict_probabilities("default") == pytest.approx(
        predict_probabilities("active")
    )


def test_gap_features_do_not_leak_future_data(spark):
    future_dates = {"L1": ["2025-06-01", "2025-07-01"], "L2": ["2025-12-01"]}
    events = [
        make_payment(f"{loan_id} {i}", loan_id, day)
        for loan_id in future_dates
        for i, day in enumerate(["2025-02-01", "2025-05-01", *future_dates[loan_id]])
    ]
    gaps_df = compute_payment_gaps(
        stage_payments(make_source_df(spark, "raw_payments", events))
    )
    loans_df = stage_loans(
        make_source_df(
            spark, "raw_loans", [make_loan("L1"), make_loan("L2", status="default")]
        )
    )
    examples = {
        row.payment_id: row for row in build_gap_examples(gaps_df, loans_df).collect()
    }
    assert (examples["L1 2"].label, examples["L2 2"].label) == (0, 1)
    assert (
        examples["L1 2"].features
        == examples["L2 2"].features
        != examples["L1 1"].features
    )


@pytest.mark.parametrize("day, expected", [("2023-12-31", 1.0), ("2024-01-01", 0.5)])
def test_default_risk_falls_back_to_train_mean_without_both_classes(
    spark, tmp_path, day, expected
):
    records = [
        make_loan("L1", status="default", origination_date=day),
        make_loan("L2", status="Active"),
    ]
    scores_df = default_risk_scores(spark, write_dataset(tmp_path, raw_loans=records))
    assert collect_columns(scores_df, "label", "default_probability") == [
        (1, expected),
        (None, expected),
    ]


def test_rate_model_outperforms_product_and_credit_band_baseline(
    spark, large_book, loans
):
    predictions = to_pandas(interest_rate_model(spark, large_book)).merge(loans)
    credit_band = np.digitize(
        predictions.credit_score.fillna(-1e9), [-1e8, 580, 670, 740]
    )
    train_rates = predictions.interest_rate.where(predictions.split == "train")
    baseline_rates = (
        train_rates.groupby([predictions.product_type, credit_band])
        .transform("mean")
        .fillna(train_rates.mean())
    )
    is_holdout = predictions.split == "holdout"
    assert is_holdout.equals(
        predictions.origination_date.map(lambda dt: dt.day % 5 == 0)
    )
    assert np.allclose(
        predictions.rate_gap, predictions.interest_rate - predictions.predicted_rate
    )
    baseline_mae = (predictions.interest_rate - baseline_rates)[is_holdout].abs().mean()
    assert predictions.rate_gap[is_holdout].abs().mean() < baseline_mae


@pytest.mark.parametrize("book", ["small_book", "large_book", "awkward_book"])
def test_customers_are_assigned_to_nearest_segment_centroid(
    request, spark, warehouse, book
):
    customers = to_pandas(
        borrower_segments(spark, request.getfixturevalue(book), warehouse.folder.path)
    )
    features = customers[["credit_score", "years_employed"]].assign(
        income=np.log(customers.annual_income)
    )
    standardized = (features - features.mean()) / features.std(ddof=0).where(
        features.nunique() > 1, np.inf
    )
    centroids = standardized.groupby(customers.segment).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.credit_score.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    stored_counts = collect_columns(
        warehouse.read("borrower_segment_profiles"), "segment", "customers"
    )
    assert dict(stored_counts) == customers.segment.value_counts().to_dict()


def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, tmp_path):
    records = [
        make_loan(
            f"L{i}",
            customer_id=f"C{i}",
            borrower_info=make_borrower_json(credit_score=score),
        )
        for i, score in enumerate([800, 500, 800, 851])
    ]
    segments_df = borrower_segments(spark, write_dataset(tmp_path, raw_loans=records))
    assert collect_columns(segments_df, "customer_id", "segment") == [
        ("C0", 1),
        ("C1", 0),
        ("C2", 1),
    ]


def test_injected_anomalies_rank_first_in_review_queue(spark, tmp_path):
    payment_dates = [
        str(date(year, month, 15)) for year in (2023, 2024) for month in range(1, 13)
    ]
    normal_payments = [
        make_payment(f"L{i} {day}", f"L{i}", day)
        for i in range(130)
        for day in payment_dates
    ]
    anomalies = [
        make_payment("amount", "L1", "2025-01-15", amount="10000"),
        make_payment("direction", "L2", "2025-01-15", amount="-100"),
        make_payment("timing", "L3", "2025-01-22"),
        make_payment(
            "instrument", "L4", "2025-01-15", payment_method=make_card_json("0211")
        ),
        make_payment("source", "L5", "2025-01-15", metadata=None),
        make_payment("spacing doubled", "L6", "2024-12-15T12:01:00Z"),
        make_payment("spacing after silence", "L7", "2025-12-15"),
    ]
    incomplete_payments = [
        make_payment("only", "L", None, amount=None),
        make_payment("stray", None, None),
    ]
    events = [
        {**event, "payment_method": event["payment_method"].replace("0042", "1111")}
        for event in (*normal_payments, *anomalies, *incomplete_payments)
    ]
    data_dir = write_dataset(
        tmp_path, raw_loans=[make_loan("L1"), make_loan("L2")], raw_payments=events
    )
    queue = to_pandas(payment_anomaly_scores(spark, data_dir)).sort_values(
        "review_rank"
    )
    assert list(queue.review_rank) == list(range(1, len(events) + 1))
    top_ranked = queue[: len(anomalies)]
    remaining = queue[len(anomalies) :]
    assert list(top_ranked.main_reason) == [
        payment_id.split()[0] for payment_id in top_ranked.payment_id
    ]
    assert top_ranked.needs_review.all() and remaining.anomaly_score.max() == 0


@pytest.mark.parametrize("job", MODELS)
def test_edge_case_records_get_finite_scores(unbroadcast, awkward_book, job):
    scores = to_pandas(job(unbroadcast, awkward_book).drop("label", "amount"))
    assert len(scores) and np.isfinite(scores.select_dtypes("number")).all(axis=None)


@pytest.mark.parametrize("job", MODELS)
def test_empty_dataset_returns_no_scores(spark, empty_book, job):
    assert job(spark, empty_book).isEmpty()
