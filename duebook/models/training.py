"""Model training, persistence, scoring and evaluation.

Examples have a ``split`` (``train``, ``holdout`` or anything else for rows that are only scored),
a ``label`` and an array of ``features``. Scoring always uses the reloaded model, which guarantees
that the saved model is the one that produced the scores.
"""

import uuid
from collections.abc import Mapping

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from duebook.operators.rows import create_literal_df
from duebook.sources.layout import Warehouse
from duebook.storage import materialize, temporary_folder

# Number of probability buckets, which bounds the size of the histogram used to compute ROC AUC.
PROBABILITY_STEPS = 10_000

QUALITY_SCHEMA = "table_name STRING, model_path STRING, metric STRING, value DOUBLE"


def with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def save_and_reload(warehouse: Warehouse, name: str, model: Model) -> tuple[Model, str]:
    """Save a model under a new path in the warehouse; return the reloaded model and its path."""
    path = (warehouse.folder / "models" / name / uuid.uuid4().hex).path
    model.write().session(warehouse.spark).save(path)
    return type(model).read().session(warehouse.spark).load(path), path


def record_model_metrics(
    warehouse: Warehouse,
    table_name: str,
    model_path: str | None,
    metrics: Mapping[str, float | None],
) -> None:
    """Append the holdout metrics of the latest version of a score table to ``model_quality``."""
    records = [
        {
            "table_name": table_name,
            "model_path": model_path,
            "metric": metric,
            "value": value,
        }
        for metric, value in metrics.items()
    ]
    metrics_df = create_literal_df(warehouse.spark, records, QUALITY_SCHEMA)
    version = warehouse.table(table_name).latest().version
    warehouse.table("model_quality").append(metrics_df, f"{table_name}-{version}")


def compute_classification_metrics(
    scored: DataFrame, probability_col: str
) -> dict[str, float | None]:
    """Compute the labelled row count, Brier score and ROC AUC."""
    histogram = scored.groupBy(floor(col(probability_col) * PROBABILITY_STEPS)).agg(
        expr("count_if(label = 1)"),
        expr("count_if(label = 0)"),
        F.sum((col(probability_col) - col("label")) ** 2),
    )
    positives = negatives = concordant_pairs = squared_error = 0
    for _, bucket_positives, bucket_negatives, bucket_error in sorted(
        histogram.collect()
    ):
        concordant_pairs += bucket_positives * (negatives + bucket_negatives / 2)
        positives = positives + bucket_positives
        negatives = negatives + bucket_negatives
        squared_error += bucket_error
    row_count = positives + negatives
    pair_count = positives * negatives
    return {
        "holdout_rows": row_count,
        "holdout_brier_score": squared_error / row_count if row_count else None,
        "holdout_auc": concordant_pairs / pair_count if pair_count else None,
    }


def publish_probabilities(
    warehouse: Warehouse, table_name: str, examples: DataFrame, probability_col: str
) -> DataFrame:
    """Fit a logistic regression on the train split, and write every row's score to ``table_name``.

    The ridge penalty is equivalent to a standard normal prior on each coefficient, so its effect
    shrinks as the dataset grows. If the train split lacks either class, no model is fitted and
    every row gets the mean training label.
    """
    with temporary_folder(warehouse.spark) as folder:
        examples = with_feature_vector(materialize(examples, folder))
        train = examples.where("split = 'train'")
        row_count, base_rate = train.selectExpr(
            "count(*)", "coalesce(avg(label), 0.5D)"
        ).first()
        scored, model_path = examples.withColumn(probability_col, lit(base_rate)), None
        if row_count and 0 < base_rate < 1:
            estimator = LogisticRegression(
                regParam=1 / row_count, standardization=False, tol=1e-4
            )
            model, model_path = save_and_reload(
                warehouse, table_name, estimator.fit(train)
            )
            scored = model.transform(examples).select(
                *examples.columns,
                vector_to_array("probability")[1].alias(probability_col),
            )
        warehouse.table(table_name).replace(
            scored.drop("features"), notes={"model": model_path}
        )
    scores = warehouse.read(table_name)
    holdout = scores.where("split = 'holdout'")
    record_model_metrics(
        warehouse,
        table_name,
        model_path,
        compute_classification_metrics(holdout, probability_col),
    )
    return scores
