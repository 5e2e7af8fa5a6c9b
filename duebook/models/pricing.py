"""Interest rate regression: each loan's predicted rate and its residual, the rate gap."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, expr, when

from duebook.models.features import (
    BACKGROUND_FEATURES,
    CREDIT_SCORE,
    ORIGINATION_COLUMNS,
    feature_array,
    one_hot,
    weighted,
)
from duebook.models.training import (
    record_model_metrics,
    save_and_reload,
    with_feature_vector,
)
from duebook.plans.book import open_book
from duebook.plans.delinquency import CREDIT_BANDS, credit_band
from duebook.sources.layout import Warehouse
from duebook.sources.schemas import PRODUCT_TYPES
from duebook.storage import materialize, temporary_folder

TABLE = "interest_rate_gaps"

# Rates follow the market, so holdout loans are drawn from the whole period rather than its end.
HOLDOUT_DAYS_OF_MONTH = (5, 10, 15, 20, 25, 30)
# Number of pieces in the piecewise linear market trend over the training period.
TREND_PIECES = 10


def _rate_card_features() -> list[str]:
    """Build per-product features: a base rate, a credit score slope and credit band offsets."""
    products = one_hot("product_type", PRODUCT_TYPES)
    bands = one_hot("credit_band", CREDIT_BANDS)
    terms = ("10", CREDIT_SCORE, *bands)
    return [
        CREDIT_SCORE,
        *(f"{product} * ({term})" for product in products for term in terms),
    ]


def _market_trend_features(first: date, last: date) -> list[str]:
    """Build one ramp feature per trend piece, so the trend is flat outside the date range."""
    piece_days = max((last - first).days, 1) / TREND_PIECES
    position = f"datediff(origination_date, DATE '{first}') / {piece_days}D"
    return [
        f"least(greatest({position} - {piece}, 0), 1)" for piece in range(TREND_PIECES)
    ]


def publish_rate_gaps(warehouse: Warehouse, loans: DataFrame) -> DataFrame:
    """Fit a ridge regression to the loans with a plausible rate, and publish their residuals."""
    is_holdout = dayofmonth("origination_date").isin(*HOLDOUT_DAYS_OF_MONTH)
    valid_loans = loans.where("interest_rate BETWEEN 0 AND 100").select(
        "loan_id",
        *ORIGINATION_COLUMNS,
        credit_band(col("credit_score")).alias("credit_band"),
        when(is_holdout, "holdout").otherwise("train").alias("split"),
    )
    metrics = {
        "holdout_rows": expr("count_if(split = 'holdout')"),
        "holdout_mean_absolute_gap": expr(
            "avg(if(split = 'holdout', abs(rate_gap), NULL))"
        ),
    }
    with temporary_folder(warehouse.spark) as folder:
        valid_loans = materialize(valid_loans, folder)
        is_train = col("split") == "train"
        train_period = valid_loans.where(is_train).selectExpr(
            "min(origination_date)", "max(origination_date)"
        )
        first, last = train_period.first()
        scored, model_path = (
            valid_loans.withColumn("prediction", expr("double(NULL)")),
            None,
        )
        if first:
            features = [
                *_rate_card_features(),
                *_market_trend_features(first, last),
                *weighted(BACKGROUND_FEATURES, 0.1),
            ]
            examples = with_feature_vector(
                valid_loans.select("*", feature_array(features))
            )
            estimator = LinearRegression(
                labelCol="interest_rate",
                solver="normal",
                regParam=0.002,
                standardization=False,
            )
            model, model_path = save_and_reload(
                warehouse, TABLE, estimator.fit(examples.where(is_train))
            )
            scored = model.transform(examples)
        gaps = scored.selectExpr(
            "loan_id",
            "split",
            "interest_rate",
            "prediction AS predicted_rate",
            "interest_rate - prediction AS rate_gap",
        )
        metadata = {
            "model": model_path,
            "trend_period": first and [str(first), str(last)],
        }
        table = warehouse.table(TABLE).replace(gaps, measures=metrics, notes=metadata)
    record_model_metrics(
        warehouse,
        TABLE,
        model_path,
        {name: table.latest().metrics[name] for name in metrics},
    )
    return table.read()


def interest_rate_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict interest rates from product, date and borrower, and return each loan's rate gap."""
    return publish_rate_gaps(
        Warehouse.at(spark, output), open_book(spark, data_dir).loans
    )
