"""Loan origination and customer exposure reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    median,
    row_number,
    when,
)

from duebook.functions.dates import month_start
from duebook.functions.money import money_sum
from duebook.plans.book import open_book


def aggregate_monthly_originations(loans: DataFrame) -> DataFrame:
    """Aggregate origination volume, interest rate and credit score by month, product and channel."""
    principal = col("principal_amount")
    rate = col("interest_rate")
    rate_weight = when(rate.between(0, 100), principal)
    group_cols = ("month_start", "product_type", "origination_channel")
    monthly_total = F.sum("total_principal").over(Window.partitionBy("month_start"))
    return (
        loans.where(principal > 0)
        .withColumn("month_start", month_start(col("origination_date")))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("loans"),
            F.sum(principal).alias("total_principal"),
            (F.sum(rate_weight * rate) / F.sum(rate_weight)).alias("weighted_rate"),
            # The exact median keeps one counter per distinct score, not one entry per loan.
            median("credit_score").alias("median_credit_score"),
        )
        .select(
            *group_cols,
            "loans",
            "total_principal",
            (col("total_principal") / monthly_total).alias("month_share"),
            "weighted_rate",
            "median_credit_score",
        )
    )


def find_largest_exposures(loans: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers per product, ranked by principal in open loans.

    The product total is included as rank 0, so ranks and shares are computed in a single pass.
    The rank limit is applied both before and after the shuffle by product.
    """
    rank_window = Window.partitionBy("product_type").orderBy(
        desc("is_total"), desc("exposure"), "customer_id"
    )
    return (
        loans.where("status IN ('active', 'default') AND principal_amount > 0")
        .groupingSets(
            [["product_type", "customer_id"], ["product_type"]],
            "product_type",
            "customer_id",
        )
        .agg(
            expr("grouping(customer_id) = 1 AS is_total"),
            expr("count(*) AS loans"),
            expr("sum(principal_amount) AS principal"),
            money_sum(col("principal_amount")).alias("exposure"),
        )
        .where("is_total OR customer_id IS NOT NULL")
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n + 1)
        .withColumn(
            "product_share", col("principal") / first("principal").over(rank_window)
        )
        .where("NOT is_total")
        .selectExpr(
            "product_type",
            "position - 1 AS customer_rank",
            "customer_id",
            "loans",
            "exposure",
            "product_share",
        )
    )


def origination_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report origination volume, interest rate and credit score by month, product and channel."""
    return aggregate_monthly_originations(open_book(spark, data_dir).loans)


def top_customers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten customers per product by principal in open loans."""
    return find_largest_exposures(open_book(spark, data_dir).loans)
