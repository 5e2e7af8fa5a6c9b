"""Low-cost approximate statistics from mergeable, bounded-size sketches."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from duebook.functions.dates import month_start
from duebook.operators.hot_keys import find_frequent_keys, with_sketch_group
from duebook.plans.book import open_book
from duebook.sources.layout import Warehouse
from duebook.sources.schemas import LOAN_FIELDS, PAYMENT_FIELDS

# 2^14 HyperLogLog registers give a standard error of 0.8 percent in 16 KB.
HLL_PRECISION = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

HEAVY_HITTER_SHARE = 0.001


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION)


def build_monthly_customer_sketches(payments: DataFrame) -> DataFrame:
    """Count payments and build a sketch of distinct paying customers per product and month."""
    return (
        payments.where("customer_id IS NOT NULL AND timestamp_utc IS NOT NULL")
        .groupBy("product_type", month_start(col("timestamp_utc")).alias("month_start"))
        .agg(
            count("*").alias("payments"),
            distinct_sketch(col("customer_id")).alias("sketch"),
        )
    )


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate paying customers per month, per year and overall."""
    periods_sql = "explode(array(left(string(month_start), 7), left(string(month_start), 4), 'all'))"
    return (
        sketches.withColumn("period", expr(periods_sql))
        .groupBy("product_type", "period")
        .agg(
            F.sum("payments").alias("payments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def estimate_amount_quantiles(payments: DataFrame, *keys: str) -> DataFrame:
    """Compute the exact range and approximate ``QUANTILES`` of non-null amounts per group."""
    estimates = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        payments.where("amount IS NOT NULL")
        .groupBy(*keys)
        .agg(
            expr("count(*) AS payments"),
            expr("min(amount) AS min_amount"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            expr("max(amount) AS max_amount"),
        )
    )


def find_frequent_loan_ids(
    raw_payments: DataFrame, loans: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find loan ids on at least ``min_share`` of payment rows, and flag those in ``loans``."""
    heavy_hitters = find_frequent_keys(raw_payments, col("loan_id"), min_share)
    known_loans = loans.selectExpr("loan_id AS key", "true AS known")
    return heavy_hitters.join(known_loans, "key", "left").selectExpr(
        "key AS loan_id", "approx_rows", "total_rows", "known IS NOT NULL AS known_loan"
    )


def estimate_column_cardinalities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count for each column."""

    def build_partial_stats(name: str) -> Column:
        return struct(count(name).alias("n"), distinct_sketch(col(name)).alias("hll"))

    def build_table_sketches(table_name: str, df: DataFrame) -> DataFrame:
        merged_stats = (
            struct(
                lit(name).alias("column_name"),
                zeroifnull(F.sum(f"{name}.n")).alias("filled_rows"),
                hll_union_agg(f"{name}.hll").alias("sketch"),
            )
            for name in df.columns
        )
        return (
            with_sketch_group(df)
            .groupBy("sketch_group")
            .agg(*(build_partial_stats(name).alias(name) for name in df.columns))
            .agg(array(*merged_stats).alias("columns"))
            .select(lit(table_name).alias("table_name"), inline("columns"))
        )

    return reduce(
        DataFrame.union, (build_table_sketches(*table) for table in tables.items())
    ).selectExpr(
        "table_name",
        "column_name",
        "filled_rows",
        "least(hll_sketch_estimate(sketch), filled_rows) AS approx_distinct",
    )


def approx_paying_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly sketches of paying customers and estimate monthly, yearly and total counts."""
    book = open_book(spark, data_dir)
    payments = book.payments_on(book.loans, "product_type", "customer_id")
    table = Warehouse.at(spark, output).table("paying_customer_sketches")
    return estimate_customers_per_period(
        table.replace(build_monthly_customer_sketches(payments)).read()
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per product and method, for tuning range checks."""
    payments = open_book(spark, data_dir).payments_with("product_type")
    return estimate_amount_quantiles(payments, "product_type", "payment_method_type")


def approx_heavy_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter loan ids in the payment feed, such as pooled accounts."""
    book = open_book(spark, data_dir)
    return find_frequent_loan_ids(book.raw_payments, book.loans)


def approx_source_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw field, as a cheap check before staging."""
    book = open_book(spark, data_dir)
    return estimate_column_cardinalities(
        {
            "raw_loans": book.raw_loans.select(*LOAN_FIELDS),
            "raw_payments": book.raw_payments.select(*PAYMENT_FIELDS),
        }
    )
