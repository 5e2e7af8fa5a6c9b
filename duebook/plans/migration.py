"""Roll rates, arrears projections and vintage curves from month-end loan snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    expr,
    lead,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from duebook.plans.arrears import BUCKETS, build_month_end_snapshots
from duebook.plans.book import AS_OF, open_book
from duebook.plans.schedule import GRACE_DAYS


def _count_bucket_transitions(snapshots: DataFrame) -> DataFrame:
    """Count month-to-month bucket transitions. A loan's last snapshot has a null ``to_bucket``."""
    loan_window = Window.partitionBy("loan_id").orderBy("month_end")
    return (
        snapshots.withColumn("to_bucket", lead("bucket").over(loan_window))
        .groupBy("product_type", col("bucket").alias("from_bucket"), "to_bucket")
        .agg(expr("count(*) AS transitions"))
    )


def _with_roll_rate(transitions: DataFrame) -> DataFrame:
    observed_count = when(col("to_bucket").isNotNull(), col("transitions"))
    from_bucket_total = F.sum(observed_count).over(
        Window.partitionBy("product_type", "from_bucket")
    )
    return transitions.withColumn("roll_rate", observed_count / from_bucket_total)


def compute_roll_rates(snapshots: DataFrame) -> DataFrame:
    """Compute month-to-month transition rates between arrears buckets for each product."""
    return _with_roll_rate(
        _count_bucket_transitions(snapshots).where("to_bucket IS NOT NULL")
    )


def project_bucket_counts(snapshots: DataFrame, months: int = 12) -> DataFrame:
    """Project the latest bucket counts forward using the roll rates, as a Markov chain per product.

    A bucket with no observed outgoing transitions is treated as an absorbing state.
    """
    num_buckets = len(BUCKETS)
    buckets = lit(list(BUCKETS))
    transition_key = concat_ws(">", "from_bucket", "to_bucket")
    cell = struct(transition_key, coalesce("roll_rate", "transitions"))
    cells = col("cells")

    def build_matrix_row(source: Column) -> Column:
        observed_rates = transform(
            buckets, lambda target: cells[concat_ws(">", source, target)]
        )
        identity_row = transform(
            buckets, lambda target: (source == target).cast("double")
        )
        return when(array_max(observed_rates).isNull(), identity_row).otherwise(
            transform(observed_rates, zeroifnull)
        )

    def project_next_month(history: Column, _: Column) -> Column:
        counts = element_at(history, -1)
        matrix = col("matrix")

        def sum_inflows(_: Column, target: Column) -> Column:
            return sum(
                counts[source] * matrix[source][target] for source in range(num_buckets)
            )

        return array_append(history, transform(counts, sum_inflows))

    # There are at most 30 cells per product: 25 bucket transitions and 5 latest counts.
    return (
        _with_roll_rate(_count_bucket_transitions(snapshots))
        .groupBy("product_type")
        .agg(map_from_entries(collect_list(cell)).alias("cells"))
        .select(
            "product_type",
            transform(buckets, build_matrix_row).alias("matrix"),
            transform(buckets, lambda bucket: zeroifnull(cells[bucket])).alias(
                "latest"
            ),
        )
        .select(
            "product_type",
            posexplode(
                aggregate(
                    array_repeat(lit(0), months), array("latest"), project_next_month
                )
            ).alias("months_ahead", "loans"),
        )
        .select(
            "product_type",
            "months_ahead",
            explode(map_from_arrays(buckets, "loans")).alias(
                "bucket", "expected_loans"
            ),
        )
    )


def compute_vintage_curves(snapshots: DataFrame) -> DataFrame:
    """Compute the share of loans ever past the grace period by product, vintage quarter and age."""
    cumulative_window = Window.partitionBy("loan_id").orderBy("months_on_book")
    vintage = trunc("origination_date", "quarter").alias("vintage")
    return (
        snapshots.withColumn(
            "ever_late", F.max("days_past_due").over(cumulative_window) > GRACE_DAYS
        )
        .groupBy("product_type", vintage, "months_on_book")
        .agg(
            expr("count(*) AS observed_loans"),
            expr("count_if(ever_late) AS ever_delinquent_loans"),
            expr("count_if(ever_late) / count(*) AS ever_delinquent_share"),
        )
    )


def _load_snapshots(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    book = open_book(spark, data_dir)
    return build_month_end_snapshots(book.loans, book.payments, as_of)


def delinquency_roll_rates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report roll rates between arrears buckets from one month end to the next."""
    return compute_roll_rates(_load_snapshots(spark, data_dir, as_of))


def arrears_projection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project the number of loans per arrears bucket over the next twelve months."""
    return project_bucket_counts(_load_snapshots(spark, data_dir, as_of))


def vintage_delinquency_curves(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report cumulative delinquency by origination quarter and months on book."""
    return compute_vintage_curves(_load_snapshots(spark, data_dir, as_of))
