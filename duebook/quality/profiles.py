"""Exact source data profiles: completeness, daily volume and arrival lag."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    stack,
    struct,
    to_date,
    when,
    zeroifnull,
)

from duebook.functions.dates import date_range, months_apart
from duebook.functions.text import is_blank
from duebook.operators.sizing import repartition_small_input
from duebook.plans.book import open_book
from duebook.plans.staging import with_timestamp_utc, with_payment_details
from duebook.plans.star import payment_date
from duebook.sources.schemas import LOAN_FIELDS, PAYMENT_FIELDS

BASELINE_DAYS = 28
LOW_VOLUME = 0.5
HIGH_VOLUME = 1.5

LAG_PERCENTILES = (50, 95, 99)


def _count_values(rows: DataFrame, slots: Mapping[str, str]) -> DataFrame:
    """Unpivot the columns and count rows per ``column_no`` and value, including null.

    To preserve data types, ``slots`` maps each type to the output column that holds its values.
    """
    stack_args = []
    for index, (name, data_type) in enumerate(rows.dtypes):
        slot_values = (
            col(name) if slot_type == data_type else lit(None) for slot_type in slots
        )
        stack_args += [lit(index), *slot_values]
    group_keys = ("column_no", *slots.values())
    stacked_df = rows.select(
        stack(lit(len(rows.columns)), *stack_args).alias(*group_keys)
    )
    return stacked_df.groupBy(*group_keys).count()


def _profile_columns(table_name: str, rows: DataFrame) -> DataFrame:
    """Compute column statistics from pre-aggregated value counts.

    Using ``count(DISTINCT ...)`` per column would make each task hold a key field and aggregation
    buffers for every column, for each distinct value in any column.
    """
    data_types = sorted({data_type for _, data_type in rows.dtypes})
    slots = {data_type: f"value_{index}" for index, data_type in enumerate(data_types)}

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    def build_column_stats(index: int, name: str, data_type: str):
        in_column = col("column_no") == index
        value = col(slots[data_type])
        blank_count = (
            count_rows_where(in_column & is_blank(value))
            if data_type == "string"
            else expr("0L")
        )
        return struct(
            expr(f"'{table_name}' AS table_name"),
            expr(f"'{name}' AS column_name"),
            count_rows_where(in_column).alias("row_count"),
            count_rows_where(in_column & value.isNull()).alias("null_count"),
            blank_count.alias("blank_count"),
            count_if(in_column & value.isNotNull()).alias("distinct_count"),
        )

    column_stats = array(
        *(
            build_column_stats(index, *column)
            for index, column in enumerate(rows.dtypes)
        )
    )
    return (
        _count_values(rows, slots)
        .agg(column_stats.alias("columns"))
        .select(inline("columns"))
    )


def profile_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank and exact distinct counts for every column, in one pass per table."""
    counts = reduce(
        DataFrame.union, (_profile_columns(*table) for table in tables.items())
    )
    completeness_sql = "try_divide(row_count - null_count - blank_count, row_count)"
    return counts.withColumn("complete_share", expr(completeness_sql))


def classify_daily_volume(
    raw_payments: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Classify each day's received row count against the median of the prior ``baseline_days``."""
    daily_counts = raw_payments.groupBy(to_date("received_at").alias("day")).count()
    calendar = daily_counts.agg(date_range(F.min("day"), F.max("day")).alias("days"))
    # Explode each day into one row for itself and one per later day whose baseline includes it.
    exploded_counts = (
        calendar.selectExpr("explode(days) AS day")
        .join(daily_counts, "day", "left")
        .selectExpr("day", "zeroifnull(count) AS n")
        .withColumn("age", expr(f"explode(sequence(0, {baseline_days}))"))
    )
    trailing_median = expr("median(if(age > 0, n, NULL))")
    baseline = col("baseline")
    row_count = col("row_count")
    volume_status = (
        when(baseline.isNull(), "no_baseline")
        .when(row_count < baseline * LOW_VOLUME, "low")
        .when(row_count > baseline * HIGH_VOLUME, "high")
        .otherwise("normal")
    )
    return (
        exploded_counts.groupBy(expr("date_add(day, age) AS received_date"))
        .agg(
            expr("max(n) FILTER (WHERE age = 0) AS row_count"),
            when(F.max("age") == baseline_days, trailing_median).alias("baseline"),
        )
        .where(row_count.isNotNull())
        .withColumn("verdict", volume_status)
    )


def compute_arrival_lags(raw_payments: DataFrame) -> DataFrame:
    """Summarize the lag in days from payment date to arrival date, per source.

    Exact percentiles are computed from a histogram with one row per source and lag, so a skewed
    source with a third of the feed costs no more than any other.
    """
    received_date = to_date("received_at")
    timestamped_df = with_timestamp_utc(
        repartition_small_input(raw_payments, "line_no")
    ).where("timestamp_utc IS NOT NULL")
    histogram = (
        with_payment_details(timestamped_df)
        .groupBy("source", datediff(received_date, payment_date()).alias("lag"))
        .agg(
            count("*").alias("n"),
            count_if(months_apart(payment_date(), received_date) > 0).alias(
                "later_month"
            ),
        )
    )
    source_window = Window.partitionBy("source")
    window_totals = {
        "up_to_lag": F.sum("n").over(source_window.orderBy("lag")),
        "total": F.sum("n").over(source_window),
    }
    percentiles = (
        expr(
            f"min(lag) FILTER (WHERE up_to_lag * 100 >= total * {percent}) AS lag_p{percent}"
        )
        for percent in LAG_PERCENTILES
    )
    return (
        histogram.withColumns(window_totals)
        .groupBy("source")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(if(lag < 0, n, 0)) AS post_dated_rows"),
            expr("sum(later_month) AS later_month_rows"),
            *percentiles,
            expr("max(lag) AS lag_max"),
        )
    )


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness for both sources, before and after staging."""
    book = open_book(spark, data_dir)
    return profile_column_completeness(
        {
            "raw_loans": book.raw_loans.select(*LOAN_FIELDS),
            "raw_payments": book.raw_payments.select(*PAYMENT_FIELDS),
            "stg_loans": book.loans,
            "stg_payments": book.payments,
        }
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily payment volume with a trailing baseline to detect outages and spikes."""
    return classify_daily_volume(open_book(spark, data_dir).raw_payments)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payment arrival lag per source, to size the lookback window for incremental loads."""
    return compute_arrival_lags(open_book(spark, data_dir).raw_payments)
