"""Row-level lineage from the delinquency report back to source file lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, struct

from duebook.operators.rows import nulls_last
from duebook.plans.delinquency import MAX_GAP_DAYS, is_reportable
from duebook.plans.staging import with_timestamp_utc
from duebook.plans.star import payment_date
from duebook.sources.layout import Warehouse
from duebook.storage import Folder, temporary_folder
from duebook.warehouse.publish import get_source_files
from duebook.warehouse.refresh import refresh, restore_sources

# Maps each line number column to the raw table whose source files it refers to.
LINE_COLUMN_SOURCES = {
    "payment_line": "raw_payments",
    "loan_line": "raw_loans",
    "previous_line": "raw_payments",
    "first_dropped_line": "raw_payments",
}


def get_staging_lineage(
    warehouse: Warehouse, raw_table: str, quarantine: str
) -> DataFrame:
    """Return the raw source row, including ``line_no``, for each row of a staging table."""
    return warehouse.read(raw_table).join(
        warehouse.read(quarantine), "line_no", "left_anti"
    )


def _find_delinquent_gaps(payments: DataFrame) -> DataFrame:
    """Return delinquent payment gaps with the line numbers of the payments at both ends.

    A gap runs from the last payment of one day to the first of a later day, so payments are
    pre-aggregated to those two per loan and day before the window is applied.
    """
    sort_key = struct("timestamp_utc", *nulls_last("payment_id"), "line_no")
    loan_window = Window.partitionBy("loan_id").orderBy("day")
    return (
        with_timestamp_utc(payments)
        .dropna(subset=["loan_id", "timestamp_utc"])
        .groupBy("loan_id", payment_date().alias("day"))
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .select(
            "loan_id",
            "day",
            "first.payment_id",
            col("first.line_no").alias("payment_line"),
            lag("last.line_no").over(loan_window).alias("previous_line"),
            datediff("day", lag("day").over(loan_window)).alias("days_since_prev"),
        )
        .where(col("days_since_prev") > MAX_GAP_DAYS)
    )


def trace_delinquency(warehouse: Warehouse) -> DataFrame:
    """Return the source lines of each delinquent gap in a warehouse just refreshed from files.

    ``dropped_lines`` counts the loan's rejected payment lines dated within the gap, which might
    have closed it. Line numbers start at 1 and continue across all files of a source.
    """
    files = {
        name: get_source_files(warehouse.table(name))
        for name in LINE_COLUMN_SOURCES.values()
    }
    if not all(files.values()):
        raise ValueError(
            f"{warehouse.folder.path} holds rows that no refresh read from files"
        )
    loans = (
        get_staging_lineage(warehouse, "raw_loans", "loan_rejects")
        .selectExpr("loan_id", "line_no AS loan_line")
        .join(warehouse.read("dim_loans").where(is_reportable()), "loan_id")
        .select("loan_id", "product_type", "loan_line")
    )
    gaps = _find_delinquent_gaps(
        get_staging_lineage(warehouse, "raw_payments", "payment_rejects")
    )
    gaps = gaps.join(loans, "loan_id")
    daily_rejects = (
        with_timestamp_utc(
            warehouse.read("payment_rejects").select("line_no", "original.*")
        )
        .groupBy(
            col("loan_id").alias("dropped_from"), payment_date().alias("dropped_on")
        )
        .agg(expr("count(*) AS lines"), expr("min(line_no) AS first_line"))
    )
    is_within_gap = datediff("day", "dropped_on").between(1, col("days_since_prev") - 1)
    lineage = (
        gaps.join(daily_rejects, expr("loan_id = dropped_from") & is_within_gap, "left")
        .groupBy(*gaps.columns)
        .agg(
            expr("zeroifnull(sum(lines)) AS dropped_lines"),
            expr("min(first_line) AS first_dropped_line"),
        )
    )
    for line_column, raw_table in LINE_COLUMN_SOURCES.items():
        with_source_line = files[raw_table].locate(lineage, line_column)
        lineage = with_source_line.withColumn(line_column, col("source_line")).select(
            *lineage.columns
        )
    return lineage.select(
        "payment_line",
        "payment_id",
        "loan_id",
        "product_type",
        "days_since_prev",
        "loan_line",
        "previous_line",
        "dropped_lines",
        "first_dropped_line",
    )


def delinquency_source_trace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trace each delinquent gap to its source lines and the rejected payment lines within it.

    ``data_dir`` is a refreshed warehouse, or contains the archived source files to build one from.
    """
    if (Folder(spark, data_dir) / "modeled").exists():
        return trace_delinquency(Warehouse(spark, data_dir))
    with temporary_folder(spark) as sources:
        restore_sources(spark, data_dir, sources)
        warehouse = refresh(spark, sources.path, output, by_header=False)
    return trace_delinquency(warehouse)
