"""A catalog of table paths, schemas and control totals for tools that query the warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructField

from duebook.sources.layout import Warehouse
from duebook.sources.schemas import LOAN_FIELDS, PAYMENT_FIELDS
from duebook.warehouse.refresh import TABLE_DEPENDENCIES

# Raw tables also store ingestion metadata (each row's origin and arrival), which is not published.
PUBLISHED_COLUMNS = {"raw_loans": LOAN_FIELDS, "raw_payments": PAYMENT_FIELDS}


def _control_totals_struct(column: StructField) -> Column:
    total = lit(None).cast("double")
    if isinstance(column.dataType, NumericType):
        total = zeroifnull(F.sum(F.abs(col(column.name).cast("double"))))
    return struct(
        lit(column.name).alias("column_name"),
        lit(column.dataType.simpleString().upper()).alias("data_type"),
        count("*").alias("row_count"),
        count_if(col(column.name).isNull()).alias("null_count"),
        total.alias("control_total"),
    )


def _describe_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table directly from its paths, as an external tool would, and describe its columns.

    A staging table's files also contain its quarantine columns, all null. These are excluded.
    """
    paths = warehouse.table(name).paths()
    table_df = warehouse.read(name)
    rows = warehouse.spark.read.parquet(*paths) if paths else table_df
    fields = [
        rows.schema[column] for column in PUBLISHED_COLUMNS.get(name, table_df.columns)
    ]
    return rows.agg(
        array(*map(_control_totals_struct, fields)).alias("columns")
    ).select(
        lit(name).alias("table_name"),
        inline("columns"),
        lit(paths).cast("array<string>").alias("paths"),
    )


def publish_catalog(warehouse: Warehouse) -> DataFrame:
    """Write ``table_catalog``: one row per column of the nine tables, with their current ``paths``.

    Row counts, null counts and ``control_total`` (the sum of a numeric column's absolute values)
    let a consumer verify that it has read every row exactly once. Each table is scanned once.
    """
    catalog = reduce(
        DataFrame.union,
        (_describe_table(warehouse, name) for name in TABLE_DEPENDENCIES),
    )
    return warehouse.table("table_catalog").replace(catalog).read()
