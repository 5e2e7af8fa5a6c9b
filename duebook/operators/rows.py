"""Row-level helpers: sort keys, pushdown barriers, and splitting valid from invalid rows."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit
from pyspark.sql.types import StructType


def nulls_last(name: str) -> list[Column]:
    """Return ascending sort keys that put nulls last, even inside a struct."""
    return [col(name).isNull().alias(f"no_{name}"), col(name)]


def select_with_pushdown_barrier(
    df: DataFrame, passthrough: Sequence[str], computed: Sequence[str]
) -> DataFrame:
    """Select ``passthrough`` and ``computed`` columns, so that filters reuse the computed values.

    Catalyst pushes a filter below a projection by copying the projection's expressions into it,
    which repeats every regex and JSON parse. It cannot push a filter through a generator.
    """
    return df.selectExpr(*passthrough, f"inline(array(struct({', '.join(computed)})))")


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as run metrics, without a Python worker."""
    parsed = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).where(lit(False))


@dataclass(frozen=True)
class ValidatedRows:
    """Validated rows with a rejection ``reason``, which is null for accepted rows."""

    rows: DataFrame
    accepted_columns: Sequence[str]
    rejected_columns: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        return self.rows.where("reason IS NULL").select(*self.accepted_columns)

    @property
    def rejected(self) -> DataFrame:
        return self.rows.where("reason IS NOT NULL").select(*self.rejected_columns)
