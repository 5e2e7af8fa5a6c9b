"""Column helpers that prevent name collisions between input and intermediate columns."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

TEXT_HASH_COLUMNS = ("high", "low")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def hash_text(text: Column) -> list[Column]:
    """Hash text of any length into a 128-bit join key, returned as ``TEXT_HASH_COLUMNS``."""
    return [xxhash64(lit(name), text).alias(name) for name in TEXT_HASH_COLUMNS]


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def pack_row(
    df: DataFrame, /, *, without: str | None = None, **extra_cols: Column
) -> DataFrame:
    """Pack the columns of ``df`` into a ``row`` struct and add ``extra_cols`` alongside it."""
    row = struct("*").dropFields(without) if without else struct("*")
    return df.select(
        row.alias("row"), *(value.alias(name) for name, value in extra_cols.items())
    )


def unpack_row(packed_df: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    new_cols = {name.lower(): value.alias(name) for name, value in result_cols.items()}
    columns = [
        new_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(*columns, *new_cols.values())
