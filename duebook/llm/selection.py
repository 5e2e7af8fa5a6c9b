"""Filter a corpus by row keys selected from a narrow projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from duebook.llm.columns import pack_row, text_or_empty, unpack_row
from duebook.operators.copies import keep_first


def row_key(doc_id: str, text: str) -> Column:
    """Build a key that sorts by id, nulls last, and disambiguates duplicate ids by text hash."""
    return struct(
        col(doc_id).isNull().alias("no_id"),
        col(doc_id).alias("id"),
        xxhash64(text_or_empty(text)).alias("text_hash"),
    )


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` in ``keys_df``, whose keys must be unique.

    Texts are shuffled once, and rows are partially deduplicated before the shuffle.
    """
    # Join on a string: a struct key would be cast to match nullability, causing an extra shuffle.
    packed_df = pack_row(docs, identity=row_key(doc_id, text).cast("string"))
    join_keys_df = keys_df.toDF("identity").selectExpr("string(identity) AS identity")
    other_columns = col("row").dropFields(text).cast("string")
    deduped_df = keep_first(
        packed_df, ["identity"], [other_columns, col("row")[text].isNull()]
    )
    return unpack_row(deduped_df.join(join_keys_df, "identity"))
