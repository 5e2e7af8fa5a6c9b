"""Assemble CSV lines into records whose quoted fields may contain line breaks.

Whether a line starts inside quotes depends on all preceding lines, so a multiline CSV file is
usually read by a single task. However, each line either preserves the quote state, toggles it, or
resets it to a fixed value. A running count of toggles since the last reset therefore gives each
line's state, regardless of how the file is split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from duebook.functions.csv_text import has_unclosed_quote
from duebook.operators.sequences import Sequences, max_before, sum_before
from duebook.sources.lines import file_number

# A quote that is still open after this many lines is treated as unterminated.
MAX_RECORD_LINES = 10_000


def assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Group LF-delimited lines into records with ``line_no``, ``line_text`` and ``record_lines``.

    Each record takes the number of its first line and has a trailing CR removed. Records longer
    than ``MAX_RECORD_LINES`` are split into chunks, with all but the first flagged as ``runaway``.
    """
    text = col("line_text")
    line_no = col("line_no")
    transitions_df = lines_df.select(
        line_no,
        text,
        file_number().alias("file_no"),
        has_unclosed_quote(text).cast("int").alias("if_outside"),
        has_unclosed_quote(concat(lit('"'), text)).cast("int").alias("if_inside"),
    )
    state_toggle = expr("int(if_outside > if_inside)")
    state_reset = expr(
        "if(if_outside = if_inside, (line_no, if_outside + flips AS state), NULL)"
    )
    is_record_start = expr("(zeroifnull(last_set.state) + flips) % 2 = 0")
    with_start_df = (
        Sequences.of(transitions_df, ["file_no"], [line_no])
        .with_running(flips=sum_before(state_toggle))
        .with_running(last_set=max_before(state_reset))
        .with_running(last_start=max_before(when(is_record_start, line_no)))
        .rows.withColumn(
            "start", when(is_record_start, line_no).otherwise(col("last_start"))
        )
    )
    sorted_lines = sort_array(collect_list(struct(line_no, text)))["line_text"]
    return (
        with_start_df.groupBy(
            "start", expr(f"(line_no - start) DIV {MAX_RECORD_LINES} AS part")
        )
        .agg(
            F.min(line_no).alias("line_no"),
            regexp_replace(array_join(sorted_lines, "\n"), r"\r\z", "").alias(
                "line_text"
            ),
            count("*").cast("int").alias("record_lines"),
        )
        .selectExpr("line_no", "line_text", "record_lines", "part > 0 AS runaway")
    )
