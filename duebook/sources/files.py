"""Parse loan CSV and payment JSON Lines files into records with string fields.

With one record per line, files of any size are split across tasks and loaded without a shuffle.
"""

import csv

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    lit,
    size,
    transform_values,
    when,
)

from duebook.functions.csv_text import unquote_field, split_fields
from duebook.functions.json_text import (
    is_json,
    number_marker,
    object_members,
    quote_numbers,
    unquote_numbers,
)
from duebook.operators.rows import (
    ValidatedRows,
    create_literal_df,
    select_with_pushdown_barrier,
)
from duebook.sources.lines import ORIGIN_COLUMNS, Lines, file_number
from duebook.sources.records import assemble_multiline_records
from duebook.sources.schemas import LOAN_FIELDS, PAYMENT_FIELDS, PAYMENT_KEYS

LOAN_FILE = "loans.csv"
PAYMENT_FILE = "payments.jsonl"


class InvalidHeaderError(ValueError):
    """Raised when a required column is missing or duplicated in a loan file's header."""


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(col("line_text").rlike(r"[^ \t]"))


def _evidence(lines_df: DataFrame) -> list[str]:
    """Return the quarantine columns for malformed lines, including file origin if available."""
    origin_cols = [name for name in ORIGIN_COLUMNS if name in lines_df.columns]
    return ["line_no", "reason", "line_text", *origin_cols]


def _with_fields(
    records_df: DataFrame, header: Column, field_count: Column
) -> DataFrame:
    """Drop blank and header rows, then add ``fields`` and a ``reason`` for malformed records."""
    fields = col("fields")
    parsed_df = (
        _drop_blank_lines(records_df)
        .where(col("line_text") != header)
        .withColumn("fields", split_fields(col("line_text")))
    )
    reason = when(fields.isNull(), "broken_quoting").when(
        size(fields) != field_count, "field_count"
    )
    return select_with_pushdown_barrier(
        parsed_df, records_df.columns, ["fields"]
    ).withColumn("reason", reason)


def parse_loan_lines(lines_df: DataFrame) -> ValidatedRows:
    """Parse CSV lines into the ten loan fields by position, skipping blank lines and headers.

    Malformed lines are rejected with reason ``broken_quoting`` or ``field_count``. Empty fields
    become null; all other values are unchanged.
    """
    parsed_df = _with_fields(
        lines_df, lit(",".join(LOAN_FIELDS)), lit(len(LOAN_FIELDS))
    )
    field_exprs = {
        name: unquote_field(get("fields", index))
        for index, name in enumerate(LOAN_FIELDS)
    }
    return ValidatedRows(
        parsed_df.withColumns(field_exprs),
        ("line_no", *LOAN_FIELDS),
        _evidence(lines_df),
    )


def _parse_header_layout(path: str, header: str | None) -> dict:
    header = (header or "").removesuffix("\r")
    column_names = next(csv.reader([header]))
    if invalid_fields := [
        name for name in LOAN_FIELDS if column_names.count(name) != 1
    ]:
        raise InvalidHeaderError(
            f"the header of {path} lacks or repeats {', '.join(invalid_fields)}"
        )
    return {
        "header": header,
        "field_count": len(column_names),
        "places": [column_names.index(name) for name in LOAN_FIELDS],
        "other_places": {
            name: index
            for index, name in enumerate(column_names)
            if name not in LOAN_FIELDS
        },
    }


def parse_loans_by_header(lines: Lines, multi_line: bool = False) -> ValidatedRows:
    """Parse loans like ``parse_loan_lines``, taking the column order from each file's header.

    Extra columns are kept in the ``other_fields`` map. Each row also has ``loan_id_position``, the
    1-based position of the ID column in its file, and ``record_lines``, its line count. With
    ``multi_line``, quoted fields may contain line breaks, and ``lines`` must be split on LF only.
    """
    layouts = [
        {"file_no": file_no, **_parse_header_layout(path, header)}
        for file_no, (path, header) in enumerate(zip(lines.files.paths, lines.headers))
    ]
    schema = """file_no BIGINT, header STRING, field_count INT, places ARRAY<INT>,
        other_places MAP<STRING, INT>"""
    if multi_line:
        records_df = lines.files.locate(assemble_multiline_records(lines.rows))
    else:
        records_df = lines.rows.selectExpr("*", "1 AS record_lines", "false AS runaway")
    layouts_df = broadcast(create_literal_df(records_df.sparkSession, layouts, schema))
    joined_df = records_df.withColumn("file_no", file_number()).join(
        layouts_df, "file_no"
    )

    def get_field(position: Column) -> Column:
        return unquote_field(get("fields", position))

    field_exprs = {
        **{
            name: get_field(col("places")[index])
            for index, name in enumerate(LOAN_FIELDS)
        },
        "other_fields": transform_values(
            "other_places", lambda _, position: get_field(position)
        ),
        "loan_id_position": col("places")[LOAN_FIELDS.index("loan_id")] + 1,
    }
    parsed_df = _with_fields(joined_df, col("header"), col("field_count"))
    loans_df = parsed_df.withColumns(
        {**field_exprs, "reason": expr("if(runaway, 'broken_quoting', reason)")}
    )
    return ValidatedRows(
        loans_df, ("line_no", *field_exprs, "record_lines"), _evidence(records_df)
    )


def parse_payment_lines(lines_df: DataFrame) -> ValidatedRows:
    """Parse JSON lines into the six payment fields, keeping nested objects as JSON strings.

    Malformed lines are rejected with reason ``not_json``, or ``not_object`` for valid JSON that is
    not an object. Numbers retain their full precision.
    """
    text = col("line_text")
    members = col("members")
    marker = col("mark")
    with_marker_df = _drop_blank_lines(lines_df).withColumn("mark", number_marker(text))
    parsed_df = with_marker_df.withColumn(
        "readable", quote_numbers(text, marker)
    ).withColumn("members", object_members(col("readable")))
    reason = when(
        members.isNull(), when(is_json(text), "not_object").otherwise("not_json")
    )
    field_exprs = {
        name: unquote_numbers(members[key], marker)
        for name, key in PAYMENT_KEYS.items()
    }
    payments_df = select_with_pushdown_barrier(
        parsed_df, lines_df.columns, ["members", "mark"]
    ).withColumns({**field_exprs, "reason": reason})
    passthrough_cols = [
        name for name in lines_df.columns if name not in ("line_text", *ORIGIN_COLUMNS)
    ]
    return ValidatedRows(
        payments_df, (*passthrough_cols, *PAYMENT_FIELDS), _evidence(lines_df)
    )
