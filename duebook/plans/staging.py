"""Staging: convert raw string records into typed, deduplicated loan and payment tables.

Both sources are deduplicated by id *before* validation, so an id is dropped if its retained row is
invalid, even when a valid duplicate exists. Invalid values never fail a job: every rejected row
gets a ``reason``.

``stage_*`` returns only the accepted rows and is cheaper. ``validate_*`` returns a validation
result for every row, for jobs that also quarantine rejected rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, expr, rint, when

from duebook.functions.dates import parse_date
from duebook.functions.json_text import (
    PLAIN_MEMBER,
    PLAIN_STRING,
    child_members,
    field_is_string,
    parse_object_fields,
    object_members,
    extract_plain_string,
    repair_object,
)
from duebook.functions.numbers import parse_integer, parse_money, parse_number
from duebook.functions.text import normalize_text
from duebook.functions.timestamps import parse_timestamp
from duebook.operators.copies import keep_first, keep_first_wide, with_first_value
from duebook.operators.rows import (
    ValidatedRows,
    nulls_last,
    select_with_pushdown_barrier,
)
from duebook.operators.sizing import repartition_small_input
from duebook.session import cache_per_context
from duebook.sources.schemas import LOAN_FIELDS, PAYMENT_FIELDS

BORROWER_COLUMNS = ("credit_score", "employment", "annual_income", "years_employed")
LOAN_COLUMNS = (
    *(name for name in LOAN_FIELDS if name != "borrower_info"),
    *BORROWER_COLUMNS,
)

INSTRUMENT_COLUMNS = ("payment_method_type", "payment_last_four", "payment_bank")
DETAIL_COLUMNS = (*INSTRUMENT_COLUMNS, "source", "user_agent")
PAYMENT_COLUMNS = ("payment_id", "loan_id", "amount", "timestamp_utc", *DETAIL_COLUMNS)

# The formats nearly all producers use for the two payment JSON columns. Matching values are
# extracted directly, which is several times faster than parsing; others fall back to the parser.
STANDARD_METHOD_PATTERN = (
    rf'\A\{{"type": ?{PLAIN_STRING}, ?"details": ?'
    rf'\{{"last_four": ?{PLAIN_STRING}, ?"bank": ?{PLAIN_STRING}\}}\}}\z'
)
MINIMAL_METADATA_PATTERN = (
    rf'\A\{{"source": ?{PLAIN_STRING}, ?"user_agent": ?{PLAIN_STRING}\}}\z'
)
STANDARD_METADATA_PATTERN = (
    rf'(?s)\A\{{"source": ?{PLAIN_STRING}, ?"user_agent": ?{PLAIN_STRING}'
    rf'(?!.*"(?:source|user_agent)":)(?:, ?{PLAIN_MEMBER})*+\}}\z'
)

# An ordered sequence of projections; each may reference columns added by earlier steps.
Steps = tuple[dict[str, Column], ...]


def _apply_steps(df: DataFrame, steps: Steps) -> DataFrame:
    return reduce(lambda acc, step: acc.withColumns(step), steps, df)


@cache_per_context
def _borrower_steps() -> Steps:
    raw_json = col("borrower_info")
    repaired_json = col("repaired_json")
    fields = col("_fields")
    typed_cols = {
        "credit_score": rint(parse_number(fields["credit_score"])).try_cast("int"),
        "employment": when(
            field_is_string(repaired_json, fields, "employment"), fields["employment"]
        ),
        "annual_income": parse_number(fields["annual_income"]),
        "years_employed": rint(parse_number(fields["years_employed"])).try_cast("int"),
    }
    cast_failed = " OR ".join(
        f"{name} IS NULL AND _fields.{name} IS NOT NULL" for name in typed_cols
    )
    outcome = (
        when(raw_json.isNull(), "missing")
        .when(fields.isNull(), "bad_json")
        .when(expr(cast_failed), "bad_value")
        .when(repaired_json == raw_json, "valid")
        .otherwise("repaired")
    )
    return (
        {"repaired_json": repair_object(raw_json)},
        {"_fields": parse_object_fields(repaired_json, BORROWER_COLUMNS)},
        typed_cols,
        {"borrower_outcome": outcome},
    )


def with_borrower(records: DataFrame) -> DataFrame:
    """Repair ``borrower_info``; add its four fields, ``repaired_json`` and ``borrower_outcome``.

    The outcome is ``valid``, ``repaired``, ``missing``, ``bad_json`` or ``bad_value``. The fields
    are reliable only when it is ``valid`` or ``repaired``.
    """
    return _apply_steps(records, _borrower_steps())


@cache_per_context
def loan_numeric_columns() -> dict[str, Column]:
    """Return expressions that parse the three numeric loan fields, yielding null on failure."""
    return {
        "principal_amount": parse_money(col("principal_amount")),
        "interest_rate": parse_number(col("interest_rate")),
        "term_months": parse_integer(col("term_months")),
    }


@cache_per_context
def _loan_steps() -> Steps:
    typed_cols = {
        "_undated": col("origination_date").isNull(),
        "product_type": normalize_text(col("product_type")),
        "origination_date": parse_date(col("origination_date")),
        **loan_numeric_columns(),
    }
    reason = """CASE
        WHEN loan_id IS NULL OR loan_id = '' THEN 'missing_id'
        WHEN principal_amount IS NULL THEN 'bad_amount'
        WHEN _undated THEN 'null_required'
        WHEN origination_date IS NULL THEN 'bad_date'
        WHEN product_type IS NULL OR borrower_outcome = 'missing' THEN 'null_required'
        WHEN borrower_outcome = 'bad_json' THEN 'bad_borrower_json'
        WHEN interest_rate IS NULL OR term_months IS NULL THEN 'bad_number'
        WHEN borrower_outcome = 'bad_value' THEN 'bad_borrower_value'
    END"""
    repair_step, *parse_steps = _borrower_steps()
    return ({**typed_cols, **repair_step}, *parse_steps, {"reason": expr(reason)})


def convert_loans(records: DataFrame) -> DataFrame:
    """Parse each loan record into typed columns, with its first validation error in ``reason``.

    Columns other than the source fields are passed through.
    """
    passthrough_cols = [name for name in records.columns if name not in LOAN_FIELDS]
    return select_with_pushdown_barrier(
        _apply_steps(records, _loan_steps()),
        passthrough_cols,
        [*LOAN_COLUMNS, "reason"],
    )


def with_original(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Preserve the raw source fields in an ``original`` struct for the quarantine."""
    return records.selectExpr("*", f"struct({', '.join(fields)}) AS original")


def stage_loans(raw_loans: DataFrame) -> DataFrame:
    """Parse loans, keep the first row per loan id in file order, then drop invalid rows."""
    # Parsing first keeps the borrower JSON, which can be large, out of the shuffle.
    parsed = _apply_steps(
        repartition_small_input(raw_loans, "line_no").where("loan_id != ''"),
        _loan_steps(),
    )
    deduplicated = keep_first(parsed, ["loan_id"], ["line_no"])
    return deduplicated.where("reason IS NULL").selectExpr(*LOAN_COLUMNS)


def validate_loans(raw_loans: DataFrame) -> ValidatedRows:
    """Validate every raw loan row. The accepted rows match the output of ``stage_loans``."""
    annotated = with_first_value(
        raw_loans, ["loan_id"], ["line_no"], "line_no", "first_line_no"
    )
    reason = "if(loan_id != '' AND line_no != first_line_no, 'duplicate_id', reason)"
    validated = convert_loans(with_original(annotated, LOAN_FIELDS)).withColumn(
        "reason", expr(reason)
    )
    return ValidatedRows(
        validated, LOAN_COLUMNS, ("line_no", "loan_id", "reason", "original")
    )


def payment_key() -> Column:
    """Return a null-safe join key for the payment id. All null ids count as one payment."""
    return expr("coalesce(concat(payment_id, '.'), '')")


def payment_dedup_order() -> list[Column]:
    """Return the deduplication sort keys: timestamp *as a string*, nulls last, then file order."""
    return [*nulls_last("timestamp_raw"), col("line_no")]


@cache_per_context
def _payment_values() -> dict[str, Column]:
    return {
        "amount_raw": col("amount"),
        "amount": parse_number(col("amount")),
        "timestamp_utc": parse_timestamp(col("timestamp_raw")),
    }


@cache_per_context
def _detail_steps() -> Steps:
    method = col("payment_method")
    metadata = col("metadata")

    def parse_if_nonstandard(text: Column, standard_pattern: str) -> Column:
        return when(
            ~text.rlike(standard_pattern), coalesce(object_members(text), create_map())
        )

    def extract_field(text: Column, parsed: Column, parent: Column, key: str) -> Column:
        return when(parsed.isNull(), extract_plain_string(text, key)).otherwise(
            parent[key]
        )

    method_map = col("_in_method")
    metadata_map = col("_in_metadata")
    details_map = child_members(method, method_map, "details")
    return (
        {
            "_in_method": parse_if_nonstandard(method, STANDARD_METHOD_PATTERN),
            "_in_metadata": parse_if_nonstandard(metadata, STANDARD_METADATA_PATTERN),
        },
        {
            "payment_method_type": extract_field(
                method, method_map, method_map, "type"
            ),
            "payment_last_four": extract_field(
                method, method_map, details_map, "last_four"
            ),
            "payment_bank": extract_field(method, method_map, details_map, "bank"),
            "source": extract_field(metadata, metadata_map, metadata_map, "source"),
            "user_agent": extract_field(
                metadata, metadata_map, metadata_map, "user_agent"
            ),
        },
    )


def with_timestamp_utc(events: DataFrame) -> DataFrame:
    """Add only ``timestamp_utc``, for jobs that do not need parsed amounts."""
    timestamped = events.withColumn("timestamp_utc", _payment_values()["timestamp_utc"])
    return select_with_pushdown_barrier(timestamped, events.columns, ["timestamp_utc"])


def with_payment_details(events: DataFrame) -> DataFrame:
    """Flatten the method and metadata JSON into ``DETAIL_COLUMNS``. Malformed JSON yields nulls.

    Plans that use none of these columns never read or parse the JSON.
    """
    return _apply_steps(events, _detail_steps())


def convert_payments(events: DataFrame) -> DataFrame:
    """Parse ``amount`` and ``timestamp_utc`` for every payment event, including duplicates.

    The original amount is kept as ``amount_raw``, and ``reason`` records any parse failure.
    """
    reason = """CASE
        WHEN amount IS NULL AND amount_raw IS NOT NULL THEN 'bad_amount'
        WHEN timestamp_utc IS NULL AND timestamp_raw IS NOT NULL THEN 'bad_timestamp'
    END AS reason"""
    passthrough_cols = [
        "amount_raw" if name == "amount" else name for name in events.columns
    ]
    return select_with_pushdown_barrier(
        events.withColumns(_payment_values()),
        passthrough_cols,
        ["amount", "timestamp_utc", reason],
    )


def deduplicate_payments(raw_payments: DataFrame, wide: bool = False) -> DataFrame:
    """Keep one raw row per payment id. Set ``wide`` for jobs that use the JSON columns."""
    deduplicate = keep_first_wide if wide else keep_first
    return deduplicate(raw_payments, ["payment_id"], payment_dedup_order())


def parse_valid_payments(events: DataFrame) -> DataFrame:
    """Parse and flatten events, keeping those whose amount and timestamp are parseable or null."""
    valid_payments = convert_payments(events).where("reason IS NULL")
    return with_payment_details(valid_payments).selectExpr(*PAYMENT_COLUMNS)


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Deduplicate payments by id, then parse them and drop invalid rows."""
    return parse_valid_payments(deduplicate_payments(raw_payments))


def validate_payments(raw_payments: DataFrame) -> ValidatedRows:
    """Validate every raw payment row. The accepted rows match the output of ``stage_payments``.

    For a rejected duplicate, ``kept_line_no`` is the line number of the retained row.
    """
    sort_keys = payment_dedup_order()
    annotated = with_first_value(
        raw_payments, ["payment_id"], sort_keys, "line_no", "kept_line_no"
    )
    converted = convert_payments(with_original(annotated, PAYMENT_FIELDS))
    validated = with_payment_details(converted).withColumns(
        {
            "reason": expr("if(line_no != kept_line_no, 'duplicate_id', reason)"),
            "kept_line_no": expr("nullif(kept_line_no, line_no)"),
        }
    )
    passthrough_cols = [
        name for name in raw_payments.columns if name not in PAYMENT_FIELDS
    ]
    quarantine_cols = (
        *passthrough_cols,
        "payment_id",
        "reason",
        "kept_line_no",
        "original",
    )
    return ValidatedRows(validated, PAYMENT_COLUMNS, quarantine_cols)
