"""Strict staging: a single fatal validation error blocks a source from being published."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from duebook.operators.rows import ValidatedRows, create_literal_df
from duebook.plans.book import open_book
from duebook.plans.staging import validate_loans, validate_payments
from duebook.session import run_in_parallel
from duebook.sources.layout import Warehouse
from duebook.sources.lines import ORIGIN_COLUMNS, SourceFiles

# Reject reasons that indicate a broken export rather than one bad record. Others are tolerated.
FATAL_REASONS = {
    "stg_loans": ("null_required", "bad_number", "bad_borrower_value"),
    "stg_payments": ("bad_amount", "bad_timestamp"),
}
VALIDATORS = {"stg_loans": validate_loans, "stg_payments": validate_payments}


@dataclass(frozen=True)
class StagingResult:
    """Whether a table was published and, if not, the first row with a fatal error."""

    table_name: str
    published: bool
    fatal_rows: int
    tolerated_rows: int
    first_fatal_line_no: int | None
    first_fatal_reason: str | None


class StagingValidationError(ValueError):
    """A source has a fatal validation error, so its staging table was left unchanged."""

    def __init__(self, result: StagingResult, files: SourceFiles | None = None):
        line_no = result.first_fatal_line_no
        location = files.describe(line_no) if files else f"line {line_no}"
        super().__init__(
            f"{result.table_name} was not published: {result.fatal_rows} fatal rows, the first"
            f" being {result.first_fatal_reason} at {location}"
        )
        self.verdict = result


def validate_source(
    table_name: str, raw: DataFrame, files: SourceFiles | None = None
) -> ValidatedRows:
    """Validate rows for a staging table. With ``files``, rejects include source file and line."""
    validated = VALIDATORS[table_name](raw)
    if not files:
        return validated
    rejected_columns = (*validated.rejected_columns, *ORIGIN_COLUMNS)
    return ValidatedRows(
        files.locate(validated.rows), validated.accepted_columns, rejected_columns
    )


def stage_strictly(
    warehouse: Warehouse,
    table_name: str,
    raw: DataFrame,
    files: SourceFiles | None = None,
) -> StagingResult:
    """Replace a staging table only if ``raw`` has no fatal errors; otherwise leave it unchanged."""
    validated = validate_source(table_name, raw, files)
    is_fatal = col("reason").isin(*FATAL_REASONS[table_name])
    first_fatal = F.min(when(is_fatal, struct("line_no", "reason")))
    stats = validated.rejected.agg(
        count_if(is_fatal).alias("fatal_rows"),
        count_if(~is_fatal).alias("tolerated_rows"),
        first_fatal["line_no"].alias("first_fatal_line_no"),
        first_fatal["reason"].alias("first_fatal_reason"),
    ).first()
    result = StagingResult(
        table_name, published=stats.fatal_rows == 0, **stats.asDict()
    )
    if result.published:
        warehouse.store_screened(table_name, validated)
    return result


def strict_staging_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage each source that has no fatal errors, and report the first fatal error of the rest."""
    book = open_book(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    sources = {"stg_loans": book.raw_loans, "stg_payments": book.raw_payments}
    results = run_in_parallel(
        spark,
        [
            partial(stage_strictly, warehouse, name, raw)
            for name, raw in sources.items()
        ],
    )
    schema = (
        "table_name STRING, published BOOLEAN, fatal_rows BIGINT, tolerated_rows BIGINT,"
        " first_fatal_line_no BIGINT, first_fatal_reason STRING"
    )
    return create_literal_df(spark, [asdict(result) for result in results], schema)
