"""Declarative data-quality checks.

A suite is a TOML file with one ``[table.check_name]`` section per check. Each section selects a
class from ``CHECK_TYPES`` and sets its fields. All single-table checks on a table run in one
aggregation. A failed check is reported as a result row and never raises an exception.
"""

import operator
import tomllib
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bround,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnan,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from duebook.operators.lookup import lookup_join

TableReader = Callable[[str], DataFrame]

# Metrics a check can report besides the row count. Each check type populates those that apply.
EVIDENCE_TYPES = {
    "bad_count": "bigint",
    "newest_record": "timestamp_ntz",
    "invalid_values": "string",
    "orphan_pct": "double",
}


@dataclass(frozen=True, kw_only=True)
class Check(ABC):
    """Base class for table checks. A ``tolerated`` check reports its metrics but always passes."""

    table: str
    name: str
    severity: str = "ERROR"
    tolerated: bool = False

    @property
    @abstractmethod
    def description(self) -> str:
        """A human-readable description of the check."""

    @abstractmethod
    def evidence(self) -> dict[str, Column]:
        """Return aggregate expressions keyed by the metric names in ``EVIDENCE_TYPES``."""

    def passed(self) -> Column:
        """Return an aggregate expression that is true if the check passes."""
        return self.evidence()["bad_count"] == 0

    def row_count(self) -> Column:
        """Return an aggregate expression for the table's row count."""
        return count("*")


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """Base class for row-level checks on a single column."""

    column: str

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""

    def evidence(self) -> dict[str, Column]:
        return {"bad_count": count_if(self.is_broken())}


@dataclass(frozen=True, kw_only=True)
class NotNull(RowCheck):
    @property
    def description(self) -> str:
        return f"{self.column} is never null"

    def is_broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True, kw_only=True)
class Range(RowCheck):
    """Check that numeric values are within the configured bounds. Null passes; NaN fails."""

    above: float | None = None
    at_least: float | None = None
    at_most: float | None = None

    def _bounds(self) -> dict[str, Column]:
        value = col(self.column)
        constraints = (
            ("above", self.above, value > self.above),
            ("at least", self.at_least, value >= self.at_least),
            ("at most", self.at_most, value <= self.at_most),
        )
        return {
            f"{label} {bound}": condition
            for label, bound, condition in constraints
            if bound is not None
        }

    @property
    def description(self) -> str:
        return f"{self.column} is {' and '.join(self._bounds()) or 'a number'}"

    def is_broken(self) -> Column:
        return ~reduce(operator.and_, self._bounds().values(), ~isnan(self.column))


@dataclass(frozen=True, kw_only=True)
class AcceptedValues(RowCheck):
    """Check that a column contains only the listed values. Null fails.

    ``list_offenders`` collects all invalid values into one string; use it only for low-cardinality
    columns.
    """

    values: Sequence[str]
    list_offenders: bool = False

    @property
    def description(self) -> str:
        return f"{self.column} is one of {', '.join(map(str, self.values))}"

    def is_broken(self) -> Column:
        return ~col(self.column).isin(*self.values).eqNullSafe(True)

    def evidence(self) -> dict[str, Column]:
        if not self.list_offenders:
            return super().evidence()
        display_value = coalesce(col(self.column).cast("string"), lit("null"))
        invalid_values = sort_array(collect_set(when(self.is_broken(), display_value)))
        summary = when(
            size(invalid_values) > 0, array_join(invalid_values, ",")
        ).otherwise("none")
        return {**super().evidence(), "invalid_values": summary}


@dataclass(frozen=True, kw_only=True)
class References(RowCheck):
    """Check referential integrity: every value, including null, must match a parent key."""

    parent_table: str
    parent_column: str

    @property
    def description(self) -> str:
        return f"{self.column} is found in {self.parent_table}.{self.parent_column}"

    def _parents(self, df: DataFrame, read_table: TableReader) -> DataFrame:
        join_key = col(self.parent_column).try_cast(df.schema[self.column].dataType)
        parent_keys = (
            read_table(self.parent_table).select(join_key.alias(self.column)).distinct()
        )
        return parent_keys.withColumn(f"_found_{self.name}", lit(True))

    def matched_rows(self, df: DataFrame, read_table: TableReader) -> DataFrame:
        """Left-join rows to the parent keys, adding the match flag used by ``is_broken``."""
        return lookup_join(df, self._parents(df, read_table), [self.column])

    def matched_values(
        self, df: DataFrame, read_table: TableReader, counts: DataFrame | None = None
    ) -> DataFrame:
        """Join value counts to the parent keys for ``evidence``. Pre-aggregating avoids skew."""
        counts = df.groupBy(self.column).count() if counts is None else counts
        value_counts = counts.toDF(self.column, "_rows")
        return value_counts.join(self._parents(df, read_table), self.column, "left")

    def is_broken(self) -> Column:
        return col(f"_found_{self.name}").isNull()

    def row_count(self) -> Column:
        return zeroifnull(F.sum("_rows"))

    def evidence(self) -> dict[str, Column]:
        orphan_count = zeroifnull(F.sum(when(self.is_broken(), col("_rows"))))
        orphan_ratio = orphan_count / greatest(self.row_count(), lit(1))
        return {"bad_count": orphan_count, "orphan_pct": bround(orphan_ratio * 100, 2)}


@dataclass(frozen=True, kw_only=True)
class Unique(Check):
    """Check that the columns form a unique key. Duplicates and keys containing a null both fail."""

    columns: Sequence[str]

    @property
    def description(self) -> str:
        return f"{', '.join(self.columns)} identifies each row"

    def evidence(self) -> dict[str, Column]:
        return {"bad_count": count("*") - count_distinct(*self.columns)}


@dataclass(frozen=True, kw_only=True)
class Freshness(Check):
    """Check that the table is not empty, and report its latest date or timestamp for monitoring."""

    column: str

    @property
    def description(self) -> str:
        return f"the table has rows; reports the newest {self.column}"

    def evidence(self) -> dict[str, Column]:
        return {"newest_record": F.max(self.column)}

    def passed(self) -> Column:
        return count("*") > 0


@dataclass(frozen=True, kw_only=True)
class RowCount(Check):
    at_least: int
    at_most: int

    @property
    def description(self) -> str:
        return f"the table has {self.at_least:,} to {self.at_most:,} rows"

    def evidence(self) -> dict[str, Column]:
        return {}

    def passed(self) -> Column:
        return count("*").between(self.at_least, self.at_most)


CHECK_TYPES = {
    "not_null": NotNull,
    "unique": Unique,
    "range": Range,
    "accepted_values": AcceptedValues,
    "freshness": Freshness,
    "row_count": RowCount,
    "references": References,
}


def load_suite(path: str | Path) -> list[Check]:
    """Load a check suite from a TOML file."""
    checks = []
    for table, sections in tomllib.loads(
        Path(path).read_text(encoding="utf-8")
    ).items():
        for name, settings in sections.items():
            check_type = settings.pop("kind", None)
            if check_type not in CHECK_TYPES:
                raise ValueError(
                    f"{table}.{name}: kind must be one of {', '.join(CHECK_TYPES)}"
                )
            checks.append(CHECK_TYPES[check_type](table=table, name=name, **settings))
    return checks


def _group_by_table(checks: Iterable[Check]) -> dict[str, list]:
    groups = defaultdict(list)
    for check in checks:
        groups[check.table].append(check)
    return groups


def _check_result_struct(check: Check) -> Column:
    metrics = check.evidence()
    return struct(
        lit(check.table).alias("table_name"),
        lit(check.name).alias("check_name"),
        lit(check.severity).alias("severity"),
        (lit(True) if check.tolerated else check.passed()).alias("passed"),
        check.row_count().alias("row_count"),
        *(
            (
                metrics[name].cast(data_type).alias(name)
                if name in metrics
                else expr(f"CAST(NULL AS {data_type}) AS {name}")
            )
            for name, data_type in EVIDENCE_TYPES.items()
        ),
        lit(check.description).alias("description"),
    )


def run_checks(
    checks: Sequence[Check],
    read_table: TableReader,
    value_counts: Mapping[tuple[str, str], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with its result and metrics. ``read_table`` loads a table by name.

    ``value_counts`` optionally maps (table, column) to precomputed row counts for every value,
    including null. Referential checks on those columns then avoid rescanning the table.
    """

    def join_parent_keys(check: References) -> DataFrame:
        counts = (value_counts or {}).get((check.table, check.column))
        return check.matched_values(read_table(check.table), read_table, counts)

    def evaluate_checks(df: DataFrame, table_checks: list[Check]) -> DataFrame:
        return df.agg(
            array(*map(_check_result_struct, table_checks)).alias("verdicts")
        ).select(inline("verdicts"))

    reference_checks = [check for check in checks if isinstance(check, References)]
    checks_by_table = _group_by_table(
        check for check in checks if check not in reference_checks
    )
    results = [
        *(
            evaluate_checks(read_table(table), table_checks)
            for table, table_checks in checks_by_table.items()
        ),
        *(
            evaluate_checks(join_parent_keys(check), [check])
            for check in reference_checks
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def _violation_struct(check: RowCheck, id_column: str) -> Column:
    value = col(check.column)
    null_value = lit(None)
    is_numeric = isinstance(check, Range)
    violation = struct(
        lit(check.table).alias("table_name"),
        lit(check.name).alias("check_name"),
        col(id_column).cast("string").alias("record_id"),
        (value if is_numeric else null_value).cast("double").alias("number_value"),
        (null_value if is_numeric else value).cast("string").alias("text_value"),
    )
    return when(check.is_broken(), violation)


def find_failing_rows(
    checks: Sequence[Check], read_table: TableReader, id_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per record and failed row-level check, with the invalid value.

    ``id_columns`` maps each table to the column that identifies its records.
    """

    def find_violations(table: str, table_checks: list[RowCheck]) -> DataFrame:
        df = read_table(table)
        for check in table_checks:
            if isinstance(check, References):
                df = check.matched_rows(df, read_table)
        invalid_df = df.where(
            reduce(operator.or_, (check.is_broken() for check in table_checks))
        )
        violations = array(
            *(_violation_struct(check, id_columns[table]) for check in table_checks)
        )
        return invalid_df.select(inline(violations)).where("check_name IS NOT NULL")

    row_checks = _group_by_table(
        check for check in checks if isinstance(check, RowCheck)
    )
    return reduce(
        DataFrame.unionByName, (find_violations(*group) for group in row_checks.items())
    )
