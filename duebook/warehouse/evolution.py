"""A payment details table whose schema evolves as senders add keys to their JSON.

``payment_details`` starts with the documented fields. Any other key that holds a string, number or
boolean gets a typed column, which reads as null for existing rows without rewriting them. The table
is rewritten only when a column's storage type has to be widened.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_set,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from duebook.functions.json_text import (
    PLAIN_OBJECT,
    infer_json_type,
    nested_members,
    number_marker,
    object_members,
    extract_plain_scalar,
    quote_numbers,
    skeleton,
    unquote_numbers,
)
from duebook.operators.rows import create_literal_df
from duebook.plans.book import open_book
from duebook.plans.staging import (
    MINIMAL_METADATA_PATTERN,
    DETAIL_COLUMNS,
    STANDARD_METHOD_PATTERN,
    with_payment_details,
)
from duebook.quality.structure import build_key_inventory
from duebook.sources.layout import Warehouse
from duebook.sources.replay import Replay
from duebook.sources.schemas import read_deliveries
from duebook.sources.table import Table
from duebook.storage import Folder, materialize, temporary_folder

DETAILS_TABLE = "payment_details"
SCALAR_KINDS = ("string", "number", "boolean")
# A feed with more distinct keys than this is using keys as data. The whole delivery is rejected.
MOST_ADDED_COLUMNS = 1000

# Patterns matching JSON that contains only documented keys.
DOCUMENTED_PATTERNS = {
    "payment_method": STANDARD_METHOD_PATTERN,
    "metadata": MINIMAL_METADATA_PATTERN,
}

CHANGES_SCHEMA = (
    "delivery STRING, change STRING, key_path STRING, column_name STRING, column_type STRING,"
    " stored_as STRING"
)


@dataclass(frozen=True)
class AddedColumn:
    """The column for one key. ``column_type`` is its values' JSON type, or string if mixed."""

    key_path: str
    column_name: str
    column_type: str
    stored_as: str

    def widened(self, kind: str, stored_as: str) -> "AddedColumn":
        """Return a copy widened to also hold values of the given JSON type and storage type."""
        storage_types = {self.stored_as, stored_as}
        common_type = "double" if storage_types == {"bigint", "double"} else "string"
        return replace(
            self,
            column_type=kind if kind == self.column_type else "string",
            stored_as=stored_as if len(storage_types) == 1 else common_type,
        )

    @property
    def text(self) -> Column:
        """The stored values cast to string, with no fractional part for whole numbers."""
        value = col(self.column_name)
        if self.stored_as != "double":
            return value.cast("string")
        integer_text = value.cast("bigint").cast("string")
        return when(value % 1 == 0, integer_text).otherwise(value.cast("string"))

    def holding(self, text: Column) -> Column:
        metadata = {"key_path": self.key_path, "column_type": self.column_type}
        return text.cast(self.stored_as).alias(self.column_name, metadata=metadata)


def get_added_columns(table: Table) -> dict[str, AddedColumn]:
    """Return the columns added by schema evolution so far, indexed by key path."""
    fields = StructType.fromJson(table.latest().schema) if table.exists() else ()
    columns = (
        AddedColumn(
            column_name=f.name, stored_as=f.dataType.simpleString(), **f.metadata
        )
        for f in fields
        if "key_path" in f.metadata
    )
    return {column.key_path: column for column in columns}


def _narrowest_type(cell: Column) -> Column:
    """Return a value's narrowest lossless type. A double preserves 15 digits, also for integers."""
    return (
        when(cell["kind"] != "number", cell["kind"])
        .when(cell["text"].rlike(r"\A-?[0-9]{1,15}\z"), "bigint")
        .when(cell["text"].rlike(r"\A-?(?=.*\.)[0-9.]{1,16}\z"), "double")
        .otherwise("string")
    )


def _null_if_matches(column: str, pattern: str) -> Column:
    """Return the column's text, or null where it matches ``pattern``."""
    return when(~col(column).rlike(pattern), col(column))


def _parse_plain_cell(raw_scalar: Column) -> Column:
    """Parse the result of ``extract_plain_scalar`` into a struct of ``kind`` and ``text``."""
    kind = (
        when(raw_scalar.startswith('"'), "string")
        .when(raw_scalar.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    text = btrim(raw_scalar, lit('"'))
    return when(raw_scalar != "", struct(kind.alias("kind"), text.alias("text")))


def _with_cells(raw_payments: DataFrame, key_paths: Iterable[str]) -> DataFrame:
    """Return the details plus ``cell_<n>``: the ``kind`` and ``text`` of the n-th path's scalar.

    Scalars are extracted directly from plain objects. Only other text, ``<column>_odd``, is parsed.
    """
    non_plain = {
        f"{name}_odd": _null_if_matches(name, PLAIN_OBJECT)
        for name in DOCUMENTED_PATTERNS
    }
    rows, parsed = with_payment_details(raw_payments).withColumns(non_plain), {}

    def get_members(*keys: str) -> tuple[Column, Column]:
        """Return the members of the object at ``keys`` and of its skeleton, parsing each once."""
        nonlocal rows
        if keys not in parsed:
            if len(keys) == 1:
                text, marker = col(f"{keys[0]}_odd"), f"{keys[0]}_mark"
                texts = {
                    "_quoted": quote_numbers(text, col(marker)),
                    "_skeleton": skeleton(text),
                }
                rows = rows.withColumn(marker, number_marker(text)).withColumns(texts)
                maps = [
                    when(text.isNotNull(), object_members(col(name))) for name in texts
                ]
            else:
                maps = [
                    nested_members(parent[keys[-1]])
                    for parent in get_members(*keys[:-1])
                ]
            names = parsed[keys] = f"values_{len(parsed)}", f"shapes_{len(parsed)}"
            rows = rows.withColumns(dict(zip(names, maps)))
        return tuple(map(col, parsed[keys]))

    cells, raw_scalars = [], {}
    for index, path in enumerate(key_paths):
        *parent, key = path.split(".")
        values, shapes = get_members(*parent)
        kind, text = infer_json_type(shapes[key]), unquote_numbers(
            values[key], col(f"{parent[0]}_mark")
        )
        cell = when(
            kind.isin(*SCALAR_KINDS), struct(kind.alias("kind"), text.alias("text"))
        )
        raw_scalars[f"written_{index}"] = extract_plain_scalar(
            col(parent[0]), [*parent[1:], key]
        )
        plain_cell = when(
            col(f"{parent[0]}_odd").isNull(), _parse_plain_cell(col(f"written_{index}"))
        )
        cells.append(plain_cell.otherwise(cell).alias(f"cell_{index}"))
    return rows.withColumns(raw_scalars).select("line_no", *DETAIL_COLUMNS, *cells)


def _discover_key_paths(raw_payments: DataFrame, known: Iterable[str]) -> list[str]:
    """Return the known key paths, followed by any new ones found in ``raw_payments``."""
    candidates = {
        name: _null_if_matches(name, pattern)
        for name, pattern in DOCUMENTED_PATTERNS.items()
    }
    keys = build_key_inventory(raw_payments.withColumns(candidates), dotted_keys=False)
    scalar_keys = keys.where(~col("declared") & col("value_kind").isin(*SCALAR_KINDS))
    discovered = scalar_keys.select("key_path").distinct().take(MOST_ADDED_COLUMNS + 1)
    paths = list(dict.fromkeys([*known, *sorted(row.key_path for row in discovered)]))
    if len(paths) > MOST_ADDED_COLUMNS:
        raise ValueError(
            f"the payments have more than {MOST_ADDED_COLUMNS} undocumented keys"
        )
    return paths


def _evolve_columns(
    before: Mapping[str, AddedColumn], rows: DataFrame, cells: Mapping[str, Column]
) -> dict[str, AddedColumn]:
    """Return the columns, added or widened to fit both the stored values and those in ``cells``."""
    type_aggs = (
        collect_set(when(cell.isNotNull(), array(cell["kind"], _narrowest_type(cell))))
        for cell in cells.values()
    )
    columns = dict(before)
    for path, type_pairs in zip(cells, rows.agg(*type_aggs).first() if cells else ()):
        # Spark column names are case-insensitive; the suffix separates keys differing only in case.
        name = f"{re.sub('[^A-Za-z0-9]', '_', path)}_{len(columns) + 1}"
        for pair in type_pairs:
            columns[path] = columns.get(path, AddedColumn(path, name, *pair)).widened(
                *pair
            )
    return columns


def append_details(
    warehouse: Warehouse, raw_payments: DataFrame, delivery: str
) -> Table:
    """Append a delivery's details, unless already loaded, and record any ``schema_changes``."""
    table = warehouse.table(DETAILS_TABLE)
    change_log = warehouse.table("schema_changes")
    if table.has_loaded(delivery):
        return table
    before = get_added_columns(table.tidy())
    paths = _discover_key_paths(raw_payments, before)
    cells = {path: col(f"cell_{index}") for index, path in enumerate(paths)}
    with temporary_folder(warehouse.spark) as folder:
        flat = materialize(_with_cells(raw_payments, paths), folder)
        after = _evolve_columns(before, flat, cells)

        def apply_schema(rows: DataFrame, texts: Mapping[str, Column]) -> DataFrame:
            added = (
                column.holding(texts.get(path, lit(None)))
                for path, column in after.items()
            )
            return rows.select("line_no", *DETAIL_COLUMNS, *added)

        rows, replacing = (
            apply_schema(flat, {path: cell["text"] for path, cell in cells.items()}),
            (),
        )
        if any(
            column.stored_as != after[path].stored_as for path, column in before.items()
        ):
            stored = apply_schema(
                table.read(), {path: column.text for path, column in before.items()}
            )
            rows, replacing = rows.union(stored), table.latest().folders
        draft = table.draft(rows)

    changes = [
        {
            "delivery": delivery,
            "change": "widened" if path in before else "added",
            **asdict(column),
        }
        for path, column in after.items()
        if column != before.get(path)
    ]
    if changes and not change_log.has_loaded(delivery):
        change_log.tidy().append(
            create_literal_df(warehouse.spark, changes, CHANGES_SCHEMA), delivery
        )
    return table.commit(draft, replacing=replacing, batch=delivery, new_schema=True)


def append_landed_details(warehouse: Warehouse, landing: str) -> Table:
    """Append each delivery of raw payments under ``landing`` that has not been appended yet."""
    table = warehouse.table(DETAILS_TABLE)
    folder = Folder(warehouse.spark, landing)
    for name, rows in read_deliveries(folder, "raw_payments", skip=table.has_loaded):
        append_details(warehouse, rows, name)
    return table


def unpivot_added_columns(table: Table) -> DataFrame:
    """Return one row per non-null value in the added columns, with its key path and column type."""
    cells = (
        struct(
            lit(column.key_path), lit(column.column_type), column.text.alias("value")
        )
        for column in get_added_columns(table).values()
    )
    array_type = (
        "array<struct<key_path: string, column_type: string, cell_value: string>>"
    )
    rows = table.read().select("line_no", inline(array(*cells).cast(array_type)))
    return rows.where("cell_value IS NOT NULL")


def payment_schema_evolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the payment archive, adding a column per new key; return those columns unpivoted."""
    book = open_book(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    replay = Replay.of_payments(book.raw_payments, warehouse.replay(DETAILS_TABLE))
    for _ in replay:
        append_landed_details(warehouse, replay.landing.path)
    return unpivot_added_columns(warehouse.table(DETAILS_TABLE))
