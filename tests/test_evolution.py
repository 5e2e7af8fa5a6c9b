"""Tests that the payment details table adds columns and widens types without data loss."""

import pytest
from pyspark.sql.functions import raise_error

from duebook.sources.layout import Warehouse
from duebook.warehouse import evolution
from duebook.warehouse.evolution import (
    DETAILS_TABLE,
    unpivot_added_columns,
    get_added_columns,
    append_details,
)
from tests.books import make_payment, make_source_df
from tests.compare import to_sorted_tuples, collect_columns
from tests.failures import Stopped, fail_before_commit


@pytest.fixture
def deliver(spark, warehouse):
    def append_payment(line_no: int, metadata: str):
        record = make_payment(
            "P1", "L1", "2025-02-01", line_no=line_no, metadata=metadata
        )
        return append_details(
            warehouse, make_source_df(spark, "raw_payments", [record]), f"d{line_no}"
        )

    return append_payment


def get_stored_types(table) -> dict[str, str]:
    return {path: column.stored_as for path, column in get_added_columns(table).items()}


def test_new_key_adds_column_without_rewriting_existing_files(deliver):
    existing_files = set(deliver(1, '{"source": "web"}').read().inputFiles())
    table = deliver(
        2, '{"tip": 5, "Tip": true, "geo": {"city": "Ulm"}, "a.b": 1, "list": [1]}'
    )
    assert existing_files < set(table.read().inputFiles())
    assert get_stored_types(table) == {
        "metadata.tip": "bigint",
        "metadata.Tip": "boolean",
        "metadata.geo.city": "string",
    }
    assert to_sorted_tuples(unpivot_added_columns(table)) == [
        (2, "metadata.Tip", "boolean", "true"),
        (2, "metadata.geo.city", "string", "Ulm"),
        (2, "metadata.tip", "number", "5"),
    ]


def test_type_widening_preserves_values_and_is_logged_once_after_retry(
    deliver, warehouse
):
    deliver(1, '{"tip": 5}')
    assert get_stored_types(deliver(2, '{"tip": 2.5}')) == {"metadata.tip": "double"}
    with pytest.raises(Stopped), fail_before_commit(DETAILS_TABLE):
        deliver(3, '{"tip": "none"}')
    deliver(3, '{"tip": "none"}')
    assert to_sorted_tuples(unpivot_added_columns(deliver(1, '{"tip": 5}'))) == [
        (1, "metadata.tip", "string", "5"),
        (2, "metadata.tip", "string", "2.5"),
        (3, "metadata.tip", "string", "none"),
    ]
    assert collect_columns(
        warehouse.read("schema_changes"), "delivery", "change", "stored_as"
    ) == [
        ("d1", "added", "bigint"),
        ("d2", "widened", "double"),
        ("d3", "widened", "string"),
    ]


def test_rejects_entire_delivery_exceeding_added_column_limit(
    deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(evolution, "MOST_ADDED_COLUMNS", 2)
    with pytest.raises(ValueError, match="more than 2 undocumented keys"):
        deliver(1, '{"a": 1, "b": 2, "c": 3}')
    assert not warehouse.table(DETAILS_TABLE).exists()


def test_plain_object_fast_path_matches_json_parser(spark, tmp_path, monkeypatch):
    payloads = [
        '{"source": "web", "user_agent": null, "a": 0, "b": ""}',
        '{"b":{"a":"inner","a":2},"a":"true","a":3}',
        '{"a": null, "a": 1, "b": "{}", "b": {"a": 4}}',
        '{"aa": " {x}, a: 1 ", "A": false, "a": 123456789012345678}',
        '{"b": {"c": "é"}, "d": {"a": 5}}',
        None,
    ]
    events_df = make_source_df(
        spark,
        "raw_payments",
        [make_payment("P", "L", None, metadata=text) for text in payloads],
    )

    def collect_with_patch(name: str, replacement: object) -> list[tuple]:
        with monkeypatch.context() as patch:
            patch.setattr(evolution, name, replacement)
            table = append_details(
                Warehouse(spark, str(tmp_path / name)), events_df, "first"
            )
        return to_sorted_tuples(unpivot_added_columns(table))

    fast_path_rows = collect_with_patch(
        "object_members", lambda _: raise_error("parsed").cast("map<string,string>")
    )
    assert len(fast_path_rows) == 10
    assert fast_path_rows == collect_with_patch("PLAIN_OBJECT", "(?!)")
