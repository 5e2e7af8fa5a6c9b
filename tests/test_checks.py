"""Test each data quality check type, loaded from a config file, on tables with arbitrary schemas."""

from datetime import date, datetime

import pytest

from duebook.quality.checks import find_failing_rows, load_suite, run_checks
from tests.books import make_df
from tests.compare import collect_records, collect_columns

SUITE = """
[visits]
named = { kind = "not_null", column = "branch" }
keyed = { kind = "unique", columns = ["id", "branch"] }
brief = { kind = "range", column = "hours", above = 0, at_most = 8 }
known = { kind = "accepted_values", column = "branch", values = ["north"], tolerated = true }
fresh = { kind = "freshness", column = "day", severity = "WARN" }
sized = { kind = "row_count", at_least = 4, at_most = 4 }
shown = { kind = "accepted_values", column = "branch", values = ["north"], list_offenders = true }
sited = { kind = "references", column = "branch", parent_table = "sites", parent_column = "name" }
"""


@pytest.fixture
def suite(tmp_path) -> list:
    (tmp_path / "suite.toml").write_text(SUITE)
    return load_suite(tmp_path / "suite.toml")


@pytest.fixture
def tables(spark) -> dict:
    visits = [
        (1, "north", 8.0, date(2025, 1, 1)),
        (1, "north", None, date(2025, 3, 1)),
        (2, "south", 0.0, None),
        (3, None, float("nan"), None),
    ]
    return {
        "visits": make_df(
            spark, "id INT, branch STRING, hours DOUBLE, day DATE", visits
        ),
        "sites": make_df(spark, "name STRING", [("north",), ("north",), (None,)]),
    }


def test_each_check_reports_status_and_metrics(suite, tables):
    results = {
        row["check_name"]: row for row in collect_records(run_checks(suite, tables.get))
    }
    assert {
        name: (row["passed"], row["bad_count"]) for name, row in results.items()
    } == {
        "named": (False, 1),
        "keyed": (False, 2),
        "brief": (False, 2),
        "known": (True, 2),
        "fresh": (True, None),
        "sized": (True, None),
        "shown": (False, 2),
        "sited": (False, 2),
    }
    assert {row["row_count"] for row in results.values()} == {4}
    assert [results[name]["invalid_values"] for name in ("known", "shown")] == [
        None,
        "null,south",
    ]
    assert results["fresh"]["newest_record"] == datetime(2025, 3, 1)
    assert results["sited"]["orphan_pct"] == 50
    assert results["brief"]["description"] == "hours is above 0 and at most 8"


def test_failing_rows_include_record_id_and_check_name(suite, tables):
    failing_df = find_failing_rows(suite, tables.get, {"visits": "id"})
    assert collect_columns(failing_df, "record_id", "check_name") == [
        *(("2", name) for name in ("brief", "known", "shown", "sited")),
        *(("3", name) for name in ("brief", "known", "named", "shown", "sited")),
    ]


def test_unknown_kind_raises_error_with_check_name(tmp_path):
    (tmp_path / "suite.toml").write_text('[visits.odd]\nkind = "horoscope"')
    with pytest.raises(ValueError, match="visits.odd"):
        load_suite(tmp_path / "suite.toml")
