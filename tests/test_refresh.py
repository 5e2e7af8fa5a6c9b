"""Tests for the full refresh and the CLI, using two small synthetic source files."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from duebook.catalog import JOBS
from duebook.cli import main
from duebook.sources.layout import Warehouse
from duebook.sources.schemas import PAYMENT_KEYS
from duebook.warehouse.export import publish_catalog
from duebook.warehouse.gate import StagingValidationError, stage_strictly
from duebook.warehouse.publish import ingest_payments_jsonl
from duebook.warehouse.refresh import TABLE_DEPENDENCIES, refresh
from tests.books import (
    LOAN_CSV_HEADER,
    make_borrower_json,
    to_csv_line,
    to_json_line,
    make_loan,
    make_payment,
    make_source_df,
    update,
    write_source,
)
from tests.compare import (
    to_sorted_tuples,
    assert_tables_equal,
    collect_records,
    collect_columns,
    run_reference_sql,
)
from tests.failures import Stopped, fail_before_commit

LOANS = [
    make_loan(
        "L1",
        origination_date="2025-01-05",
        borrower_info=make_borrower_json(credit_score=655),
    ),
    make_loan("L2", origination_date="28-Dec-2024", product_type="AUTO"),
    make_loan(
        "L3", customer_id="C2", product_type="Student", principal_amount="$9,000.00"
    ),
    make_loan("L4", customer_id="C3", product_type="boat", status="closed"),
    make_loan("L1", customer_id="C9"),
    make_loan("L5", interest_rate="7.5%"),
]
PAYMENTS = [
    make_payment("P1", "L1", "2025-02-01T23:59:00"),
    make_payment("P2", "L1", "2025-04-02T19:01:00-05:00"),
    make_payment("P3", "L2", "2025-02-01"),
    make_payment("P4", "L2", "2025-04-02"),
    make_payment("P5", "L3", "2025-02-15"),
    make_payment("P6", "L4", "2025-01-20"),
    make_payment("P7", "L4", "2025-04-01", amount="-1"),
    make_payment("P8", "L404", "2025-03-01"),
    make_payment("P1", "L1", "2025-03-01"),
]
EXPECTED_REPORT = [("auto", 2, 1, 50.0)]


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("sources")
    (source_dir / "loans.csv").write_text(
        "\r\n".join([LOAN_CSV_HEADER, *map(to_csv_line, LOANS), 'L6,"C'])
    )
    (source_dir / "payments.jsonl").write_text(
        "\n".join([*map(to_json_line, PAYMENTS), "", "[]"])
    )
    return str(source_dir)


@pytest.fixture(scope="module")
def built(spark, sources, tmp_path_factory) -> Warehouse:
    return refresh(spark, sources, str(tmp_path_factory.mktemp("built")))


def get_table_versions(warehouse: Warehouse) -> dict[str, int]:
    return {name: warehouse.table(name).latest().version for name in TABLE_DEPENDENCIES}


def test_refresh_records_metrics_for_every_table(built, sources):
    metrics = built.read("run_metrics")
    assert collect_columns(
        metrics, "table_name", "row_count", "rows_rejected", "orphan_payments"
    ) == [
        ("dim_customers", 3, None, None),
        ("dim_dates", 97, None, None),
        ("dim_loans", 4, None, None),
        ("fct_payments", 8, None, 1),
        ("raw_loans", 6, None, None),
        ("raw_payments", 9, None, None),
        ("rpt_delinquency", 1, None, None),
        ("stg_loans", 4, 2, None),
        ("stg_payments", 8, 1, None),
    ]
    assert collect_columns(
        metrics.where("layer = 'raw'"), "source", "malformed_lines"
    ) == [
        (f"{sources}/loans.csv", 1),
        (f"{sources}/payments.jsonl", 1),
    ]


def test_refresh_builds_star_schema_and_report(built):
    assert to_sorted_tuples(built.read("rpt_delinquency")) == EXPECTED_REPORT
    assert (
        built.read("dim_customers").where("customer_id = 'C1'").first().credit_score
        == 655
    )
    sunday = built.read("dim_dates").where("date_key = 20250105")
    assert to_sorted_tuples(sunday) == [(20250105, date(2025, 1, 5), 2025, 1, 1, 5, 0)]
    facts = built.read("fct_payments").where("payment_id IN ('P2', 'P8')")
    assert collect_columns(facts, "customer_id", "payment_date_key") == [
        ("C1", 20250403),
        (None, 20250301),
    ]


def test_malformed_and_rejected_records_are_quarantined(built, sources):
    assert collect_columns(
        built.read("malformed_loan_lines"), "file_line", "reason", "line_text"
    ) == [(8, "broken_quoting", 'L6,"C')]
    malformed = collect_columns(
        built.read("malformed_payment_lines"), "file", "file_line", "reason"
    )
    assert malformed == [(f"file:{sources}/payments.jsonl", 11, "not_object")]
    assert collect_columns(
        built.read("loan_rejects"), "file_line", "reason", "original.interest_rate"
    ) == [
        (6, "duplicate_id", "0"),
        (7, "bad_number", "7.5%"),
    ]
    rejects = collect_columns(
        built.read("payment_rejects"), "file", "file_line", "payment_id"
    )
    assert rejects == [(f"file:{sources}/payments.jsonl", 9, "P1")]


def test_failed_checks_are_recorded_without_aborting_refresh(built):
    results = {
        (r["table_name"], r["check_name"]): r
        for r in collect_records(built.read("check_results"))
    }
    assert len(results) == 13 and all(
        result["description"] for result in results.values()
    )
    assert {key for key, result in results.items() if not result["passed"]} == {
        ("stg_loans", "row_count"),
        ("stg_loans", "valid_product_type"),
        ("stg_payments", "row_count"),
        ("stg_payments", "positive_amount"),
    }
    assert results["stg_loans", "valid_product_type"]["invalid_values"] == "boat"
    assert results["stg_payments", "freshness"]["newest_record"] == datetime(
        2025, 4, 3, 0, 1
    )
    assert results["fct_payments", "referential_integrity"]["orphan_pct"] == 12.5


def test_interrupted_refresh_resumes_without_source_files(
    spark, sources, built, warehouse
):
    with fail_before_commit("fct_payments"), pytest.raises(Stopped):
        refresh(spark, sources, warehouse.folder.path)
    assert not warehouse.table("fct_payments").exists()

    refresh(spark, f"{sources}/gone", warehouse.folder.path, resume=True)
    assert get_table_versions(warehouse) == dict.fromkeys(TABLE_DEPENDENCIES, 1)
    for name in (*TABLE_DEPENDENCIES, "check_results"):
        assert_tables_equal(warehouse.read(name), built.read(name))


def test_partial_refresh_builds_missing_dependencies_and_overwrites_selected_tables(
    spark, sources, built, warehouse
):
    for _ in range(2):
        refresh(spark, sources, warehouse.folder.path, tables=["dim_customers"])
    written = {
        name: version
        for name, version in get_table_versions(warehouse).items()
        if version
    }
    assert written == {"raw_loans": 1, "stg_loans": 1, "dim_customers": 2}

    refresh(spark, sources, warehouse.folder.path, resume=True)
    assert (
        get_table_versions(warehouse)["stg_loans"],
        get_table_versions(warehouse)["dim_customers"],
    ) == (2, 3)
    for name in (*TABLE_DEPENDENCIES, "loan_rejects"):
        assert_tables_equal(warehouse.read(name), built.read(name))
    with pytest.raises(ValueError, match="dim_planets"):
        refresh(spark, sources, warehouse.folder.path, tables=["dim_planets"])


def test_strict_staging_failure_preserves_previous_table(spark, sources, warehouse):
    raw_loans = make_source_df(
        spark, "raw_loans", [make_loan("old"), make_loan("old"), make_loan(None)]
    )
    result = stage_strictly(warehouse, "stg_loans", raw_loans)
    assert (result.published, result.tolerated_rows) == (True, 2)
    with pytest.raises(
        StagingValidationError, match="bad_number at line 7 of .*loans.csv"
    ):
        refresh(spark, sources, warehouse.folder.path, strict=True)
    assert collect_columns(warehouse.read("stg_loans"), "loan_id") == [("old",)]
    assert warehouse.read("stg_payments").count() == 8


def test_payment_ingestion_preserves_source_values(spark, small_book):
    def normalize_rows(rows: list[dict]) -> list[str]:
        return sorted(
            repr([parse_value(row[name]) for name in PAYMENT_KEYS]) for row in rows
        )

    def parse_value(text: str | None) -> object:
        try:
            return text and json.loads(text)
        except ValueError:
            return text

    expected = run_reference_sql("payment_file_records", small_book).to_pylist()
    assert normalize_rows(
        collect_records(ingest_payments_jsonl(spark, small_book))
    ) == normalize_rows(expected)


def test_jobs_read_refreshed_warehouse(spark, built):
    assert (
        to_sorted_tuples(JOBS["rpt_delinquency"](spark, built.folder.path))
        == EXPECTED_REPORT
    )
    causes = JOBS["orphan_causes"](spark, built.folder.path)
    assert collect_columns(causes, "loan_id", "cause") == [("L404", "unknown_loan")]
    outcomes = JOBS["payment_reconciliation"](spark, built.folder.path)
    assert collect_columns(outcomes, "outcome", "row_count") == [
        ("attributed", 7),
        ("duplicate_id", 1),
        ("orphan", 1),
    ]


def test_delinquent_payment_gap_is_traced_to_source_lines(spark, built):
    trace = JOBS["delinquency_source_trace"](spark, built.folder.path)
    assert to_sorted_tuples(trace) == [(2, "P2", "L1", "auto", 61, 2, 1, 1, 9)]


def test_catalog_matches_published_parquet_files(spark, built):
    catalog = {
        (r["table_name"], r["column_name"]): r
        for r in collect_records(publish_catalog(built))
    }
    assert len(catalog) == 78
    amount = catalog["fct_payments", "amount"]
    customer = catalog["fct_payments", "customer_id"]
    assert (amount["data_type"], amount["row_count"], amount["control_total"]) == (
        "DOUBLE",
        8,
        701,
    )
    assert (customer["null_count"], customer["control_total"]) == (1, None)
    assert_tables_equal(
        spark.read.parquet(*amount["paths"]), built.read("fct_payments")
    )


def test_reports_and_checks_reflect_incremental_loads_until_next_refresh(
    spark, sources, warehouse, tmp_path
):
    warehouse_dir = warehouse.folder.path
    landing_dir = tmp_path / "payments"
    events = [
        make_payment("P9", "L3", "2025-09-01"),
        make_payment("P2", "L1", "2025-03-20"),
    ]
    write_source(landing_dir / "1.parquet", "raw_payments", events)
    late_arriving_loan = update(1, 1, "L404", customer_id="C4")
    write_source(tmp_path / "loans" / "1.parquet", "loan_updates", [late_arriving_loan])
    refresh(spark, sources, warehouse_dir)
    main(["update-loans", str(tmp_path / "loans"), warehouse_dir])
    for _ in range(2):
        main(["load", str(landing_dir), warehouse_dir])

    updated_report = [("auto", 2, 0, 0.0), ("student", 1, 1, 100.0)]
    assert to_sorted_tuples(warehouse.read("rpt_delinquency")) == updated_report
    assert (
        to_sorted_tuples(JOBS["rpt_delinquency"](spark, warehouse_dir))
        == updated_report
    )
    assert collect_columns(
        JOBS["source_freshness"](spark, warehouse_dir), "source", "newest", "row_count"
    ) == [
        ("loans", date(2025, 1, 15), 5),
        ("payments", date(2025, 9, 1), 9),
    ]
    assert JOBS["orphan_payments"](spark, warehouse_dir).isEmpty()
    assert (
        JOBS["date_key_coverage"](spark, warehouse_dir).first().uncovered_payments == 0
    )
    assert warehouse.read("dim_customers").count() == 4
    assert set(collect_columns(warehouse.read("check_results"), "row_count")) == {
        (5,),
        (9,),
    }

    assert (
        to_sorted_tuples(refresh(spark, sources, warehouse_dir).read("rpt_delinquency"))
        == EXPECTED_REPORT
    )
    main(["load", str(landing_dir), warehouse_dir])
    assert to_sorted_tuples(warehouse.read("rpt_delinquency")) == updated_report
    assert (
        warehouse.read("fct_payments").count(),
        warehouse.read("dim_loans").count(),
    ) == (9, 4)


def test_incremental_jobs_backfill_from_refreshed_warehouse(spark, built):
    partitioned_facts = JOBS["fct_payments_incremental"](spark, built.folder.path)
    assert_tables_equal(
        partitioned_facts.drop("payment_month"), built.read("fct_payments")
    )
    flags = JOBS["stream_delinquency_flags"](spark, built.folder.path)
    assert collect_columns(flags, "loan_id", "max_gap_days") == [("L1", 61), ("L2", 60)]


def test_cli_refreshes_checks_and_queries_warehouse(spark, sources, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "saved")
    assert main(["check", warehouse_dir]) == 1
    assert "no complete table" in capsys.readouterr().err
    assert main(["refresh", sources, warehouse_dir]) == 0
    assert main(["check", warehouse_dir]) == 1
    assert (
        main(
            [
                "sql",
                warehouse_dir,
                "SELECT * FROM rpt_delinquency",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert to_sorted_tuples(spark.read.parquet(output_dir)) == EXPECTED_REPORT

    for args, expected in [
        (["run", "orphan_payments", warehouse_dir], "L404"),
        (["history", warehouse_dir], "check_results"),
        (["paths", warehouse_dir, "--tables", "dim_dates"], "modeled/dim_dates/write="),
        (["lineage"], "fct_payments <- stg_payments, dim_loans"),
        (["jobs"], "rpt_delinquency: Publish"),
    ]:
        capsys.readouterr()
        assert main(args) == 0
        assert expected in capsys.readouterr().out


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"`{name}`" not in job_docs] == []
