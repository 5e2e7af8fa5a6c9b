"""Test line numbering, headers and quoted line breaks in synthetic files split across tasks."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duebook.sources.files import InvalidHeaderError
from duebook.sources.layout import Warehouse
from duebook.sources.lines import number_lines, scan_lines
from duebook.sources.schemas import LOAN_FIELDS
from duebook.warehouse.publish import load_loan_file
from duebook.warehouse.refresh import refresh
from tests.books import LOAN_CSV_HEADER, to_csv_line, make_loan
from tests.compare import collect_records, collect_columns


@pytest.fixture
def splitting(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "10")
    return session


def write_csv(path: Path, columns: list[str], loans: list[dict]) -> None:
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(loans)


def test_lines_are_numbered_across_files_and_splits(splitting, tmp_path):
    lines = [f"line {number}" * bool(number % 50) for number in range(3000)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:1000]))
    (tmp_path / "b.csv").write_text("\r\n".join(lines[1000:]))
    with number_lines(scan_lines(splitting, str(tmp_path))) as numbered:
        assert numbered.rows.selectExpr("spark_partition_id()").distinct().count() > 5
        rows = (
            numbered.files.locate(numbered.rows.drop("file"))
            .toArrow()
            .sort_by("line_no")
            .to_pylist()
        )
    assert [(row["source_line"], row["line_text"]) for row in rows] == list(
        enumerate(lines, 1)
    )
    assert [(Path(row["file"]).name, row["file_line"]) for row in rows[999:1001]] == [
        ("a.csv", 1000),
        ("b.csv", 1),
    ]
    assert splitting.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_refresh_resolves_columns_from_each_file_header(splitting, tmp_path):
    loans = [make_loan(f"L{number}") for number in range(100)]
    write_csv(tmp_path / "loans.csv" / "a", list(LOAN_FIELDS), loans[:50])
    write_csv(
        tmp_path / "loans.csv" / "b", ["remark", *reversed(LOAN_FIELDS)], loans[50:]
    )
    warehouse = refresh(
        splitting, str(tmp_path), str(tmp_path / "warehouse"), tables=["raw_loans"]
    )
    assert (
        collect_records(
            warehouse.read("raw_loans").orderBy("line_no").select(*LOAN_FIELDS)
        )
        == loans
    )


@pytest.mark.parametrize(
    "header",
    [LOAN_CSV_HEADER.replace("status", "state"), f"{LOAN_CSV_HEADER},status", "L1"],
)
def test_rejects_header_with_missing_or_duplicate_columns(warehouse, tmp_path, header):
    (tmp_path / "loans.csv").write_text(f"{header}\n{to_csv_line(make_loan('L1'))}")
    with pytest.raises(InvalidHeaderError, match="loans.csv lacks or repeats .*status"):
        load_loan_file(warehouse, str(tmp_path / "loans.csv"))


def test_general_csv_supports_reordered_columns_and_multiline_records(
    splitting, tmp_path
):
    rng = random.Random(0)
    loans = [
        make_loan("L1", borrower_info='{\n  "employment": "a, b\\\\"\n}'),
        make_loan("L2", status=None),
    ]
    loans += [
        {
            key: "".join(rng.choices('a",\n\r', k=rng.randrange(5))) or None
            for key in LOAN_FIELDS
        }
        for _ in range(300)
    ]
    write_csv(tmp_path / "loans.csv", ["remark", *sorted(LOAN_FIELDS)], loans)
    line_count = (tmp_path / "loans.csv").read_bytes().count(b"\n")
    with open(tmp_path / "loans.csv", "a", newline="") as file:
        file.write('too,short\r\n"never\r\nclosed\r\n')

    warehouse = Warehouse(splitting, str(tmp_path / "warehouse"))
    loans_df = load_loan_file(
        warehouse, str(tmp_path / "loans.csv"), general_csv=True
    ).read()
    assert collect_records(loans_df.orderBy("line_no").select(*LOAN_FIELDS)) == loans
    positions = collect_columns(loans_df, "line_no", "record_lines", "loan_id_position")
    assert positions[:2] == [(2, 3, 5), (5, 1, 5)]
    assert collect_columns(
        warehouse.read("malformed_loan_lines"), "file_line", "reason"
    ) == [
        (line_count + 1, "field_count"),
        (line_count + 2, "broken_quoting"),
    ]
