"""Tests for atomic table commits and scratch storage in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from duebook.sources.table import Partitioning, Table
from duebook.storage import (
    Folder,
    Journal,
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from tests.compare import to_sorted_tuples, collect_columns

PARTITION_BY_TENS = Partitioning("tens", "id DIV 10")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(Folder(spark, str(tmp_path / "table")))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_records_metrics_and_preserves_reader_snapshots(spark, table):
    snapshot_df = table.replace(spark.range(3)).read()
    table.replace(
        spark.range(5, 7), measures={"total": F.sum("id")}, notes={"source": "range"}
    )
    assert to_sorted_tuples(table.read()) == [(5,), (6,)]
    assert snapshot_df.count() == 3
    metrics = table.latest().metrics
    assert (metrics["row_count"], metrics["total"], metrics["source"]) == (
        2,
        11,
        "range",
    )
    assert [commit.metrics["row_count"] for commit in table.history()] == [3, 2]
    assert len(table.superseded()) == 1


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    table.draft(spark.range(100))
    with pytest.raises(Exception, match="no space"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('no space'), id) AS id")
        )
    assert Table(table.folder).read().count() == 3


def test_write_with_mismatched_schema_is_rejected(spark, table, warehouse):
    with pytest.raises(TypeError, match="takes date_key INT"):
        warehouse.table("dim_dates").replace(spark.range(1))
    with pytest.raises(TypeError, match="takes id BIGINT; not id INT"):
        table.replace(spark.range(1)).append(
            spark.range(1).selectExpr("int(id) AS id"), "next"
        )
    assert warehouse.table_names() == [] and table.read().count() == 1


def test_append_tracks_loaded_batches(spark, table):
    table.append(spark.range(2), "first").append(spark.range(2, 3), "second")
    reopened = Table(table.folder)
    assert reopened.has_loaded("first") and not reopened.has_loaded("third")
    assert to_sorted_tuples(reopened.read_last_batch()) == [(2,)]
    assert reopened.read().count() == 3


def test_merge_rewrites_only_partitions_with_matched_rows(spark, table):
    initial_df = spark.range(31).selectExpr("nullif(id, 30) AS id", "'old' AS value")
    unchanged_files = set(
        table.replace(initial_df, PARTITION_BY_TENS).read(["0", "2"]).inputFiles()
    )
    updates_df = initial_df.where("id = 15 OR id IS NULL").withColumn(
        "value", lit("new")
    )
    merged_df = table.merge(updates_df, updates_df, ["id"]).read()
    assert merged_df.count() == 31
    assert collect_columns(merged_df.where("value = 'new'"), "id") == [(15,), (None,)]
    assert unchanged_files < set(merged_df.inputFiles())
    rewritten_partitions = [Path(path).name for path in table.superseded()]
    assert rewritten_partitions == ["tens=1", "tens=__HIVE_DEFAULT_PARTITION__"]


@pytest.mark.parametrize("partitioning", [None, PARTITION_BY_TENS])
def test_external_readers_read_current_paths_and_fail_on_table_root(
    spark, table, partitioning
):
    table.replace(spark.range(30), partitioning).replace(spark.range(20), partitioning)
    assert spark.read.parquet(*table.paths()).count() == 20
    file_globs = [f"{path}/*.parquet" for path in table.paths()]
    assert len(duckdb.read_parquet(file_globs).fetchall()) == 20
    for read_table_root in (
        lambda: spark.read.parquet(table.folder.path).count(),
        lambda: spark.read.schema("id BIGINT").parquet(table.folder.path).count(),
        lambda: pq.read_table(table.folder.path),
        lambda: duckdb.read_parquet(f"{table.folder.path}/**/*.parquet").fetchall(),
    ):
        with pytest.raises(Exception, match="only-the-current-paths"):
            read_table_root()


def test_commit_size_stays_bounded_across_appends(spark, table, monkeypatch):
    monkeypatch.setattr("duebook.sources.table.MOST_APPENDS", 4)
    large_batch_paths = table.append(
        spark.range(100, 100_000, numPartitions=1), "large"
    ).paths()
    for batch_index in range(12):
        table.tidy().append(
            spark.range(batch_index, batch_index + 1, numPartitions=1),
            f"small {batch_index}",
        )
    commit_files = sorted(Path(table.folder.path).glob("_commits/*.json"))
    sizes = [path.stat().st_size for path in commit_files]
    assert max(sizes) < max(sizes[:4]) + 10
    assert all(table.has_loaded(f"small {batch_index}") for batch_index in range(12))
    assert table.read().count() == 99_912 and set(large_batch_paths) < set(
        table.paths()
    )
    assert not table.replace(spark.range(1)).has_loaded("large")


def test_journal_rejects_conflicting_writes_to_same_entry(spark, tmp_path):
    first_writer, second_writer = (
        Journal(Folder(spark, str(tmp_path))) for _ in range(2)
    )
    first_writer.write(1, {"by": "one"})
    with pytest.raises(FileExistsError):
        second_writer.write(1, {"by": "other"})
    assert second_writer.latest() == (1, {"by": "one"})


def test_new_reader_finds_latest_entry_for_any_journal_length(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for entry_number in range(1, 20):
        Journal(folder).write(entry_number, {"number": entry_number})
        assert Journal(folder).latest() == (entry_number, {"number": entry_number})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_temporary_folder_cleanup_preserves_sibling_folders(spark):
    sibling_folder = create_scratch_folder(spark)
    with temporary_folder(spark) as folder:
        folder.write_text("note", "text")
    assert not Path(folder.path).exists() and sibling_folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
