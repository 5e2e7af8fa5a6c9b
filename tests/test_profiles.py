"""Test that column profiles are exact and shuffle size per value does not grow with column count.

All test data is synthetic.
"""

from duebook.quality.profiles import profile_column_completeness
from tests.compare import to_sorted_tuples
from tests.metering import capture_metrics

EDGE_CASE_VALUES_SQL = """SELECT * FROM VALUES
    ('a', 0.0D, 1, TIMESTAMP_NTZ '2025-01-01 00:00:00.000001', string(NULL), 'a'),
    ('a', double('-0.0'), 1, TIMESTAMP_NTZ '2025-01-01 00:00:00.000002', NULL, 'a'),
    ('A', double('NaN'), 2, NULL, NULL, 'a'),
    ('', double('NaN'), NULL, NULL, NULL, 'a '),
    ('\xa0', 1.0D, NULL, NULL, NULL, '1'),
    ('\xa0', NULL, NULL, NULL, NULL, 'null'),
    (NULL, NULL, NULL, NULL, NULL, NULL),
    (NULL, NULL, NULL, NULL, NULL, NULL)
AS odd(text, amount, term, paid_at, nothing, other_text)"""


def test_counts_null_blank_and_distinct_values_per_column_across_types(spark):
    df = spark.sql(EDGE_CASE_VALUES_SQL)
    tables = {"odd": df, "empty": df.select("text", "amount").limit(0)}
    assert to_sorted_tuples(profile_column_completeness(tables)) == [
        ("empty", "amount", 0, 0, 0, 0, None),
        ("empty", "text", 0, 0, 0, 0, None),
        ("odd", "amount", 8, 3, 0, 3, 5 / 8),
        ("odd", "nothing", 8, 8, 0, 0, 0),
        ("odd", "other_text", 8, 2, 0, 4, 6 / 8),
        ("odd", "paid_at", 8, 6, 0, 2, 2 / 8),
        ("odd", "term", 8, 5, 0, 2, 3 / 8),
        ("odd", "text", 8, 2, 3, 4, 3 / 8),
    ]


def test_shuffle_size_per_value_does_not_grow_with_column_count(spark):
    def measure_uncompressed_shuffle_bytes(num_columns: int) -> int:
        column_exprs = (
            f"string(id + 100000) AS column_{i}" for i in range(num_columns)
        )
        df = spark.range(12_000 // num_columns, numPartitions=2).selectExpr(
            *column_exprs
        )
        with capture_metrics(spark) as metrics:
            profile_column_completeness({"table": df}).collect()
        tasks = (
            event["Task Info"] for event in metrics.events if "Task Metrics" in event
        )
        task_metrics = (metric for task in tasks for metric in task["Accumulables"])
        return sum(
            int(metric["Update"])
            for metric in task_metrics
            if metric["Name"] == "data size"
        )

    assert (
        0
        < measure_uncompressed_shuffle_bytes(num_columns=12)
        < 1.1 * measure_uncompressed_shuffle_bytes(num_columns=2)
    )
