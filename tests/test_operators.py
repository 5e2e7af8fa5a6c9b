"""Test generic operators against brute-force results and check partition balance under key skew."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, size, spark_partition_id, when

from duebook.operators.components import connected_components
from duebook.operators.copies import keep_first, with_first_value
from duebook.operators.hot_keys import HotKeys, find_frequent_keys
from duebook.operators.lookup import lookup_join
from duebook.operators.ranking import with_rank
from duebook.operators.sequences import Sequences, max_before, min_after, sum_before
from duebook.operators.sieve import apply_bloom_filter
from tests.books import make_df
from tests.compare import to_sorted_tuples, assert_tables_equal, collect_columns

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def wide(spark) -> SparkSession:
    """Return a session with 24 fixed shuffle partitions so that skew can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["7", "NULL"], ids=["hot value", "hot null"])
def skewed(request, wide) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one key.

    ``place`` is a unique sort key uncorrelated with ``id``.
    """
    return wide.range(NUM_ROWS, numPartitions=24).selectExpr(
        "id",
        f"if(id % 3 = 0, {request.param}, id % 1000) AS key",
        f"id * 7919 % {NUM_ROWS} AS place",
    )


def get_max_partition_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("partition", spark_partition_id()).toArrow()[
        "partition"
    ]
    return max(Counter(partition_ids.to_pylist()).values()) / NUM_ROWS


def group_by_key(df: DataFrame) -> list[list[tuple]]:
    sorted_rows = collect_columns(df, "key", "place", "id")
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[0])]


def test_keep_first_deduplicates_by_key(skewed):
    deduped_df = keep_first(skewed, ["key"], ["place"])
    assert collect_columns(deduped_df, "key", "place", "id") == [
        group[0] for group in group_by_key(skewed)
    ]


def test_with_first_value_annotates_all_rows_without_partition_skew(skewed):
    result_df = with_first_value(skewed, ["key"], ["place"], "id", "first_id")
    expected = {row[2]: group[0][2] for group in group_by_key(skewed) for row in group}
    assert collect_columns(result_df, "id", "first_id") == sorted(expected.items())
    assert (
        get_max_partition_share(result_df)
        < 0.12
        < get_max_partition_share(skewed.repartition("key"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join_without_partition_skew(wide, skewed, how):
    dimension_df = wide.range(1, 1000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed, dimension_df, ["key"], how)
    assert_tables_equal(joined_df, skewed.join(dimension_df, "key", how))
    assert get_max_partition_share(joined_df) < 0.12


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_finds_all_frequent_keys_with_bounded_count_error(skewed):
    counts = Counter(
        key for (key,) in collect_columns(skewed, "key") if key is not None
    )
    frequent_keys = to_sorted_tuples(find_frequent_keys(skewed, col("key"), 0.1))
    assert [key for key, _, _ in frequent_keys] == [
        key for key in counts if counts[key] > NUM_ROWS / 10
    ]
    for key, estimate, total in frequent_keys:
        assert total == counts.total()
        assert counts[key] <= estimate < counts[key] + total / 50


def test_uniform_or_empty_input_has_no_hot_keys(wide):
    assert not HotKeys.of(wide.range(NUM_ROWS), ["id"])
    assert not HotKeys.of(wide.range(0), ["id"])


def test_salt_count_scales_with_key_frequency(wide):
    df = wide.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, -1, if(id % 30 = 1, -2, id)) AS key"
    )
    salt_count = size(HotKeys.of(df, ["key"]).all_salts)
    keys_df = wide.range(-2, 1).toDF("key")
    assert to_sorted_tuples(keys_df.select("key", salt_count)) == [
        (-2, 4),
        (-1, 24),
        (0, 1),
    ]


def test_ranks_are_consecutive_across_partitions(skewed):
    ranked_df = with_rank(skewed, [desc("place")], "rank")
    assert collect_columns(ranked_df, "rank", "place") == [
        (rank, NUM_ROWS - rank) for rank in range(1, NUM_ROWS + 1)
    ]


def test_bloom_filter_matches_null_safe_semi_join(wide, skewed):
    keys_df = wide.range(0, 1000, 50).selectExpr("nullif(id, 0) AS wanted")
    expected_df = skewed.join(keys_df, expr("key <=> wanted"), "left_semi")
    assert_tables_equal(apply_bloom_filter(skewed, ["key"], keys_df), expected_df)


def test_running_aggregates_span_hot_key_partitions(skewed):
    order_col = col("place")
    sequences = Sequences.of(skewed, ["key"], [order_col]).with_running(
        total=sum_before(col("id")),
        previous=max_before(order_col),
        following=min_after(order_col),
    )
    expected = []
    for group in group_by_key(skewed):
        order_values = [None, *(row[1] for row in group), None]
        total = 0
        for i, (_, _, row_id) in enumerate(group):
            expected.append((row_id, total, order_values[i], order_values[i + 2]))
            total += row_id
    assert collect_columns(
        sequences.rows, "id", "total", "previous", "following"
    ) == sorted(expected)
    assert get_max_partition_share(sequences.rows) < 0.12


def test_running_aggregates_propagate_across_all_null_partitions(wide):
    df = wide.range(1000).selectExpr("id", "0 AS key")
    sparse_col = when(col("id").isin(0, 999), col("id"))
    sequences = Sequences.of(df, ["key"], [col("id")]).with_running(
        before=max_before(sparse_col), after=min_after(sparse_col)
    )
    counts = Counter(collect_columns(sequences.rows, "before", "after"))
    assert counts == {(None, 999): 1, (0, 999): 998, (0, None): 1}


def find_roots_brute_force(edges: list[tuple]) -> list[tuple]:
    components: dict[int, set] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ] * 2
    components_df = connected_components(make_df(spark, "one INT, other INT", edges))
    assert to_sorted_tuples(components_df) == find_roots_brute_force(edges)
