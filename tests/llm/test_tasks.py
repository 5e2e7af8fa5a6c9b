"""Tests for the byte limit on batches passed to Python tasks."""

import pytest

from duebook.llm.tasks import MAX_BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_batches

TEXT_BYTES = 100_000


@pytest.mark.parametrize("chosen", [None, 3 * MAX_BATCH_BYTES])
def test_batch_size_respects_default_limit_or_session_override(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, chosen)
    texts_df = session.range(300, numPartitions=1).selectExpr(
        f"rpad(id, {TEXT_BYTES}) AS text"
    )
    batch_sizes_df = map_batches(
        texts_df, lambda batches: ({"n": [len(batch)]} for batch in batches), "n INT"
    )
    row_counts = [row.n for row in batch_sizes_df.collect()]
    assert sum(row_counts) == 300
    assert max(row_counts) == pytest.approx(
        (chosen or MAX_BATCH_BYTES) / TEXT_BYTES, abs=1
    )
