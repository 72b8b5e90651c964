from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from claimloom.llm.tasks import Workspace, sample_by_hash, split_batches, rebatch_by_key
from claimloom.sources.files import has_committed_output


def test_sample_selects_lowest_hashes_regardless_of_partitioning(spark):
    expected = spark.range(20_000).orderBy(xxhash64("id")).limit(50).collect()
    assert (
        sample_by_hash(spark.range(20_000).repartition(7), ["id"], 50).collect()
        == expected
    )
    assert sample_by_hash(spark.range(9), ["id"], 50).count() == 9


def test_rebatch_splits_only_at_key_boundaries():
    keys = [1, 1, 1, 2, 3, 3, 3, 3, 3, 4, 5, 5]
    batches = [
        pa.record_batch({"key": keys[start : start + 2]})
        for start in range(0, len(keys), 2)
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 2)
    ]
    assert rebatched == [[1, 1, 1], [2, 3, 3, 3, 3, 3], [4, 5, 5]]


def test_split_batches_isolates_oversized_row():
    batch = pa.record_batch({"text": ["a", "b", "c" * 1_000, "d"]})
    assert [chunk.num_rows for chunk in split_batches([batch, batch[:0]], 100)] == [
        2,
        1,
        1,
    ]


def test_workspace_removes_files_and_restores_config_on_error(spark):
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    original_value = spark.conf.get(config_key)
    with pytest.raises(InterruptedError), Workspace(
        spark, {config_key: "7"}
    ) as workspace:
        assert (
            workspace.stage(spark.range(3)).count(),
            spark.conf.get(config_key),
        ) == (3, "7")
        raise InterruptedError
    assert spark.conf.get(config_key) == original_value and not has_committed_output(
        spark, workspace.folder
    )
