from __future__ import annotations

import math
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from claimloom.llm import embeddings, queries
from claimloom.llm.embeddings import (
    find_candidate_block_pairs,
    find_candidate_interval_pairs,
    split_into_waves,
    find_near_duplicate_vectors,
    choose_block_size,
)
from claimloom.llm.tasks import Workspace
from tests.llm.corpus import (
    find_connected_components,
    create_df,
    sort_rows,
    read_table_rows,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows):
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (_, vector) in enumerate(rows)
        if vector
        and None not in vector
        and any(vector)
        and all(map(math.isfinite, vector))
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.9
    ]
    components = find_connected_components(range(len(rows)), edges)
    degree = Counter(chain(*edges))
    for index, (vec_id, _) in enumerate(rows):
        min_id = min(
            {rows[member][0] for member in components[index]} - {None}, default=None
        )
        yield vec_id, degree[index], min_id, vec_id is not None and vec_id == min_id


def assert_matches_brute_force(spark, rows, **options):
    result_df = find_near_duplicate_vectors(
        create_df(spark, rows, VECTOR_SCHEMA), **options
    )
    assert sort_rows(result_df.collect()) == sort_rows(brute_force(rows))


def test_handles_edge_case_vectors(spark):
    vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [math.inf, 1],
        [1, 0],
        [1, -0.0],
    ]
    vectors += [
        [1e200, 1e199],
        [1e-200, 0],
        [0.8, 0.5],
        [-1, 0],
        [1, 0, 0],
        [2, 0, 0.1],
        [1] * 5_000,
        [2] * 5_000,
    ]
    rows = [
        *enumerate(vectors),
        (8, [1, 0]),
        (None, [1, 0.01]),
        (None, [0, -1]),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, sample_vectors=3)


@pytest.mark.parametrize(("dimensions", "block_size"), [(3, 9), (12, 100), (12, 5_000)])
def test_near_duplicates_match_brute_force(spark, dimensions, block_size):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(40 * dimensions, dimensions))
    dense_cluster = random_vectors[0] + 0.3 * rng.normal(size=(200, dimensions))
    vectors = np.concatenate(
        [random_vectors, dense_cluster, dense_cluster[:20]]
    ).tolist()
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    assert_matches_brute_force(spark, rows, block_bytes=8 * dimensions * block_size)


def test_prunes_distant_blocks_and_intervals(spark, monkeypatch):
    collinear_df = spark.range(100).selectExpr(
        "id AS block", "concat(array(double(id)), array_repeat(0D, 7)) AS point"
    )
    with Workspace(spark) as workspace:
        block_pairs = sorted(
            map(
                tuple,
                find_candidate_block_pairs(collinear_df, 1.5, workspace).collect(),
            )
        )
    assert block_pairs == [
        (left, right)
        for left in range(100)
        for right in (left, left + 1)
        if right < 100
    ]

    monkeypatch.setattr(embeddings, "_LEAF_VECTORS", 1)
    interval_pairs = find_candidate_interval_pairs(
        np.arange(100.0)[:, None], slice(0, 100), slice(0, 100), 1.5
    )
    assert (
        sorted(
            tuple(sorted((left.start, right.start))) for left, right in interval_pairs
        )
        == block_pairs
    )


def test_waves_cover_each_pair_once_and_limit_block_replication(spark):
    all_pairs = [(left, right) for left in range(40) for right in range(left, 40)]
    pairs_df = create_df(spark, all_pairs, "one long, other long").select(
        "one", "other"
    )
    waves = [wave.collect() for wave in split_into_waves(pairs_df, copies=8)]
    assert sorted(map(tuple, chain(*waves))) == all_pairs
    assert max(sum(len(set(pair)) for pair in wave) for wave in waves) < 1.25 * 8 * 40


def test_merges_edges_across_waves(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(12, 64)), 10, axis=0) + 0.33 * rng.normal(
        size=(120, 64)
    )
    assert_matches_brute_force(
        spark, list(enumerate(vectors.tolist())), block_bytes=8 * 64 * 14, wave_copies=2
    )


def test_block_size_uses_all_cores_within_memory_limit():
    assert choose_block_size(100_000, 64, 32 << 20, cores=25) == 10_000
    assert choose_block_size(10**9, 1_024, 32 << 20, cores=25) == 4_096
    assert choose_block_size(10**9, 2, 32 << 20, cores=25) == 65_536
    assert choose_block_size(10, 10**7, 32 << 20, cores=25) == 1


def test_handles_input_without_valid_vectors(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, None)])


def test_query_matches_brute_force(spark, generated):
    expected = brute_force(
        read_table_rows(generated, "embeddings", "vec_id", "embedding")
    )
    assert sort_rows(
        queries.embedding_classes(spark, generated.folder).collect()
    ) == sort_rows(expected)
