"""Cluster near-duplicate documents by SimHash fingerprint, using a table of Hamming distances to pivots.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on the
distance between them. The largest such difference prunes pairs, and only the remaining candidates are compared exactly.

The table also provides the blocking keys. Half of the pivots differ from the first pivot in disjoint pairs of bits, so
a flipped bit changes just one of their distances relative to the first. These pivots are grouped into families, and
near duplicates match on all but at most `max_distance` families. A *cell* is the block of rows that match on one
combination of families.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from claimloom.llm.components import union_components, with_component_ids
from claimloom.llm.documents import (
    IDENTITY,
    select_with_identity,
    text_bytes,
    iter_word_chunks,
)
from claimloom.llm.tasks import (
    Batches,
    Workspace,
    derive_columns,
    map_batches,
    rebatch_by_key,
)
from claimloom.operators.joins import null_safe_join
from claimloom.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_SIZE = 1_024
SEED = 42

_NEAR_PIVOTS = [0b11 << bit for bit in range(0, 64, 2)]
_FAR_PIVOTS = [xxh64_intdigest(b"pivot", seed) for seed in range(31)]
PIVOTS = np.array([0, *_NEAR_PIVOTS, *_FAR_PIVOTS], np.uint64).view(np.int64)

_MATCHING_FAMILIES = 4
_BATCH_ROWS = 1 << 15


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased. A text with too few words is a single shingle, and one with no words returns zero.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(data.lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's identity columns, `fingerprint`, and the smallest id in its cluster as `component_id`.

    Fingerprints within Hamming distance `max_distance` share an edge, and clusters are the connected components. Null,
    empty and blank texts have fingerprint zero and are clustered like any other; long texts are not truncated.
    Duplicate rows are preserved. Rows with a null id are clustered but never supply the `component_id`. Extra columns
    are ignored, and empty input returns an empty result.
    """
    texts = select_with_identity(docs, text_bytes())
    fingerprints = stage(
        derive_columns(
            texts,
            lambda data: (fingerprint(data, shingle_words),),
            ["data"],
            "fingerprint long",
        )
    )
    clusters = cluster_fingerprints(fingerprints, max_distance)
    return null_safe_join(fingerprints, clusters, ["fingerprint"])


def keep_one_per_class(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each `find_near_duplicates` cluster to the one row with the smallest id, preserving all columns.

    Null ids sort last, and ties are broken by text hash.
    """
    clustered_docs = find_near_duplicates(docs, shingle_words, max_distance)
    min_identity = F.min(struct(isnull("doc_id").alias("unnamed"), *IDENTITY)).alias(
        "first"
    )
    join_key = concat_ws(" ", *IDENTITY).alias("key")
    canonical_keys = (
        clustered_docs.groupBy("class_key")
        .agg(min_identity)
        .select("first.*")
        .select(join_key)
    )
    # Duplicate rows are dropped map-side before the window's shuffle, which the join reuses. A semi-join would be
    # pushed down below the window and shuffle the texts a second time.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    ranked_docs = (
        select_with_identity(docs, struct("*").alias("row"))
        .select(join_key, "row")
        .withColumn("number", row_number)
    )
    return ranked_docs.filter("number = 1").join(canonical_keys, "key").select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Map each distinct `fingerprint` to the smallest fingerprint (`class_key`) and `doc_id` in its cluster.

    Skewed cells with more than `cell_size` rows are split: their members are instead keyed by every fingerprint within
    half of `max_distance` (rounded up), each of which has a fixed number of neighbours. The result does not depend on
    `cell_size`.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4")
    with Workspace(fingerprints.sparkSession) as workspace:
        nodes = workspace.stage(
            fingerprints.groupBy(col("fingerprint").alias("node")).agg(
                F.min("doc_id").alias("first_id")
            )
        )
        distances = nodes.select("node", _pivot_distances())
        cells = distances.select(
            "node", explode(_cell_keys(max_distance)).alias("cell")
        )
        skewed_cells = workspace.stage(
            cells.groupBy("cell").count().filter(col("count") > cell_size)
        )
        skewed_nodes = (
            null_safe_join(cells, skewed_cells, ["cell"], "left_semi")
            .select("node")
            .distinct()
        )
        midpoint_cells = skewed_nodes.select(
            "node", explode(_hamming_neighbours((max_distance + 1) // 2)).alias("cell")
        )
        cell_assignments = null_safe_join(
            cells, skewed_cells, ["cell"], "left_anti"
        ).unionByName(midpoint_cells)

        partitioned = cell_assignments.repartition("cell").sortWithinPartitions("cell")
        edges = workspace.stage(
            map_batches(
                partitioned,
                partial(_links, max_distance=max_distance),
                "one long, other long",
            )
        )
        clusters = with_component_ids(nodes, edges, workspace)
        return stage(
            clusters.selectExpr(
                "node AS fingerprint", "root AS class_key", "component_id"
            )
        )


def _iter_shingles(data: bytes, size: int) -> Iterator[Iterator[bytes]]:
    buffer, num_words = [], 0
    for chunk in iter_word_chunks(data):
        buffer, num_words = buffer + chunk, num_words + len(chunk)
        yield map(b" ".join, zip(*(buffer[offset:] for offset in range(size))))
        buffer = buffer[max(0, len(buffer) - size + 1) :]
    if 0 < num_words < size:
        yield iter([b" ".join(buffer)])


def _pivot_distances() -> Column:
    distances = ", ".join(f"tinyint(bit_count(node ^ {pivot}L))" for pivot in PIVOTS)
    return expr(f"array({distances})").alias("distances")


def _cell_keys(max_distance: int) -> Column:
    families = np.array_split(
        np.arange(1, len(_NEAR_PIVOTS) + 1), max_distance + _MATCHING_FAMILIES
    )
    family_hashes = [
        f"xxhash64({index}, {', '.join(f'distances[{pivot}] - distances[0]' for pivot in family)})"
        for index, family in enumerate(families)
    ]
    family_subsets = combinations(range(len(families)), _MATCHING_FAMILIES)
    keys = ", ".join(
        " ^ ".join(f"codes[{family}]" for family in subset) for subset in family_subsets
    )
    return expr(
        f"transform(array(array({', '.join(family_hashes)})), codes -> array({keys}))[0]"
    )


def _hamming_neighbours(radius: int) -> Column:
    masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range(radius + 1)
        for bits in combinations(range(64), num_bits)
    ]
    masks_sql = ", ".join(
        f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
    )
    return expr(f"transform(array({masks_sql}), mask -> node ^ mask)")


def _links(batches: Batches, max_distance: int) -> Batches:
    """Yield a spanning forest of the near-duplicate pairs within cells: at most one edge per fingerprint per batch."""
    for batch in rebatch_by_key(batches, "cell", _BATCH_ROWS):
        cells = batch["cell"].to_numpy()
        fingerprints = batch["node"].to_numpy()
        distances = np.bitwise_count(
            (fingerprints[:, None] ^ PIVOTS).view(np.uint64)
        ).view(np.int8)
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(cells))
        for offset in count(1):
            left = left[left + offset < len(cells)]
            left = left[cells[left] == cells[left + offset]]
            if not len(left):
                break
            candidates = left[
                np.abs(distances[left] - distances[left + offset]).max(axis=1)
                <= max_distance
            ]
            differing_bits = (
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            ).view(np.uint64)
            matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
            union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            [nodes[roots][is_non_root], nodes[is_non_root]], names=["one", "other"]
        )
