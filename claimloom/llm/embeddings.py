"""Find near-duplicate vectors with the epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least t are within epsilon = sqrt(2 - 2t) of each other, and projection never
increases that distance. Vectors are sorted by their cell in an epsilon-wide grid over the leading principal axes.
Intervals of the sorted sequence are joined recursively, pruning pairs whose bounding boxes are more than epsilon apart.
Spark narrows the full sequence down to pairs of *blocks*, and each task narrows those down to small matrix products.

The join is exact, but pruning depends on the data: if the spread along the leading axes is small relative to epsilon,
nothing is pruned and the runtime is quadratic in the number of distinct vectors. Disk usage is not, because block
pairs are joined in sequential *waves*, each of which releases its shuffle files before the next starts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

from claimloom.llm.components import union_components, with_component_ids
from claimloom.llm.tasks import Batches, Workspace, map_batches, sample_by_hash
from claimloom.operators.joins import null_safe_join, union_all
from claimloom.operators.ordering import with_row_number
from claimloom.sources.scratch import stage

MIN_COSINE = 0.9
GRID_AXES = 8
BLOCK_BYTES = 32 << 20
WAVE_COPIES = 8
SAMPLE_VECTORS = 4_096

_FAN_OUT_BITS = 5
_LEAF_VECTORS = 512
_MOST_BLOCK_VECTORS = 1 << 16
_ROUNDING_MARGIN = 1e-9
_USABLE = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_bytes: int = BLOCK_BYTES,
    sample_vectors: int = SAMPLE_VECTORS,
    wave_copies: int = WAVE_COPIES,
) -> DataFrame:
    """Return each input row's `vec_id`, `n_links`, `component_id` (minimum id in its connected component) and `kept`.

    Two rows are linked if the cosine similarity of their `embedding` is at least `min_cosine` in double precision.
    Links are counted within each task, so dense clusters are never materialised as pairs. The axes are fitted on at
    most `sample_vectors` vectors, each block holds at most `block_bytes`, and each wave shuffles about `wave_copies`
    copies of the vectors. None of these three settings affects the result.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Identical vectors are always linked, including those of duplicate rows. A row with a
    null id is linked as usual, but never supplies the `component_id` and is not kept. Other columns are ignored, and
    empty input gives an empty result.
    """
    if wave_copies < 1:
        raise ValueError("wave_copies must be at least 1")
    epsilon = math.sqrt(2 - 2 * min_cosine + _ROUNDING_MARGIN)
    rows = embeddings.selectExpr(
        "CAST(vec_id AS long)", "transform(embedding, x -> double(x) + 0D) AS vector"
    )
    rows = rows.withColumn("vector", when(expr(_USABLE), col("vector")))
    with Workspace(embeddings.sparkSession) as workspace:
        distinct_vectors = (
            rows.dropna(subset="vector")
            .groupBy("vector")
            .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        )
        nodes, metrics = workspace.stage_and_measure(
            distinct_vectors.withColumn("node", monotonically_increasing_id()),
            vectors=count("*"),
            longest=F.max(size("vector")),
        )
        ranked = _with_grid_rank(
            nodes, _compute_principal_axes(nodes, sample_vectors), epsilon, workspace
        )
        cores = embeddings.sparkSession.sparkContext.defaultParallelism
        block_size = choose_block_size(
            metrics["vectors"], metrics["longest"] or 1, block_bytes, cores
        )
        blocked_vectors = ranked.withColumn(
            "block", expr(f"(rank - 1) DIV {block_size}")
        )

        waves = split_into_waves(
            find_candidate_block_pairs(blocked_vectors, epsilon, workspace), wave_copies
        )
        matches = union_all(
            workspace.stage(
                _compare_block_pairs(blocked_vectors, pairs, min_cosine, epsilon)
            )
            for pairs in waves
        )
        components = with_component_ids(
            nodes, matches.selectExpr("node AS one", "root AS other"), workspace
        )
        node_stats = components.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        result = null_safe_join(rows, node_stats, ["vector"], "left").selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return stage(
            result.withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
        )


def choose_block_size(vectors: int, length: int, block_bytes: int, cores: int) -> int:
    """Return the largest block size, in vectors, that fits in memory and gives each core about two block pairs.

    Larger blocks are preferred because every additional block shuffles another copy of the vectors.
    """
    size_for_parallelism = max(
        _LEAF_VECTORS, math.ceil(vectors / math.ceil(2 * math.sqrt(cores)))
    )
    return max(
        1, min(size_for_parallelism, block_bytes // (8 * length), _MOST_BLOCK_VECTORS)
    )


def split_into_waves(pairs: DataFrame, copies: int) -> list[DataFrame]:
    """Split candidate block pairs into the fewest waves that each replicate a block at most `copies` times on average."""
    n_pairs, n_blocks = pairs.selectExpr("count(*)", "count_if(one = other)").first()
    n_waves = (
        math.ceil((2 * n_pairs - n_blocks) / (copies * n_blocks)) if n_blocks else 1
    )
    return [
        pairs.filter(pmod(xxhash64("one", "other"), lit(n_waves)) == wave)
        for wave in range(n_waves)
    ]


def find_candidate_block_pairs(
    blocked_vectors: DataFrame, epsilon: float, workspace: Workspace
) -> DataFrame:
    """Find block pairs (`one` <= `other`) whose `point`s may be within epsilon, pruning top-down by bounding box."""
    axes = range(GRID_AXES)
    bounds_aggs = [
        array(*(F.min(col("low")[axis]) for axis in axes)).alias("low"),
        array(*(F.max(col("high")[axis]) for axis in axes)).alias("high"),
    ]
    points = blocked_vectors.selectExpr("block", "point AS low", "point AS high")
    bounding_boxes, metrics = workspace.stage_and_measure(
        points.groupBy("block").agg(*bounds_aggs), last=F.max("block")
    )
    gaps = (
        f"greatest(0D, a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}])"
        for axis in axes
    )
    within_epsilon = expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= epsilon**2

    pairs = blocked_vectors.sparkSession.range(1).selectExpr("id AS one", "id AS other")
    for shift in reversed(range(0, (metrics["last"] or 1).bit_length(), _FAN_OUT_BITS)):
        intervals = bounding_boxes.groupBy(
            shiftright("block", shift).alias("number")
        ).agg(*bounds_aggs)
        intervals = intervals.withColumn("parent", shiftright("number", _FAN_OUT_BITS))
        pairs = workspace.stage(
            pairs.join(intervals.alias("a"), expr("one = a.parent"))
            .join(
                intervals.alias("b"),
                expr("other = b.parent AND a.number <= b.number") & within_epsilon,
            )
            .selectExpr("a.number AS one", "b.number AS other")
        )
    return pairs


def find_candidate_interval_pairs(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two equal or disjoint intervals, yielding leaf-sized pairs that may be within epsilon."""
    if left.stop - left.start < right.stop - right.start:
        left, right = right, left
    if right.start == right.stop:
        return
    gap = np.maximum(
        points[left].min(0) - points[right].max(0),
        points[right].min(0) - points[left].max(0),
    )
    if np.linalg.norm(gap.clip(0)) > epsilon:
        return
    if left.stop - left.start <= _LEAF_VECTORS:
        yield left, right
        return
    middle = (left.start + left.stop) // 2
    lower = slice(left.start, middle)
    upper = slice(middle, left.stop)
    child_pairs = (
        [(lower, lower), (lower, upper), (upper, upper)]
        if left == right
        else [(lower, right), (upper, right)]
    )
    for pair in child_pairs:
        yield from find_candidate_interval_pairs(points, *pair, epsilon)


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and L2-normalised vectors."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        matrix = (
            pc.list_flatten(vectors.take(indices)).to_numpy().reshape(-1, dimension)
        )
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(
    nodes: DataFrame, sample_vectors: int
) -> dict[int, np.ndarray]:
    """Return the leading principal axes, as orthonormal rows, for each vector dimension in the sample."""
    sample = sample_by_hash(
        nodes.select("vector"), ["vector"], sample_vectors
    ).toArrow()["vector"]
    return {
        unit_vectors.shape[1]: np.linalg.svd(
            unit_vectors - unit_vectors.mean(axis=0), full_matrices=False
        ).Vh[:GRID_AXES]
        for _, unit_vectors in _group_by_dimension(sample)
    }


def _with_grid_rank(
    nodes: DataFrame, axes: dict[int, np.ndarray], epsilon: float, workspace: Workspace
) -> DataFrame:
    """Add each vector's projection onto the axes as `point`, and its position in grid cell order as `rank`."""
    projected = map_batches(
        nodes.select("node", "copies", "vector"),
        partial(_project_vectors, axes=axes),
        "node long, copies long, vector array<double>, point array<double>",
    )
    cell = transform("point", lambda coordinate: floor(coordinate / epsilon))
    return with_row_number(
        projected, [size("vector"), cell, "point", "node"], "rank", workspace.stage
    )


def _project_vectors(batches: Batches, axes: dict[int, np.ndarray]) -> Batches:
    for batch in batches:
        points = np.zeros((batch.num_rows, GRID_AXES))
        for indices, unit_vectors in _group_by_dimension(batch["vector"]):
            basis = axes.get(
                unit_vectors.shape[1], np.eye(GRID_AXES, unit_vectors.shape[1])
            )
            points[indices, : len(basis)] = unit_vectors @ basis.T
        yield batch.append_column(
            "point", pa.array(list(points), pa.list_(pa.float64()))
        )


def _compare_block_pairs(
    blocked_vectors: DataFrame, pairs: DataFrame, min_cosine: float, epsilon: float
) -> DataFrame:
    """Group the vectors by block pair and apply `_links` to each group."""

    def compute_links(vectors: pa.Table) -> pa.Table:
        return _links(vectors, min_cosine, epsilon)

    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("one", "other")))
    )
    vectors_by_pair = null_safe_join(blocked_vectors, pair_blocks, ["block"]).groupBy(
        "one", "other"
    )
    return vectors_by_pair.applyInArrow(
        compute_links, "node long, root long, links long"
    )


def _links(vectors: pa.Table, min_cosine: float, epsilon: float) -> pa.Table:
    """Return the number of linked rows and the union-find root for each linked vector in a block pair."""
    vectors = vectors.sort_by("rank")
    nodes, copies, blocks = (
        vectors[name].to_numpy() for name in ("node", "copies", "block")
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    all_points = pc.list_flatten(vectors["point"]).to_numpy().reshape(-1, GRID_AXES)
    for indices, unit_vectors in _group_by_dimension(vectors["vector"]):
        first_block = slice(0, np.count_nonzero(blocks[indices] == blocks[0]))
        second_block = (
            first_block
            if blocks[0] == blocks[-1]
            else slice(first_block.stop, len(indices))
        )
        for left, right in find_candidate_interval_pairs(
            np.asfortranarray(all_points[indices]), first_block, second_block, epsilon
        ):
            is_linked = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            if is_linked.any():
                rows, columns = np.nonzero(
                    np.triu(is_linked, 1) if left == right else is_linked
                )
                left_indices = indices[left][rows]
                right_indices = indices[right][columns]
                np.add.at(link_counts, left_indices, copies[right_indices])
                np.add.at(link_counts, right_indices, copies[left_indices])
                union_components(roots, left_indices, right_indices)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )
