"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Each document is split into full-length pieces and one remainder piece. Documents are hash-partitioned into pools, and
each pool's pieces are bin-packed as evenly as possible into as few sequences as will hold them.
"""

from __future__ import annotations

import heapq
import math
import struct
from collections.abc import Iterator, Sequence
from itertools import chain, count, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    lit,
    rpad,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.llm.documents import IDENTITY, select_with_identity, text_bytes
from claimloom.llm.tasks import Batches, chunk_by_weight, map_batches, iter_rows
from claimloom.llm.tokenizer import ID_BYTES, broadcast_encoder
from claimloom.operators.joins import null_safe_join
from claimloom.sources.scratch import stage

CAPACITY = 2_048
END_ID = 1
POOL_BYTES = 16 << 20
TRIALS = 3

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)
_ROW_OVERHEAD_BYTES = 100
_BUCKETS_PER_POOL = 16
_SEQUENCE_BITS = 33
# Beyond this many pools, each task packs several pools sequentially.
_MAX_TASKS = 100_000
_MIN_GROWTH_RATE = 0.004


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> _Piece:
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return self._replace(
            start=self.start + offset, length=len(ids) // ID_BYTES, ids=ids
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    pool_bytes: int = POOL_BYTES,
    trials: int = TRIALS,
) -> DataFrame:
    """Return one row per piece: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and packed `ids`.

    Differencing needs small pieces to balance the sequences. They come from `trials` preliminary passes that split off
    any overflow. Three passes split a short tail from about one document in four, and reduce padding from a few
    percent to below one percent. With `trials=0`, a document that fits in a sequence is never split.

    A document is encoded as its token ids followed by `end_id`, so a null or empty text yields only `end_id`. Each
    token belongs to exactly one piece, regardless of text length. A sequence has no gaps and at most `capacity`
    tokens. Sequence ids are unique but not consecutive. Ties are broken by document, so the result is independent of
    input order and partitioning, and task retries are deterministic. Duplicate rows and rows with a null id are packed
    like any other, extra columns are ignored, and empty input returns an empty result. A pool holds about `pool_bytes`
    of text, and the duplicates of a row are distributed across as many pools as they fill.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    end_token = struct.pack("<I", end_id)

    def pack_partition(batches: Batches) -> Batches:
        sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
        documents = chain.from_iterable(
            repeat((doc_id, data), copies)
            for doc_id, data, copies in iter_rows(batches)
        )
        for pool in chunk_by_weight(
            documents, lambda row: len(row[1]) + _ROW_OVERHEAD_BYTES, 2 * pool_bytes
        ):
            pieces = [
                piece
                for doc_id, data in pool
                for piece in _split_document(
                    doc_id, encoder.value(data) + end_token, capacity
                )
            ]
            rows = _iter_piece_rows(
                _pack_sequences(pieces, capacity, trials), sequence_ids
            )
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    return map_batches(
        partition_into_pools(docs, pool_bytes),
        pack_partition,
        from_arrow_schema(_PIECES_SCHEMA),
    )


def partition_into_pools(docs: DataFrame, pool_bytes: int = POOL_BYTES) -> DataFrame:
    """Return `doc_id`, `data` and a `copies` count, in deterministic partitions of about `pool_bytes`.

    Duplicate rows hash to the same partition. Where they would cause skew, they are counted and split into salted
    chunks.
    """
    texts = select_with_identity(
        docs, text_bytes(), lit(1).cast("long").alias("copies")
    )
    partition_keys = list(IDENTITY)
    row_bytes = F.length("data").cast("long") + _ROW_OVERHEAD_BYTES
    chunk_bytes = pool_bytes / _BUCKETS_PER_POOL
    stats_by_id = texts.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("bytes"), F.count("*").alias("rows")
    )
    is_skewed = (col("rows") > 1) & (col("bytes") > chunk_bytes)
    total_bytes, has_skew = stats_by_id.agg(F.sum("bytes"), bool_or(is_skewed)).first()
    if has_skew:
        skewed_ids = stage(stats_by_id.where(is_skewed).select("doc_id"))
        salted_chunks = (
            null_safe_join(texts, skewed_ids, ["doc_id"], "left_semi")
            .groupBy(*IDENTITY, "data")
            .count()
            .withColumn("lot_size", ceil(chunk_bytes / row_bytes))
            .withColumn(
                "dealt", explode(F.sequence(lit(0), col("count") - 1, "lot_size"))
            )
            .selectExpr(
                *IDENTITY, "data", "least(lot_size, count - dealt) AS copies", "dealt"
            )
        )
        texts = null_safe_join(texts, skewed_ids, ["doc_id"], "left_anti").unionByName(
            salted_chunks, allowMissingColumns=True
        )
        partition_keys.append("dealt")
    num_partitions = min(math.ceil((total_bytes or 1) / pool_bytes), _MAX_TASKS)
    return (
        texts.repartition(num_partitions, *partition_keys)
        .sortWithinPartitions(*partition_keys)
        .select("doc_id", "data", "copies")
    )


def assemble_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Return one row per sequence: its `length`, the `doc_ids` and `offsets` of its pieces, and its packed `ids`.

    The token ids are zero-padded to `capacity`, unless the length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    padded_length = (
        when(bit_count("length") == 1, col("length")).otherwise(capacity).cast("int")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            rpad(ids, padded_length * ID_BYTES, lit(b"\0")).alias("ids"),
        )
    )


def pack_balanced_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Group the indices of `sizes` into balanced windows (bins), none exceeding `capacity`.

    Starts with the minimum number of windows for the total size. While any window overflows, it adds enough windows to
    hold the overflow, or grows their number by `_MIN_GROWTH_RATE` if that is more, and retries.
    """
    num_windows = math.ceil(sum(sizes) / capacity)
    while True:
        partition = partition_by_largest_differencing(sizes, num_windows)
        overflow = sum(max(0, load - capacity) for load, _ in partition)
        if not overflow:
            return [indices for _, indices in partition]
        num_windows += math.ceil(
            max(overflow / capacity, num_windows * _MIN_GROWTH_RATE)
        )


def partition_by_largest_differencing(
    sizes: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Split the indices of `sizes` into at most `num_windows` windows of similar load, as (load, indices) pairs.

    Every item starts as its own partial partition. The two with the largest spread between maximum and minimum load
    are merged repeatedly until one remains, pairing their windows in opposite order of load. A partial partition is a
    heap of its non-empty windows, so a merge touches only those that do not pair with an empty one.
    """
    queue = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, tie_breaker, max_load, heap), (_, _, other_max_load, other_heap) = (
            heapq.heappop(queue),
            heapq.heappop(queue),
        )
        smaller, larger = sorted((heap, other_heap), key=len)
        overlap = range(len(smaller) + len(larger) - num_windows)
        ascending, descending = [heapq.heappop(larger) for _ in overlap], [
            heapq.heappop(smaller) for _ in overlap
        ][::-1]
        merged = [
            (load + other_load, indices + other_indices)
            for (load, indices), (other_load, other_indices) in zip(
                ascending, descending
            )
        ]
        for window in smaller + merged:
            heapq.heappush(larger, window)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, tie_breaker, max_load, larger))
    return queue[0][-1] if queue else []


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> list[_Piece]:
    num_tokens = len(ids) // ID_BYTES
    return [
        _Piece(doc_id, 0, num_tokens, num_tokens, ids).part(start, capacity)
        for start in range(0, num_tokens, capacity)
    ]


def _pack_sequences(
    pieces: list[_Piece], capacity: int, trials: int
) -> list[list[_Piece]]:
    short_pieces = [piece for piece in pieces if piece.length < capacity]
    min_windows = sum(piece.length for piece in short_pieces) / capacity
    for trial in range(trials):
        num_windows = math.ceil(
            min_windows * (1 + _MIN_GROWTH_RATE) if trial else min_windows
        )
        short_pieces = list(
            _split_overflowing_pieces(short_pieces, num_windows, capacity)
        )
    windows = pack_balanced_windows([piece.length for piece in short_pieces], capacity)
    full_sequences = [[piece] for piece in pieces if piece.length == capacity]
    return full_sequences + [
        [short_pieces[index] for index in window] for window in windows
    ]


def _split_overflowing_pieces(
    pieces: list[_Piece], num_windows: int, capacity: int
) -> Iterator[_Piece]:
    """Distribute the pieces across windows, and split each window's overflow off the end of its longest piece."""
    sizes = [piece.length for piece in pieces]
    for load, window in partition_by_largest_differencing(sizes, num_windows):
        *others, longest = (
            pieces[index] for index in sorted(window, key=sizes.__getitem__)
        )
        yield from others
        excess = load - capacity
        if 0 < excess < longest.length:
            yield from (
                longest.part(0, longest.length - excess),
                longest.part(longest.length - excess, excess),
            )
        else:
            yield longest


def _iter_piece_rows(
    sequences: list[list[_Piece]], sequence_ids: Iterator[int]
) -> Iterator[tuple]:
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in sequence:
            yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.ids
            offset += piece.length
