"""Score documents with a distributed n-gram language model trained on the corpus itself.

Documents are packed into *blocks* of a few megabytes. Each block counts its n-grams locally and sends count requests to
*shards*, which are range partitions of the 64-bit n-gram hashes. Each shard sums the counts and returns the totals to
every block. The block then builds only the part of the backoff automaton reachable from its documents and scores them,
so no machine ever holds the full model.

No n-grams are pruned. Each n-gram is sent once per block regardless of its frequency. When there are too many blocks
for one task to aggregate, intermediate *relays* merge requests and split the responses (a tree aggregation), so group
sizes stay bounded as the corpus grows. Words or n-grams whose hashes collide are counted as one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from claimloom.llm import varints
from claimloom.llm.automaton import END_TOKEN, BackoffAutomaton, NGrams, Smoothing
from claimloom.llm.documents import text_bytes, words
from claimloom.llm.sliding import hash_ngrams, run_starts
from claimloom.llm.tasks import (
    Batches,
    Workspace,
    chunk_by_weight,
    map_batches,
    iter_rows,
)
from claimloom.operators.joins import union_all
from claimloom.sources.scratch import ScratchSpace, stage

NGRAM_ORDER = 3
BLOCK_BYTES = 4 << 20
WAVES = 2
FAN_IN = 16_384

_END_WORD = b""
_ROW_OVERHEAD_BYTES = 16
# Block and response rows can be several megabytes each, so avoid reading thousands of them per batch.
_LARGE_ROW_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "16"}
_BLOCKS_SCHEMA = "doc_ids array<long>, held_out array<boolean>, size long, tokens binary, vocabulary binary"
_REQUESTS_SCHEMA = "sender long, shard long, hashes binary, counts binary"
_RESPONSES_SCHEMA = "sender long, shard long, counts binary, total long, distinct long"
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = NGRAM_ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    waves: int = WAVES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Train on the rows where `held_out` is false and return every row's log10 probability as `score`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. `n_known` is how many of a
    document's `n_tokens` occur in the training data, which has `train_tokens` tokens. `base_score` is the log10
    probability under a unigram model with add-one smoothing, which is also the final backoff level. To score one
    corpus against another, pass their union.

    Higher-order n-grams are shuffled in `waves` sequential passes; more waves need less shuffle space. Each shard or
    relay aggregates at most roughly `fan_in` senders. `waves`, `fan_in` and `block_bytes` do not affect the result.

    Null or empty text yields only the end token, and long text is not truncated. Every row is counted and scored,
    including duplicates and rows with a null id. A null `held_out` is treated as true. With no training data, all
    scores are zero. Other columns are ignored, and empty input produces an empty result.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(True)).alias("held_out"),
        text_bytes(),
    )
    with Workspace(docs.sparkSession, _LARGE_ROW_CONF) as workspace:
        packed = map_batches(
            texts, partial(_build_token_blocks, block_bytes=block_bytes), _BLOCKS_SCHEMA
        )
        blocks, block_stats = workspace.stage_and_measure(
            packed.withColumn("block", monotonically_increasing_id()),
            tokens=F.sum("size"),
            blocks=F.count("*"),
        )
        # Aggregating block_bytes / 2 n-grams takes about as much memory as scoring one block.
        num_shards = waves * math.ceil(
            (block_stats["tokens"] or 1) / (block_bytes / 2) / waves
        )

        def exchange_counts(
            length: int, shard_range: range
        ) -> tuple[DataFrame, dict[str, int]]:
            with ScratchSpace(docs.sparkSession) as scratch:
                resolved = _resolve_count_requests(
                    _build_count_requests(blocks, length, num_shards, shard_range),
                    block_stats["blocks"],
                    fan_in,
                    scratch,
                )
                by_block = resolved.withColumnRenamed("sender", "block").withColumn(
                    "length", lit(length)
                )
                return workspace.stage_and_measure(
                    by_block, total=F.sum("total"), distinct=F.sum("distinct")
                )

        unigram_responses, unigram_stats = exchange_counts(1, range(num_shards))
        responses = [unigram_responses] + [
            exchange_counts(
                length,
                range(wave * num_shards // waves, (wave + 1) * num_shards // waves),
            )[0]
            for length in range(2, order + 1)
            for wave in range(waves)
        ]

        def score_group(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return _score_block(
                block,
                block_responses,
                order,
                smoothing,
                unigram_stats["total"],
                unigram_stats["distinct"],
            )

        return stage(
            blocks.groupBy("block")
            .cogroup(union_all(responses).groupBy("block"))
            .applyInArrow(score_group, _SCORES_SCHEMA)
        )


class _TokenBlock:
    """Documents concatenated into one array of token ids, with a vocabulary mapping each id to its word hash."""

    def __init__(self, tokens: bytes, vocabulary: bytes) -> None:
        self.tokens = varints.decode(tokens).astype(np.int32)
        self.vocabulary = np.frombuffer(vocabulary, np.uint64)
        ends = np.flatnonzero(self.tokens == END_TOKEN) + 1
        self.lengths = np.diff(ends, prepend=0)
        self.starts = ends - self.lengths

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram end positions and hashes. An n-gram may start with the end token preceding its document."""
        padded_tokens = np.concatenate(
            [np.full(length - 1, END_TOKEN, np.int32), self.tokens]
        )
        within_document = np.ones(len(self.tokens), bool)
        for offset in range(1, length - 1):
            within_document &= (
                padded_tokens[offset : offset + len(self.tokens)] != END_TOKEN
            )
        return (
            np.flatnonzero(within_document),
            hash_ngrams(self.vocabulary[padded_tokens], length)[within_document],
        )

    def level(self, length: int, counts: np.ndarray) -> NGrams:
        """Index the distinct n-grams of the given length. `counts` must be ordered by n-gram hash."""
        if length == 1:
            position_by_token, count_by_token = np.empty((2, len(counts)), np.int64)
            position_by_token[self.tokens] = np.arange(len(self.tokens))
            count_by_token[np.argsort(hash_ngrams(self.vocabulary, 1))] = counts
            return NGrams(self.tokens, position_by_token, count_by_token)
        positions, hashes = self.grams(length)
        sort_order = np.argsort(hashes)
        positions = positions[sort_order]
        group_starts = run_starts(hashes[sort_order])
        ngram_ids = np.zeros(len(self.tokens), np.int32)
        ngram_ids[positions] = np.repeat(
            np.arange(len(group_starts), dtype=np.int32),
            np.diff(group_starts, append=len(sort_order)),
        )
        return NGrams(ngram_ids, positions[group_starts], counts)


def _build_token_blocks(batches: Batches, block_bytes: int) -> Batches:
    for rows in chunk_by_weight(
        iter_rows(batches), lambda row: len(row[2]) + _ROW_OVERHEAD_BYTES, block_bytes
    ):
        doc_ids, held_out, texts = zip(*rows)
        word_to_id = defaultdict(count(END_TOKEN + 1).__next__, {_END_WORD: END_TOKEN})
        word_stream = chain.from_iterable(
            chain(words(text.lower()), [_END_WORD]) for text in texts
        )
        tokens = np.fromiter(map(word_to_id.__getitem__, word_stream), np.int32)
        vocabulary = np.fromiter(
            map(xxh3_64_intdigest, word_to_id), np.uint64, len(word_to_id)
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "held_out": [held_out],
                "size": [len(tokens)],
                "tokens": [varints.encode(tokens)[0].tobytes()],
                "vocabulary": [vocabulary.tobytes()],
            }
        )


def _build_count_requests(
    blocks: DataFrame, length: int, num_shards: int, shard_range: range
) -> DataFrame:
    """Build each block's count requests to the shards in `shard_range` for n-grams of the given length."""

    def generate_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block_id, held_out, tokens, vocabulary in iter_rows(batches):
            yield _build_block_requests(
                block_id,
                _TokenBlock(tokens, vocabulary),
                np.array(held_out),
                length,
                num_shards,
                shard_range,
            )

    return map_batches(
        blocks.select("block", "held_out", "tokens", "vocabulary"),
        generate_requests,
        _REQUESTS_SCHEMA,
    )


def _resolve_count_requests(
    questions: DataFrame, num_senders: int, fan_in: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the global n-gram counts for each request, adding relay levels as needed to limit fan-in."""
    num_relays = math.ceil(num_senders / fan_in)
    if num_relays <= 1:
        return questions.groupBy("shard").applyInArrow(
            _resolve_shard_requests, _RESPONSES_SCHEMA
        )
    routed_requests = scratch.stage(
        questions.withColumn("relay", pmod(xxhash64("sender"), lit(num_relays)))
    )
    merged_requests = routed_requests.groupBy("relay", "shard").applyInArrow(
        _merge_requests, _REQUESTS_SCHEMA
    )
    merged_responses = scratch.stage(
        _resolve_count_requests(merged_requests, num_relays, fan_in, scratch)
    ).groupBy("sender", "shard")
    return (
        routed_requests.groupBy("relay", "shard")
        .cogroup(merged_responses)
        .applyInArrow(_split_merged_response, _RESPONSES_SCHEMA)
    )


def _build_block_requests(
    block_id: int,
    block: _TokenBlock,
    held_out: np.ndarray,
    length: int,
    num_shards: int,
    shard_range: range,
) -> pa.RecordBatch:
    """Build one request per shard with the block's sorted distinct hashes and their counts in its training texts."""

    def assign_shards(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)).view(np.int64) * num_shards) >> 32

    positions, hashes = block.grams(length)
    shard_ids = assign_shards(hashes)
    selected = np.flatnonzero(
        (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
    )
    hashes, is_held_out = (
        hashes[selected],
        np.repeat(held_out, block.lengths)[positions[selected]],
    )
    distinct_hashes, counts = np.unique(hashes, return_counts=True)
    held_out_hashes, held_out_counts = np.unique(
        hashes[is_held_out], return_counts=True
    )
    counts[np.searchsorted(distinct_hashes, held_out_hashes)] -= held_out_counts

    shard_ids = assign_shards(distinct_hashes)
    shard_starts = run_starts(shard_ids)
    return pa.record_batch(
        {
            "sender": np.full(len(shard_starts), block_id),
            "shard": shard_ids[shard_starts],
            "hashes": _pack_values(distinct_hashes, shard_starts),
            "counts": _pack_counts(counts, shard_starts),
        }
    )


def _resolve_shard_requests(questions: pa.Table) -> pa.Table:
    """Sum one shard's counts. The first response also carries its `total` and `distinct` training n-gram counts."""
    _, ngram_ids, totals = _sum_counts_by_hash(questions)
    return _build_responses(
        questions, totals[ngram_ids], totals.sum(), np.count_nonzero(totals)
    )


def _merge_requests(questions: pa.Table) -> pa.Table:
    """Merge all of a relay's requests for one shard into a single request."""
    hashes, _, totals = _sum_counts_by_hash(questions)
    return pa.table(
        {
            "sender": questions["relay"][:1],
            "shard": questions["shard"][:1],
            "hashes": [hashes.tobytes()],
            "counts": [varints.encode(totals)[0].tobytes()],
        }
    )


def _split_merged_response(questions: pa.Table, answer: pa.Table) -> pa.Table:
    """Split the response to a request built by `_merge_requests` into one response per original sender."""
    (merged,), (_, ngram_ids, _) = answer.to_pylist(), _sum_counts_by_hash(questions)
    return _build_responses(
        questions,
        varints.decode(merged["counts"])[ngram_ids],
        merged["total"],
        merged["distinct"],
    )


def _sum_counts_by_hash(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, each requested hash's index into them, and the total count per hash."""
    hashes, ngram_ids = np.unique(
        np.frombuffer(_concat_bytes(questions["hashes"]), np.uint64),
        return_inverse=True,
    )
    return (
        hashes,
        ngram_ids,
        np.bincount(
            ngram_ids, varints.decode(_concat_bytes(questions["counts"]))
        ).astype(np.int64),
    )


def _build_responses(
    questions: pa.Table, counts: np.ndarray, total_ngrams: int, distinct_ngrams: int
) -> pa.Table:
    request_sizes = pc.binary_length(questions["hashes"]).to_numpy() // 8
    is_first = np.arange(len(request_sizes)) == 0
    return pa.table(
        {
            "sender": questions["sender"],
            "shard": questions["shard"],
            "counts": _pack_counts(counts, np.cumsum(request_sizes) - request_sizes),
            "total": is_first * total_ngrams,
            "distinct": is_first * distinct_ngrams,
        }
    )


def _score_block(
    block_row: pa.Table,
    responses: pa.Table,
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    block, responses = _TokenBlock(
        block_row["tokens"][0].as_py(), block_row["vocabulary"][0].as_py()
    ), responses.sort_by("shard")
    levels = [
        block.level(
            length,
            varints.decode(
                _concat_bytes(
                    responses["counts"].filter(pc.equal(responses["length"], length))
                )
            ),
        )
        for length in range(1, order + 1)
    ]
    unigram_probs = (levels[0].count + 1) / (train_tokens + vocab_size + 1)
    log_probs = BackoffAutomaton(
        block.tokens, levels, unigram_probs, smoothing
    ).log_probabilities(block.tokens)
    return pa.table(
        {
            "doc_id": block_row["doc_ids"][0].values,
            "held_out": block_row["held_out"][0].values,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                (levels[0].count > 0)[block.tokens], block.starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(block.starts), train_tokens),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[block.tokens], block.starts
            ),
            "score": np.add.reduceat(log_probs, block.starts),
        }
    )


def _pack_values(values: np.ndarray, slice_starts: np.ndarray) -> pa.Array:
    """Return the slices of `values` that begin at `slice_starts` as a zero-copy Arrow binary array."""
    offsets = (np.append(slice_starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(slice_starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _pack_counts(counts: np.ndarray, slice_starts: np.ndarray) -> pa.Array:
    encoded, byte_offsets = varints.encode(counts)
    return _pack_values(encoded, byte_offsets[slice_starts])


def _concat_bytes(column: pa.ChunkedArray) -> bytes:
    return b"".join(column.to_pylist())
