"""Exact substring deduplication with suffix arrays: remove long byte strings that occur earlier in the corpus.

A *window* is any `min_length` consecutive bytes of a text. It is a duplicate if an identical window starts earlier,
that is, in a document with a smaller id or at a lower offset in the same one. A single corpus-wide suffix array cannot
be distributed, so the texts are split into collections that can be indexed independently without missing a match:

1. Each window's *anchor* (minimizer) is the smallest hash of its half-length substrings. Consecutive windows with the
   same anchor form a *fragment*, and identical windows always belong to fragments with equal anchors.
2. A fragment whose anchor occurs only once contains no duplicates. The others are *candidates*. Identical candidates
   are deduplicated to the earliest, so a passage with a billion copies causes no skew. If that leaves an anchor with
   a single fragment, no comparison is needed.
3. The rest are partitioned by anchor, and each task builds their suffix arrays column by column (see `bwt`). Suffixes
   that start with the same window are adjacent in the array, which identifies each window's first occurrence.

Every candidate window that is not a first occurrence is a duplicate.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from claimloom.llm.bwt import build_suffix_array
from claimloom.llm.documents import (
    IDENTITY,
    select_with_identity,
    text_bytes,
    join_findings,
)
from claimloom.llm.sliding import hash_ngrams, run_starts, find_window_minima
from claimloom.llm.tasks import (
    Batches,
    Workspace,
    derive_columns,
    map_batches,
    rebatch_by_key,
)
from claimloom.operators.joins import null_safe_join, union_all
from claimloom.sources.files import get_file_system
from claimloom.sources.scratch import ScratchSpace, stage

MIN_LENGTH = 100
COLLECTION_SIZE = 16_384

_WINDOWS_AT_ONCE = 1 << 20
_HOLDER_BITS = 40
_SPANS = "spans array<struct<start: long, end: long>>"


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    collection_size: int = COLLECTION_SIZE,
) -> DataFrame:
    """Return the identity columns and maximal duplicate byte `spans` [start, end) of each document that has any.

    Each suffix array indexes about `collection_size` fragments. To avoid skew, an anchor with more than that has its
    fragments split into single windows and distributed across all tasks. The result does not depend on
    `collection_size`.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = select_with_identity(docs, text_bytes()).filter(
        col("doc_id").isNotNull() & (length("data") >= min_length)
    )
    with Workspace(docs.sparkSession) as workspace:
        candidates = workspace.stage(
            _suspects(
                texts, _find_shared_anchors(texts, min_length, workspace), min_length
            )
        )
        fragments = candidates.select(
            *IDENTITY, inline(arrays_zip("anchor", "start", "fragment"))
        )
        first_occurrences = (
            _find_first_occurrences(fragments, min_length, collection_size, workspace)
            .groupBy(*IDENTITY)
            .agg(
                collect_list("start").alias("first_starts"),
                collect_list("end").alias("first_ends"),
            )
        )
        runs = (
            candidates.select(*IDENTITY, "run_starts", "run_ends")
            .distinct()
            .join(first_occurrences, list(IDENTITY), "left")
        )
        compute_spans = partial(_compute_covered_spans, min_length=min_length)
        spans = derive_columns(
            runs,
            compute_spans,
            ["run_starts", "run_ends", "first_starts", "first_ends"],
            _SPANS,
        )
        return stage(spans.filter(size("spans") > 0))


def cut_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    collection_size: int = COLLECTION_SIZE,
) -> DataFrame:
    """Return one row per input row: `doc_id`, `n_bytes`, the removed `spans`, and the remaining bytes as `kept`.

    Windows are compared on the original input, may overlap, and never cross documents. Null text is treated as empty,
    and long texts are not truncated. Duplicate rows count as one document and all get its result. Different texts
    with the same id are ordered by hash. Rows with a null id cannot be ordered, so they are left intact and do not
    affect other rows. Extra columns are ignored, and empty input returns an empty result.
    """
    docs_with_spans = null_safe_join(
        select_with_identity(docs, text_bytes()),
        find_repeated_spans(docs, min_length, collection_size),
        IDENTITY,
        "left",
    )
    spans = coalesce("spans", array())
    docs_with_lengths = docs_with_spans.select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        "data",
        spans.alias("cuts"),
    )
    return derive_columns(
        docs_with_lengths,
        lambda data, removed_spans: (b"".join(_between(data, removed_spans)),),
        ["data", "cuts"],
        "kept binary",
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove duplicate substrings from `text` using the same rules as `cut_repeats`, preserving all columns.

    A multi-byte character that is partly covered by a span is removed entirely. Documents with no text remaining are
    dropped, while texts without duplicates, including null and empty ones, are unchanged.
    """
    docs_with_spans = join_findings(docs, find_repeated_spans(docs, min_length), "left")
    data = when(col("spans").isNotNull(), col("row.text").cast("string").cast("binary"))
    deduplicated = derive_columns(
        docs_with_spans.select("row", "spans", data.alias("data")),
        _remove_spans,
        ["data", "spans"],
        "rest string",
    )
    return (
        deduplicated.filter(~col("rest").eqNullSafe(""))
        .select(col("row").withField("text", coalesce("rest", "row.text")).alias("row"))
        .select("row.*")
    )


def _document_hash() -> Column:
    """Return a short hash of the identity columns, which distinguishes any number of texts that share an id.

    Collisions are harmless: colliding documents receive each other's shared anchors, which does not affect their own.
    """
    return shiftrightunsigned(xxhash64(*IDENTITY), 64 - _HOLDER_BITS).alias("holder")


def _find_shared_anchors(
    texts: DataFrame, min_length: int, workspace: Workspace
) -> DataFrame:
    """Return the anchors that occur more than once in the corpus, grouped by document hash (`holder`)."""

    def extract_capped_anchors(data: bytes) -> tuple[np.ndarray]:
        anchors = np.sort(_split_into_fragments(data, min_length)[0])
        return (
            np.concatenate([anchors[:2], anchors[2:][anchors[2:] != anchors[:-2]]]),
        )

    with ScratchSpace(texts.sparkSession) as scratch:
        anchors_by_doc = scratch.stage(
            derive_columns(
                texts.select(_document_hash(), "data"),
                extract_capped_anchors,
                ["data"],
                "anchors array<long>",
            )
        )
        anchors = anchors_by_doc.select("holder", explode("anchors").alias("anchor"))
        shared = scratch.stage(
            anchors.groupBy("anchor").count().filter("count > 1").drop("count")
        )
        matched_anchors = null_safe_join(anchors, shared, ["anchor"], "left_semi")
        return workspace.stage(
            matched_anchors.groupBy("holder").agg(collect_set("anchor").alias("shared"))
        )


def _suspects(texts: DataFrame, shared: DataFrame, min_length: int) -> DataFrame:
    """Return each document's runs of candidate windows, and its distinct candidates as three parallel arrays."""

    def select_candidates(data: bytes, shared_anchors: list[int]) -> tuple:
        anchors, starts, ends = _split_into_fragments(data, min_length)
        is_candidate = np.fromiter(
            map(set(shared_anchors).__contains__, anchors.tolist()), bool, len(anchors)
        )
        anchors = anchors[is_candidate]
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        first_index_by_fragment: dict[bytes, int] = {}
        for index, (start, end) in enumerate(
            zip(starts.tolist(), (ends + min_length - 1).tolist())
        ):
            first_index_by_fragment.setdefault(data[start:end], index)
        first_indices = list(first_index_by_fragment.values())
        return (
            *_merge_ranges(starts, ends),
            anchors[first_indices],
            starts[first_indices],
            list(first_index_by_fragment),
        )

    return derive_columns(
        null_safe_join(texts.select("*", _document_hash()), shared, ["holder"]).drop(
            "holder"
        ),
        select_candidates,
        ["data", "shared"],
        "run_starts array<long>, run_ends array<long>, anchor array<long>, start array<long>, fragment array<binary>",
    )


def _split_into_fragments(
    data: bytes, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each fragment's anchor and the range [start, end) of its window start offsets."""
    symbols = np.frombuffer(data, np.uint8)
    num_windows = len(data) - min_length + 1
    ngram_size = (min_length + 1) // 2
    anchors, starts = [], []
    for chunk_start in range(0, num_windows, _WINDOWS_AT_ONCE):
        hashes = hash_ngrams(
            symbols[chunk_start : chunk_start + _WINDOWS_AT_ONCE + min_length - 1],
            ngram_size,
        )
        anchor_indices = find_window_minima(hashes, min_length - ngram_size + 1)
        fragment_starts = run_starts(anchor_indices)
        anchors.append(hashes[anchor_indices[fragment_starts]].view(np.int64))
        starts.append(chunk_start + fragment_starts)
    bounds = np.concatenate([*starts, [num_windows]])
    return np.concatenate(anchors), bounds[:-1], bounds[1:]


def _find_first_occurrences(
    fragments: DataFrame, min_length: int, collection_size: int, workspace: Workspace
) -> DataFrame:
    """Return the runs [start, end) of windows in the fragments that are first occurrences."""
    distinct_fragments = workspace.stage(
        _get_earliest_per_key(fragments, "anchor", "fragment")
    )
    shared_anchor_counts = workspace.stage(
        distinct_fragments.groupBy("anchor").count().filter("count > 1")
    )
    end = col("start") + length("fragment") - min_length + 1
    column_updates = {"end": end, "fragment": when(isnotnull("count"), col("fragment"))}
    fits_collection = col("count") <= collection_size
    fragments_with_counts, metrics = workspace.stage_and_measure(
        null_safe_join(
            distinct_fragments, shared_anchor_counts, ["anchor"], "left"
        ).withColumns(column_updates),
        fitting=count_if(fits_collection),
    )

    file_system, folder = get_file_system(fragments.sparkSession, workspace.folder)
    uri = file_system.makeQualified(folder).toUri().toASCIIString()
    # Indexing takes far longer than reading, so size partitions by fragment count rather than by bytes.
    num_partitions = metrics["fitting"] // max(collection_size, COLLECTION_SIZE) + 1
    indexed = map_batches(
        fragments_with_counts.filter(fits_collection)
        .repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor"),
        partial(
            _find_first_windows,
            min_length=min_length,
            collection_size=collection_size,
            folder=uri,
        ),
        "doc_id long, text_key long, start long, end long",
    )
    skewed_windows = _to_single_window_fragments(
        fragments_with_counts.filter(~fits_collection), min_length
    )
    parts = [
        indexed,
        fragments_with_counts.filter("count IS NULL"),
        _get_earliest_per_key(skewed_windows, "fragment").withColumn("end", end),
    ]
    return union_all(part.select(indexed.columns) for part in parts)


def _get_earliest_per_key(occurrences: DataFrame, *keys: str) -> DataFrame:
    return (
        occurrences.groupBy(*keys)
        .agg(F.min(struct(*IDENTITY, "start")).alias("at"))
        .select(*keys, "at.*")
    )


def _find_first_windows(
    batches: Batches, min_length: int, collection_size: int, folder: str
) -> Batches:
    """Find first occurrences with suffix arrays. A common prefix (LCP) below `min_length` starts a new window group."""
    for collection in rebatch_by_key(batches, "anchor", collection_size):
        fragments = collection["fragment"].to_pylist()
        suffixes = build_suffix_array(fragments, min_length, folder)
        last_offsets = np.fromiter(map(len, fragments), np.int32) - min_length
        is_window = suffixes.offset <= last_offsets[suffixes.string]

        identities = np.column_stack([collection[name].to_numpy() for name in IDENTITY])
        documents, rank = np.unique(identities, axis=0, return_inverse=True)
        fragment_positions = (rank << 32) + collection["start"].to_numpy()
        window_positions = (
            fragment_positions[suffixes.string[is_window]] + suffixes.offset[is_window]
        )
        first_positions = np.sort(
            np.minimum.reduceat(
                window_positions,
                np.flatnonzero(suffixes.common[is_window] < min_length),
            )
        )

        starts, ends = _merge_ranges(first_positions, first_positions + 1)
        columns = [*documents[starts >> 32].T, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
        yield pa.record_batch(columns, names=[*IDENTITY, "start", "end"])


def _to_single_window_fragments(fragments: DataFrame, min_length: int) -> DataFrame:
    """Explode fragments into one row per window. These can be matched by equality, so they need no anchor."""
    offsets = explode(sequence(lit(0), length("fragment") - min_length)).alias("offset")
    return fragments.select("*", offsets).select(
        *IDENTITY,
        (col("start") + col("offset")).alias("start"),
        substring("fragment", col("offset") + 1, min_length).alias("fragment"),
    )


def _compute_covered_spans(
    starts: list[int],
    ends: list[int],
    first_starts: list[int] | None,
    first_ends: list[int] | None,
    min_length: int,
) -> tuple[list[tuple[int, int]]]:
    """Subtract first occurrences from the candidate runs, and expand the remaining windows to byte spans."""
    span_starts = np.sort(starts + (first_ends or []))
    span_ends = np.sort(ends + (first_starts or []))
    is_non_empty = span_starts < span_ends
    span_starts, span_ends = _merge_ranges(
        span_starts[is_non_empty], span_ends[is_non_empty] + min_length - 1
    )
    return (list(zip(span_starts.tolist(), span_ends.tolist())),)


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ranges that are adjacent or overlapping."""
    has_gap = starts[1:] > ends[:-1]
    return np.concatenate([starts[:1], starts[1:][has_gap]]), np.concatenate(
        [ends[:-1][has_gap], ends[-1:]]
    )


def _between(data: bytes, spans: list[dict[str, int]]) -> list[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(data)]
    return [data[start:end] for start, end in zip(starts, ends)]


def _remove_spans(
    data: bytes | None, spans: list[dict[str, int]] | None
) -> tuple[str | None]:
    return (
        (
            "".join(part.decode(errors="ignore") for part in _between(data, spans))
            if spans
            else None
        ),
    )
