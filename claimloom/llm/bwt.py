"""External-memory construction of the suffix and longest common prefix (LCP) arrays of a string collection.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing Datasets"
(2012). Each pass inserts one column (one symbol per string) into the collection's Burrows-Wheeler transform (BWT):
it reads the previous BWT and its LCP values sequentially from a file and writes the next. Suffixes are never
compared directly.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from claimloom.llm.sliding import run_starts

CHUNK_ROWS = 1 << 18

_SYMBOLS = np.arange(256, dtype=np.uint8)


class SuffixArray(NamedTuple):
    """All suffixes in sorted order, each with its string index, offset and LCP with the previous suffix."""

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray


class _Insertions(NamedTuple):
    """Suffixes to insert, in row order, and their LCP values with the previous and next rows."""

    string: np.ndarray
    row: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_suffix_array(strings: Sequence[bytes], cap: int, folder: str) -> SuffixArray:
    """Build the suffix array of `strings`, including empty suffixes. LCP values are limited to `cap`.

    Temporary files go in a unique subdirectory of the URI `folder`, so task attempts never collide.
    """
    fs, base_dir = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    temp_dir = f"{base_dir}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        return _build_by_column(strings, cap, fs, temp_dir)
    finally:
        fs.delete_dir(temp_dir)


def _build_by_column(
    strings: Sequence[bytes], cap: int, fs: FileSystem, folder: str
) -> SuffixArray:
    """Insert the columns from right to left. Strings are left-aligned, so shorter ones start in later passes."""
    preceding_symbols = np.frombuffer(b"\0" + b"".join(strings), np.uint8)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    starts = np.cumsum(lengths) - lengths
    max_length, total = int(lengths.max()), 0
    fs.open_output_stream(f"{folder}/{max_length + 1}").close()
    extended = _Insertions(*np.zeros((4, 0), np.int64))
    for column in range(max_length, -1, -1):
        insertions = _add_empty_suffixes(extended, np.flatnonzero(lengths == column))
        total += len(insertions.row)
        with (
            fs.open_input_stream(f"{folder}/{column + 1}") as source,
            fs.open_output_stream(f"{folder}/{column}") as target,
        ):
            extended = _insert_suffixes(
                source,
                target,
                total,
                insertions,
                preceding_symbols[starts[insertions.string] + column],
                cap,
            )
        fs.delete_file(f"{folder}/{column + 1}")
    with fs.open_input_stream(f"{folder}/0") as source:
        entries = np.frombuffer(source.read(), np.min_scalar_type(cap)).reshape(-1, 2)
    return SuffixArray(
        *_locate_suffixes(entries[:, 0].astype(np.uint8), lengths, insertions.row),
        entries[:, 1],
    )


def _add_empty_suffixes(
    extended: _Insertions, new_string_ids: np.ndarray
) -> _Insertions:
    """Add an empty suffix for each new string. Empty suffixes sort before all others, in insertion order."""
    num_active = len(extended.row)
    zeros = np.zeros_like(new_string_ids)
    empty_suffixes = _Insertions(
        new_string_ids, num_active + np.arange(len(new_string_ids)), zeros, zeros
    )
    shifted = extended._replace(row=extended.row + num_active + len(new_string_ids))
    return _Insertions(*map(np.concatenate, zip(empty_suffixes, shifted)))


def _insert_suffixes(
    source: pa.NativeFile,
    target: pa.NativeFile,
    total: int,
    insertions: _Insertions,
    symbols: np.ndarray,
    cap: int,
) -> _Insertions:
    """Merge the `source` entries and `insertions` into `target`, computing the next insertions in the same pass."""
    field_dtype = np.min_scalar_type(cap)
    entry_dtype = np.dtype(f"u{2 * field_dtype.itemsize}")
    scanner = _BwtScanner(symbols, cap)
    for low in range(0, total, CHUNK_ROWS):
        high = min(low + CHUNK_ROWS, total)
        in_chunk = slice(*np.searchsorted(insertions.row, [low, high]))
        predecessors = slice(*np.searchsorted(insertions.row, [low - 1, high - 1]))
        insert_rows = insertions.row[in_chunk] - low
        is_existing = np.ones(high - low, bool)
        is_existing[insert_rows] = False

        entries = np.empty(high - low, entry_dtype)
        entries[is_existing] = np.frombuffer(
            source.read((len(entries) - len(insert_rows)) * entry_dtype.itemsize),
            entry_dtype,
        )
        bwt, lcp = entries.view(field_dtype).reshape(-1, 2).T
        bwt[insert_rows] = symbols[in_chunk]
        lcp[insertions.row[predecessors] + 1 - low] = insertions.below[predecessors]
        lcp[insert_rows] = insertions.above[in_chunk]
        target.write(entries)
        scanner.take(
            _SymbolRuns(bwt.astype(np.uint8)), _RangeMinima(lcp), insert_rows, in_chunk
        )
    return scanner.next_insertions(insertions.string)


class _RangeMinima:
    """Range minimum queries over one chunk. Most ranges are a single row, so scanning is cheaper than indexing."""

    def __init__(self, values: np.ndarray) -> None:
        self._values = np.append(values, values[:1])

    def over(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty range [low, high)."""
        minima = self._values[low]
        # Process the ranges in reverse so that `reduceat` does not scan the gaps between them.
        multi_row = np.flatnonzero(high - low > 1)[::-1]
        minima[multi_row] = np.minimum.reduceat(
            self._values, np.column_stack([low[multi_row], high[multi_row]]).ravel()
        )[::2]
        return minima


class _SymbolRuns:
    """Run-length index of the symbols in one chunk. A BWT has far fewer runs than rows, so only runs are sorted."""

    def __init__(self, bwt: np.ndarray) -> None:
        self.size = len(bwt)
        self._edges = np.append(run_starts(bwt), self.size)
        symbols = bwt.take(self._edges[:-1])
        self._order = np.argsort(symbols, kind="stable")
        self._place = np.empty_like(self._order)
        self._place[self._order] = np.arange(len(symbols))
        self._bounds = np.append(
            np.searchsorted(symbols, _SYMBOLS, sorter=self._order), len(symbols)
        )
        self._rows_before = np.zeros(len(self._edges), np.int64)
        np.cumsum(np.diff(self._edges).take(self._order), out=self._rows_before[1:])
        self.counts = np.diff(self._rows_before[self._bounds])

    def first_row(self, symbol: np.ndarray) -> np.ndarray:
        """Return the row of each symbol's first occurrence. Every symbol must be present in the chunk."""
        return self._head(self._bounds[symbol])

    def last_row(self, symbol: np.ndarray) -> np.ndarray:
        """Return the row of each symbol's last occurrence. Every symbol must be present in the chunk."""
        return self._tail(self._bounds[symbol + 1] - 1)

    def around(
        self, row: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rank of each row's symbol and the rows of its previous and next occurrences (-1 if none)."""
        run = np.searchsorted(self._edges, row, "right") - 1
        sorted_idx = self._place[run]
        first_idx = self._bounds[symbol]
        run_offset = row - self._edges[run]
        prev_run_end = np.where(sorted_idx > first_idx, self._tail(sorted_idx - 1), -1)
        next_run_start = np.where(
            sorted_idx + 1 < self._bounds[symbol + 1], self._head(sorted_idx + 1), -1
        )
        return (
            self._rows_before[sorted_idx] - self._rows_before[first_idx] + run_offset,
            np.where(run_offset > 0, row - 1, prev_run_end),
            np.where(row + 1 < self._edges[run + 1], row + 1, next_run_start),
        )

    def _head(self, sorted_idx: np.ndarray) -> np.ndarray:
        return self._edges[self._order.take(sorted_idx, mode="clip")]

    def _tail(self, sorted_idx: np.ndarray) -> np.ndarray:
        return self._edges[self._order.take(sorted_idx, mode="clip") + 1] - 1


class _BwtScanner:
    """Scans the BWT chunk by chunk, maintaining a few counters per symbol.

    A suffix S preceded by c extends to cS, whose rank among the suffixes starting with c is the number of earlier
    occurrences of c in the BWT. Its neighbours come from the previous and next occurrences of c, and its LCP with
    each is one plus the minimum LCP over the intervening range.
    """

    def __init__(self, symbols: np.ndarray, cap: int) -> None:
        self._symbols, self._cap = symbols, cap
        self._rank, self._above, self._below = np.zeros((3, len(symbols)), np.int64)
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, -1)
        self._waiting = np.full(256, -1)

    def take(
        self,
        runs: _SymbolRuns,
        minima: _RangeMinima,
        insert_rows: np.ndarray,
        in_chunk: slice,
    ) -> None:
        """Process the next chunk, which contains the insertions selected by `in_chunk` at `insert_rows`."""

        def compute_extended_lcp(
            start_row: np.ndarray, end_row: np.ndarray, symbol: np.ndarray
        ) -> np.ndarray:
            carried_min = np.where(
                start_row < 0, self._least_since[symbol], self._cap - 1
            )
            return 1 + np.minimum(minima.over(start_row + 1, end_row + 1), carried_min)

        present = np.flatnonzero(runs.counts)
        pending = present[self._waiting[present] >= 0]
        self._below[self._waiting[pending]] = compute_extended_lcp(
            np.full_like(pending, -1), runs.first_row(pending), pending
        )
        self._waiting[pending] = -1

        index = np.arange(in_chunk.start, in_chunk.stop)
        symbol = self._symbols[in_chunk].astype(np.int64)
        rank, prev_rows, next_rows = runs.around(insert_rows, symbol)
        has_next = next_rows >= 0
        self._rank[in_chunk] = self._seen[symbol] + rank
        self._above[in_chunk] = compute_extended_lcp(prev_rows, insert_rows, symbol)
        self._below[index[has_next]] = compute_extended_lcp(
            insert_rows[has_next], next_rows[has_next], symbol[has_next]
        )
        self._waiting[symbol[~has_next]] = index[~has_next]

        tail_starts = np.zeros(256, np.int64)
        tail_starts[present] = runs.last_row(present) + 1
        self._least_since[present] = self._cap - 1
        to_update = np.flatnonzero((tail_starts < runs.size) & (self._least_since > 0))
        tail_minima = minima.over(
            tail_starts[to_update], np.full_like(to_update, runs.size)
        )
        self._least_since[to_update] = np.minimum(
            self._least_since[to_update], tail_minima
        )
        self._seen += runs.counts

    def next_insertions(self, string_ids: np.ndarray) -> _Insertions:
        """Return the suffixes extended by one symbol. Their row indices do not yet account for empty suffixes."""
        rows = (np.cumsum(self._seen) - self._seen)[self._symbols] + self._rank
        sort_order = np.argsort(self._symbols, kind="stable")
        return _Insertions(
            string_ids[sort_order],
            rows[sort_order],
            self._above[sort_order],
            self._below[sort_order],
        )


def _locate_suffixes(
    bwt: np.ndarray, lengths: np.ndarray, full_string_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recover each row's string index and offset by following the LF mapping, which ends at `full_string_rows`."""
    proper_suffix_rows = np.delete(np.arange(len(bwt)), full_string_rows)
    lf_mapping = np.zeros(len(bwt), np.int64)
    lf_mapping[
        proper_suffix_rows[np.argsort(bwt[proper_suffix_rows], kind="stable")]
    ] = np.arange(len(lengths), len(bwt))

    string_ids, offsets = np.empty((2, len(bwt)), np.int32)
    active_ids = np.argsort(-lengths, kind="stable")
    rows = np.arange(len(lengths))
    for suffix_length in range(lengths.max() + 1):
        num_active = np.count_nonzero(lengths >= suffix_length)
        active_ids = active_ids[:num_active]
        rows = rows[:num_active]
        string_ids[rows], offsets[rows] = (
            active_ids,
            lengths[active_ids] - suffix_length,
        )
        rows = lf_mapping[rows]
    return string_ids, offsets
