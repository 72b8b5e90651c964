"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by its minimum k-gram hash. A window shared by a document and a benchmark item
produces the same fingerprint at the same offset in both, so joining on fingerprints and extending each match word by
word finds every shared window. Hashes only generate candidates; matches are verified against the actual words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    pmod,
    reverse,
    shiftright,
    sort_array,
    split,
    struct,
    zip_with,
)

from claimloom.llm.documents import (
    IDENTITY,
    select_with_identity,
    text_bytes,
    join_findings,
    words,
)
from claimloom.llm.sliding import hash_ngrams, run_starts, find_window_minima
from claimloom.llm.tasks import Workspace, derive_columns
from claimloom.operators.joins import null_safe_join
from claimloom.sources.scratch import stage

WINDOW_WORDS = 10
NGRAM_WORDS = 6
FILTER_BITS = 1 << 26

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_FINGERPRINTS_SCHEMA = (
    "n_words long, "
    "prints array<struct<width: int, fingerprint: long, position: long, backward: binary, forward: binary>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Return each input row's identity columns, `n_words`, `n_hit`, matched word `spans` [start, end) and `items`.

    `benchmark` must have `item_id` and `text`. A window is any `window_words` consecutive words of an item, or the
    whole item if it is shorter. A document word matches if it falls within an occurrence of a window. `items` lists
    the matched item ids as sorted strings.

    The benchmark can be any size. Only a `filter_bits`-bit bitmap of its fingerprints is broadcast, to filter out
    fingerprints that cannot match before the shuffle. Neither `filter_bits` nor `gram_words` affects the result.

    Null and empty texts have zero words in both inputs, and long texts are not truncated. Duplicate rows each get a
    result, duplicate items count once, and items with a null id match words but are omitted from `items`. Other
    columns are ignored. Empty `docs` gives an empty result, and an empty `benchmark` gives no matches.
    """

    def fingerprint_item(data: bytes) -> tuple[int, list[tuple]]:
        text = _TokenizedText(data)
        return text.size, list(
            text.prints([min(text.size, window_words)] if text.size else [], gram_words)
        )

    with Workspace(docs.sparkSession) as workspace:
        items = benchmark.select(col("item_id").cast("string"), text_bytes())
        item_fingerprints = workspace.stage(
            derive_columns(
                items, fingerprint_item, ["data"], _FINGERPRINTS_SCHEMA
            ).select("item_id", inline("prints"))
        )
        widths = item_fingerprints.agg(collect_set("width")).first()[0]
        bitmap = docs.sparkSession.sparkContext.broadcast(
            _build_bitmap_filter(item_fingerprints, filter_bits)
        )

        def fingerprint_document(data: bytes) -> tuple[int, list[tuple]]:
            text = _TokenizedText(data)
            return text.size, list(text.prints(widths, gram_words, bitmap.value))

        fingerprinted_docs = workspace.stage(
            derive_columns(
                select_with_identity(docs, text_bytes()),
                fingerprint_document,
                ["data"],
                _FINGERPRINTS_SCHEMA,
            )
        )
        matches = _join_and_extend_matches(
            fingerprinted_docs.select(*IDENTITY, inline("prints")), item_fingerprints
        )
        matches_by_doc = matches.groupBy(*IDENTITY).agg(
            sort_array(collect_set("span")).alias("spans"),
            sort_array(collect_set("item_id")).alias("items"),
        )
        report = null_safe_join(
            fingerprinted_docs.drop("prints"),
            _with_merged_spans(matches_by_doc),
            IDENTITY,
            "left",
        )
        report = report.withColumns(
            {name: coalesce(name, array()) for name in ("spans", "items")}
        )
        n_hit = expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        )
        return stage(
            report.select(*IDENTITY, "n_words", n_hit.alias("n_hit"), "spans", "items")
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no match, preserving all columns."""
    contaminated = (
        find_contamination(docs, benchmark, window_words)
        .filter("n_hit > 0")
        .select(*IDENTITY)
    )
    return join_findings(docs, stage(contaminated.distinct()), "left_anti").select(
        "row.*"
    )


class _TokenizedText:
    """A text normalised and tokenised into words."""

    def __init__(self, data: bytes) -> None:
        self._data = data.translate(_NORMALIZATION_TABLE)
        self._hashes = np.fromiter(map(zlib.crc32, words(self._data)), np.uint32)
        self.size = len(self._hashes)

    def prints(
        self, widths: Iterable[int], gram_words: int, bitmap: np.ndarray | None = None
    ) -> Iterator[tuple]:
        """Yield the fingerprints for each window width, with the context words a window can cover on either side."""
        for width in widths:
            ngram_size = min(gram_words, width)
            hashes = hash_ngrams(self._hashes, ngram_size)
            positions = find_window_minima(hashes, width - ngram_size + 1)
            positions = positions[run_starts(positions)]
            hashes = hashes.view(np.int64)
            if bitmap is not None:
                bit_indices = hashes[positions] % (64 * len(bitmap))
                positions = positions[
                    (bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
                ]
            if len(positions):
                word_offsets = self._word_starts()
                starts, ends = word_offsets.take(
                    [positions - width + ngram_size, positions + width], mode="clip"
                )
                for position, start, offset, end in zip(
                    positions, starts, word_offsets[positions], ends
                ):
                    yield width, hashes[position], position, self._between(
                        start, offset
                    ), self._between(offset, end)

    def _word_starts(self) -> np.ndarray:
        is_space = np.frombuffer(b" " + self._data, np.uint8) == 0x20
        return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(self._data))

    def _between(self, start: int, end: int) -> bytes:
        return b" ".join(self._data[start:end].split())


def _build_bitmap_filter(fingerprints: DataFrame, n_bits: int) -> np.ndarray:
    """Build a bitmap of the fingerprints modulo `n_bits`, collecting at most one row per 64-bit slot."""
    bitmap = np.zeros(max(1, n_bits // 64), np.int64)
    bit_indices = fingerprints.select(
        pmod("fingerprint", lit(64 * len(bitmap))).alias("bit")
    )
    slots = (
        bit_indices.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bitmap[slots[0].to_numpy()] = slots[1].to_numpy()
    return bitmap


def _join_and_extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join on fingerprints, extend each match in both directions, and keep spans that cover a full window."""
    join_keys = ["width", "fingerprint"]
    items = item_fingerprints.selectExpr(
        *join_keys, "item_id", "backward AS item_backward", "forward AS item_forward"
    ).distinct()
    n_before = _common_prefix_length(
        reverse(_split_words("backward")), reverse(_split_words("item_backward"))
    )
    n_after = _common_prefix_length(
        _split_words("forward"), _split_words("item_forward")
    )
    span = struct(
        (col("position") - n_before).alias("start"),
        (col("position") + n_after).alias("end"),
    )
    return (
        null_safe_join(doc_fingerprints, items, join_keys)
        .withColumn("span", span)
        .filter("span.end - span.start >= width")
    )


def _split_words(column_name: str) -> Column:
    return array_remove(split(col(column_name).cast("string"), " "), "")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda x, y: coalesce(x == y, lit(False)))
    return array_position(array_append(is_equal, False), False) - 1


def _with_merged_spans(matches_by_doc: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """
    return (
        matches_by_doc.selectExpr(
            *IDENTITY, "items", "spans.start AS starts", "sort_array(spans.end) AS ends"
        )
        .withColumn(
            "start", expr("filter(starts, (at, n) -> n = 0 OR at > get(ends, n - 1))")
        )
        .withColumn(
            "end",
            expr("filter(ends, (at, n) -> coalesce(at < get(starts, n + 1), true))"),
        )
        .select(*IDENTITY, arrays_zip("start", "end").alias("spans"), "items")
    )
