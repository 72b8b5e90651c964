"""Test encoding, token counts and packing against a reference tokenizer run on the full text."""

from __future__ import annotations

import math
import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import queries, tokenizer
from claimloom.llm.packing import (
    assemble_sequences,
    pack_balanced_windows,
    partition_by_largest_differencing,
    pack_documents,
)
from claimloom.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)

EDGE_CASE_TEXTS = [
    "ΟΔΟΣ ΟΔΟΣ.",
    "é ́e",
    "it 's  it's",
    "a<|endoftext|>b <|startoftext|>",
    "x y\x85z\0",
]


def vocabulary(name=tokenizer.DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_str(vocabulary())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are non-empty and contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [tokenizer.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizer, "CACHED_WORDS", 5)
    encode = tokenizer.Encoder(vocabulary(name))
    reference_tokenizer = Tokenizer.from_str(vocabulary(name))
    for text in [*EDGE_CASE_TEXTS, generate_text(1, 200), "x" * 500, ""]:
        assert encode(text.encode()) == pack_token_ids(
            reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.fixture(scope="module")
def encoder():
    return tokenizer.Encoder(vocabulary())


@given(
    st.text(
        st.sampled_from("aSt'.,!? İßǅ1") | st.characters(max_codepoint=0x3FF),
        max_size=12,
    )
)
@settings(deadline=None, max_examples=2_000)
def test_short_text_encoding_matches_reference_tokenizer(encoder, ids_of, text):
    assert encoder(text.encode()) == pack_token_ids(ids_of(text))


def test_histogram_totals_quantiles_and_truncation(spark, ids_of):
    rows = make_edge_case_documents() + [
        (20, "word " * 250_000),
        *enumerate(EDGE_CASE_TEXTS, 30),
        (40, "one"),
    ]
    lengths = sorted(len(ids_of(text)) for _, text in rows)
    histogram_df = compute_length_histogram(create_df(spark, rows))

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    def lengths_above(limit):
        return [length for length in lengths if length > limit]

    assert sorted(map(tuple, histogram_df.collect())) == [
        (
            length,
            count,
            len(lengths_above(length)),
            sum(lengths_above(length)),
            count_retained(length),
            len(rows),
            sum(lengths),
        )
        for length, count in Counter(lengths).items()
    ]
    quantiles = {
        percent / 100: lengths[max(0, math.ceil(percent * len(rows) / 100) - 1)]
        for percent in range(101)
    }
    assert (
        dict(compute_length_quantiles(histogram_df, quantiles).collect()) == quantiles
    )
    limits = [0, 1, 7, 2_048, 70_000, 10**9]
    expected = [
        (
            limit,
            len(lengths_above(limit)),
            count_retained(limit),
            sum(lengths) - count_retained(limit),
        )
        for limit in limits
    ]
    assert (
        sorted(map(tuple, compute_truncation_totals(histogram_df, limits).collect()))
        == expected
    )


def test_histogram_query_counts_every_document(spark, generated, ids_of):
    lengths = sorted(
        len(ids_of(text)) for (text,) in read_table_rows(generated, "documents", "text")
    )
    histogram_rows = queries.token_length_histogram(spark, generated.folder).collect()
    assert {row.n_tokens: row.n_docs for row in histogram_rows} == Counter(lengths)
    medians = [
        row.n_tokens
        for row in histogram_rows
        if "0.5" in (row.quantiles or "").split(",")
    ]
    assert medians == [lengths[(len(lengths) - 1) // 2]]


def test_largest_differencing_matches_reference_implementation():
    rng = Random(0)
    for num_windows in (1, 2, 3, 7, 40):
        sizes = [rng.randrange(1, 10**9) for _ in range(30)]
        partitions = [[0] * (num_windows - 1) + [size] for size in sizes]
        while len(partitions) > 1:
            *partitions, left, right = sorted(
                partitions, key=lambda loads: loads[-1] - loads[0]
            )
            partitions.append(sorted(map(sum, zip(left, reversed(right)))))
        assert sorted(
            load for load, _ in partition_by_largest_differencing(sizes, num_windows)
        ) == list(filter(None, partitions[0]))


def test_window_count_increases_until_items_fit():
    assert len(pack_balanced_windows([6, 6, 6], 10)) == 3
    assert len(pack_balanced_windows([8, 7, 6, 5, 4], 16)) == 2


@given(st.lists(st.integers(1, 20), max_size=40))
@settings(deadline=None)
def test_windows_contain_every_item_exactly_once(sizes):
    windows = pack_balanced_windows(sizes, 20)
    assert sorted(index for window in windows for index in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[index] for index in window) <= 20 for window in windows)


@pytest.mark.parametrize("trials", [0, 3])
def test_packed_pieces_reconstruct_documents(spark, ids_of, trials):
    rows = [(doc_id, generate_text(doc_id, doc_id % 30)) for doc_id in range(200)] + [
        (200, None),
        (201, "word " * 250_000),
    ]
    pieces = pack_documents(
        create_df(spark, rows), capacity=48, pool_bytes=400_000, trials=trials
    ).collect()
    reconstructed = defaultdict(bytearray)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == len(
            reconstructed[piece.doc_id]
        ) and 4 * piece.length == len(piece.ids)
        assert trials or piece.start % 48 == 0
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == {
        doc_id: pack_token_ids([*ids_of(text), 1]) for doc_id, text in rows
    }
    assert max(sequence_lengths(pieces)) == 48


def test_edge_case_packing_is_order_independent_and_sequences_are_padded(spark, ids_of):
    rows = make_edge_case_documents()
    pieces_df, reversed_df = (
        pack_documents(create_df(spark, docs), capacity=100, pool_bytes=900)
        for docs in (rows, rows[::-1])
    )
    pieces = pieces_df.collect()
    assert sort_rows(pieces) == sort_rows(reversed_df.collect())
    assert sum(sequence_lengths(pieces)) == sum(
        len(ids_of(text)) + 1 for _, text in rows
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 100).collect()
    }
    assert all(
        sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    for row in sequences.values():
        assert row.ids[4 * row.length :] == bytes(
            0 if row.length.bit_count() == 1 else 4 * (100 - row.length)
        )


def test_empty_input_returns_no_rows(spark):
    assert compute_length_histogram(create_df(spark, [])).count() == 0
    assert pack_documents(create_df(spark, [])).count() == 0


def test_packing_query_covers_every_token_with_low_padding(spark, generated, ids_of):
    ids_by_doc = {
        doc_id: [*ids_of(text), 1]
        for doc_id, text in read_table_rows(generated, "documents", "doc_id", "text")
    }
    pieces = queries.packed_pieces(spark, generated.folder).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[piece.start : piece.start + piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2_048 and sum(lengths) > 0.98 * 2_048 * len(lengths)
