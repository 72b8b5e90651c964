from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from claimloom.llm import queries, varints
from claimloom.llm.automaton import Smoothing
from claimloom.llm.language_model import score_documents
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_documents,
    read_table_rows,
)


def brute_force(rows, is_held_out, order=3, smoothing=Smoothing()):
    """Compute reference scores by applying the interpolation formula to each token, without an automaton."""
    tokenized_docs = [
        (doc_id, ("<s>", *(text or "").encode().lower().split(), "</s>"))
        for doc_id, text in rows
    ]
    ngram_counts = Counter()
    context_counts = Counter()
    for doc_id, tokens in tokenized_docs:
        for end in range(2, len(tokens) + 1) if not is_held_out(doc_id) else ():
            for start in range(max(0, end - order), end):
                ngram_counts[tokens[start:end]] += 1
                context_counts[tokens[start : end - 1]] += 1
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    for doc_id, tokens in tokenized_docs:
        unigram_score = score = 0
        for end in range(2, len(tokens) + 1):
            probability = (ngram_counts[tokens[end - 1 : end]] + 1) / (
                total_tokens + vocab_size + 1
            )
            unigram_score += math.log10(probability)
            for start in reversed(range(max(0, end - order), end - 1)):
                ngram_probability = (
                    ngram_counts[tokens[start:end]] + smoothing.prior * probability
                )
                ngram_probability /= (
                    context_counts[tokens[start : end - 1]] + smoothing.prior
                )
                probability = (
                    1 - smoothing.mix
                ) * ngram_probability + smoothing.mix * probability
            score += math.log10(probability)
        in_vocab_count = sum((token,) in ngram_counts for token in tokens[1:])
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ) - 1, in_vocab_count, total_tokens, unigram_score, score


def assert_same_scores(actual_df, expected):
    for actual_row, expected_row in zip(
        sort_rows(actual_df.collect()), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


def generate_small_vocab_text(seed, num_words):
    return " ".join(
        Random(seed).choices(
            "a b c d E e f g".split(), (30, 9, 5, 3, 2, 1, 1, 0.1), k=num_words
        )
    )


@pytest.mark.parametrize(
    ("order", "block_bytes", "waves"),
    [(1, 900, 1), (2, 300, 1), (3, 500, 3), (4, 1 << 22, 1)],
)
def test_scores_match_brute_force_regardless_of_partitioning(
    spark, order, block_bytes, waves
):
    rows = make_edge_case_documents() + [
        (doc_id, generate_small_vocab_text(doc_id, doc_id % 7 * 30))
        for doc_id in range(10, 50)
    ]
    scores_df = score_documents(
        create_df(spark, rows),
        expr("doc_id % 3 = 0"),
        order,
        block_bytes=block_bytes,
        waves=waves,
    )
    assert_same_scores(
        scores_df,
        brute_force(rows, lambda doc_id: doc_id is None or doc_id % 3 == 0, order),
    )


def test_scores_match_brute_force_with_two_relay_levels(spark):
    rows = [
        (doc_id, generate_small_vocab_text(doc_id, doc_id * 9)) for doc_id in range(14)
    ]
    scores_df = score_documents(
        create_df(spark, rows),
        expr("doc_id % 3 = 0"),
        2,
        block_bytes=16,
        waves=1,
        fan_in=3,
    )
    assert_same_scores(
        scores_df, brute_force(rows, lambda doc_id: doc_id % 3 == 0, order=2)
    )


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)))
def test_varint_encoding_round_trips(numbers):
    encoded, offsets = varints.encode(np.array(numbers, np.int64))
    assert varints.decode(encoded.tobytes()).tolist() == numbers
    assert [
        varints.decode(encoded[offset:].tobytes())[0] for offset in offsets
    ] == numbers


def test_scores_very_long_document(spark):
    rows = [(1, generate_small_vocab_text(1, 600_000)), (2, "a b unseen a")]
    scores_df = score_documents(
        create_df(spark, rows),
        expr("doc_id = 2"),
        order=2,
        block_bytes=100_000,
        waves=1,
    )
    assert_same_scores(
        scores_df, brute_force(rows, lambda doc_id: doc_id == 2, order=2)
    )


def test_sequence_probabilities_sum_to_one(spark):
    texts = longest_texts = [""]
    for _ in range(11):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "unknown")
        ]
        texts = texts + longest_texts
    rows = [(0, text) for text in ["a", "a a", *[""] * 30]] + [
        (1, text) for text in texts
    ]
    scores_df = score_documents(
        create_df(spark, rows), expr("doc_id = 1"), waves=1
    ).filter("held_out")
    assert scores_df.agg(F.sum(F.pow(10, "score"))).first()[0] == pytest.approx(
        1, abs=1e-6
    )


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = score_documents(
        create_df(spark, [(1, "a b a"), (2, None)]), lit(True), waves=1
    )
    assert sort_rows(scores_df.collect()) == [
        (1, True, 4, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
    assert score_documents(create_df(spark, []), lit(False), waves=1).count() == 0


def test_query_matches_brute_force_and_beats_unigram_baseline_on_held_out_set(
    spark, generated
):
    scores_df = queries.language_model_scores(spark, generated.folder)
    rows = read_table_rows(generated, "documents", "doc_id", "text")
    assert_same_scores(
        scores_df,
        brute_force(rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2),
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )
