from __future__ import annotations

import os
import re
from random import Random

import pytest

from claimloom.llm import bwt, queries, queries_sql, substrings
from claimloom.llm.substrings import cut_repeats, remove_repeats
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = [
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ], retained_bytes
    encoded = {text: (text or "").encode() for _, text in rows}
    return [
        (doc_id, len(encoded[text]), *results.get((doc_id, text), ([], encoded[text])))
        for doc_id, text in rows
    ]


def assert_matches_brute_force(spark, rows, length, **options):
    result = cut_repeats(create_df(spark, rows), length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, length))


@pytest.mark.parametrize("chunk_rows", [1, 5, 1_000])
@pytest.mark.parametrize("cap", [2, 100, 300])
def test_suffix_array_matches_sorted_suffixes(tmp_path, monkeypatch, chunk_rows, cap):
    monkeypatch.setattr(bwt, "CHUNK_ROWS", chunk_rows)
    rng = Random(chunk_rows + cap)
    for alphabet in (b"\0", b"ab", b"\0a\xff") * 3:
        strings = [
            bytes(rng.choices(alphabet, k=rng.randint(0, 9)))
            for _ in range(rng.randint(1, 7))
        ]
        suffix_array = bwt.build_suffix_array(strings, cap, tmp_path.as_uri())
        suffixes = [
            strings[index][offset:]
            for index, offset in zip(suffix_array.string, suffix_array.offset)
        ]
        assert suffixes == sorted(
            string[start:] for string in strings for start in range(len(string) + 1)
        )
        assert len(set(zip(suffix_array.string, suffix_array.offset))) == len(suffixes)
        lcp_lengths = [
            len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
        ]
        assert suffix_array.common.tolist() == [
            0,
            *(min(cap, length) for length in lcp_lengths),
        ]
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("chunk_rows", [97, 1 << 18])
def test_suffix_array_handles_near_duplicates_across_chunk_boundaries(
    tmp_path, monkeypatch, chunk_rows
):
    monkeypatch.setattr(bwt, "CHUNK_ROWS", chunk_rows)
    rng = Random(chunk_rows)
    passage = generate_text(5, 20).encode()[:60]
    split_points = [rng.randrange(len(passage)) for _ in range(80)]
    strings = [
        passage[split // 3 : split] + rng.randbytes(split % 2) + passage[split:]
        for split in split_points
    ]
    suffix_array = bwt.build_suffix_array(strings, 25, tmp_path.as_uri())
    suffixes = [
        strings[index][offset:]
        for index, offset in zip(suffix_array.string, suffix_array.offset)
    ]
    assert suffixes == sorted(
        string[start:] for string in strings for start in range(len(string) + 1)
    )
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert suffix_array.common.tolist() == [
        0,
        *(min(25, length) for length in lcp_lengths),
    ]


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    passage = generate_text(9, 60).encode("ascii", "ignore").decode()
    rows = make_edge_case_documents() + [
        (20, f"<{passage[:100]}>"),
        (21, f"[{passage[:99]}]"),
        (22, f"({passage[:100]})"),
        (23, passage[:50]),
        (24, passage[50:100]),
        *[(25, "ab" * 300)] * 3,
        (26, f"{passage} — {passage}"),
        (2**62, f"é{passage}è"),
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize(("length", "collection_size"), [(9, 16_384), (14, 12)])
def test_dense_repeats_with_and_without_anchor_skew(spark, length, collection_size):
    rng = Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 120))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, rows, length, collection_size=collection_size)


def test_finds_repeats_through_end_of_long_text(spark):
    long_text = Random(0).randbytes(560_000).hex()
    rows = [
        (1, long_text),
        (2, f"-{long_text[2**20 - 70 : 2**20 + 70]}-{long_text[-100:]}"),
    ]
    assert_matches_brute_force(spark, rows, 100)


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(4, 60)
    docs_df = create_df(
        spark,
        [
            (1, f"{passage}é!"),
            (2, f"new {passage}è?"),
            (3, passage),
            (4, None),
            (5, ""),
        ],
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: f"{passage}é!",
        2: "new ?",
        4: None,
        5: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert cut_repeats(create_df(spark, [])).count() == 0


def test_repeated_substrings_query_matches_sql(spark, generated, corpus_views):
    result_df = queries.repeated_substrings(spark, generated.folder)
    assert_matches_sql(result_df, corpus_views, queries_sql.REPEATED_SUBSTRINGS)


def test_anchors_are_not_merged_across_texts_with_same_doc_id(spark, monkeypatch):
    texts = [generate_text(number, 60) for number in range(80)]
    docs_df = create_df(spark, [(doc_id, text) for doc_id in (1, 2) for text in texts])
    original_suspects = substrings._suspects
    max_list_sizes = []

    def spy_suspects(df, shared_df, min_length):
        max_list_sizes.append(shared_df.selectExpr("max(size(shared))").first()[0])
        return original_suspects(df, shared_df, min_length)

    monkeypatch.setattr(substrings, "_suspects", spy_suspects)
    actual = sorted(
        (row.doc_id, row.kept.decode())
        for row in substrings.cut_repeats(docs_df).collect()
    )
    assert actual == [*((1, text) for text in sorted(texts)), *[(2, "")] * len(texts)]
    assert max_list_sizes[0] < len(texts)
