from __future__ import annotations

import re
from random import Random

import pytest

from claimloom.llm import queries, queries_sql
from claimloom.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force(rows, items, ngram_size):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(1, len(tokens) - ngram_size + 1)) if tokens else ():
            ngram_index.setdefault(tokens[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        match_mask, matched_ids = bytearray(len(tokens)), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tokens[start : start + size]):
                    match_mask[start : start + size] = b"\1" * size
                    matched_ids |= item_ids
        spans = [run.span() for run in re.finditer(b"\1+", match_mask)]
        yield doc_id, len(tokens), sum(match_mask), spans, sorted(
            map(str, matched_ids - {None})
        )


def assert_matches_brute_force(spark, rows, items, ngram_size=10, **options):
    results = find_contamination(
        create_df(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        ngram_size,
        **options,
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, list(map(tuple, row.spans)), row["items"])
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, items, ngram_size))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question = generate_text(11, 30).split()
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:])),
        (9, "ONE, two!"),
        (None, generate_text(3, 12)),
    ]
    items += [(1, None), (2, ""), (3, "?!"), items[0]]
    rows = make_edge_case_documents() + [
        (20, "x " + " ".join(question[:9]) + " x"),
        (21, ";\n".join(question[:10]).replace("a", "A")),
        (22, generate_text(12, 250_000) + " " + " ".join(question[-10:])),
    ]
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize(
    ("gram_words", "filter_bits"), [(1, 64), (3, 1 << 20), (9, 256)]
)
def test_finds_all_shared_ngrams_in_repetitive_text(spark, gram_words, filter_bits):
    rng = Random(gram_words)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(5, 14))))
        for item_id in range(12)
    ]
    assert_matches_brute_force(
        spark, rows, items, 8, gram_words=gram_words, filter_bits=filter_bits
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = create_df(spark, make_edge_case_documents())
    clean_df = drop_contaminated(
        docs_df,
        create_df(
            spark, [(1, generate_text(1, 10)), (2, generate_text(3, 10))], ITEM_SCHEMA
        ),
    )
    assert clean_df.columns == docs_df.columns
    expected = [
        row
        for row in make_edge_case_documents()
        if row[1] not in (generate_text(1, 80), generate_text(3, 70))
    ]
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, [], [(1, "a b")])
    assert_matches_brute_force(spark, [(1, "a b")], [])


def test_query_matches_reference_sql(spark, generated, corpus_views):
    assert_matches_sql(
        queries.benchmark_overlap(spark, generated.folder),
        corpus_views,
        queries_sql.BENCHMARK_OVERLAP,
    )
