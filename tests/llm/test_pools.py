from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from claimloom.llm.packing import partition_into_pools, pack_documents
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

POOL_BYTES = 40_000


def make_skewed_corpus(skewed_id):
    """Return a corpus in which duplicates of a single row make up about half of the rows."""
    return [
        *make_edge_case_documents(),
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(700)),
        *[(skewed_id, generate_text(-1, 40))] * 701,
    ]


@pytest.mark.parametrize("doc_id", [5, None])
def test_duplicate_rows_are_distributed_across_pools(spark, doc_id):
    pools_df = partition_into_pools(
        create_df(spark, make_skewed_corpus(doc_id)), POOL_BYTES
    )
    row_counts = Counter()
    bytes_by_pool = Counter()
    for row in pools_df.withColumn("pool", spark_partition_id()).collect():
        row_counts[row.doc_id, row.data.decode()] += row.copies
        bytes_by_pool[row.pool] += row.copies * len(row.data)
    assert row_counts == Counter(
        (input_id, text or "") for input_id, text in make_skewed_corpus(doc_id)
    )
    assert max(bytes_by_pool.values()) < 2 * POOL_BYTES


def test_packing_preserves_duplicates_and_is_independent_of_row_order(spark):
    rows = make_skewed_corpus(None)
    chunks = pack_documents(create_df(spark, rows), pool_bytes=POOL_BYTES).collect()
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )
    reversed_input_chunks = pack_documents(
        create_df(spark, rows[::-1]), pool_bytes=POOL_BYTES
    ).collect()
    assert sort_rows(reversed_input_chunks) == sort_rows(chunks)
