"""Test that retrying a task that failed after emitting rows does not change the result."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from claimloom.llm.language_model import score_documents
from claimloom.llm.packing import pack_documents
from claimloom.llm.substrings import cut_repeats
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

# Operators whose tasks write their own files, assign row numbers or contribute to totals.
OPERATORS = {
    "substrings": cut_repeats,
    "packing": lambda docs_df: pack_documents(docs_df, capacity=256, pool_bytes=4_000),
    "language_model": lambda docs_df: score_documents(
        docs_df, col("doc_id") % 7 == 2, block_bytes=2_000
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, monkeypatch, tmp_path, name):
    overlapping_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {generate_text(0, 40)} {generate_text(-doc_id, 5)}",
        )
        for doc_id in range(10, 30)
    ]
    docs_df = create_df(spark, make_edge_case_documents() + overlapping_rows)
    expected = sort_rows(OPERATORS[name](docs_df).collect())
    original_map_in_arrow = type(docs_df).mapInArrow

    def map_with_injected_failure(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.attemptNumber() == 0:
                (tmp_path / str(task_context.taskAttemptId())).touch()
                raise InterruptedError

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_with_injected_failure)
    assert sort_rows(OPERATORS[name](docs_df).collect()) == expected
    assert any(tmp_path.iterdir())
