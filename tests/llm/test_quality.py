from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimloom.llm import queries
from claimloom.llm.factorization import FactorizationMachine, SparseFeatures
from claimloom.llm.quality import fit_quality_model
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(0, 0.3, (20, 5)))
    features = SparseFeatures(np.array([1, 4, 7, 19]), rng.normal(size=4))
    terms = model.parameters[features.index] * features.value[:, None]
    logit = (
        0.3
        + terms[:, 0].sum()
        + sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
    )
    assert model.probability(features) == pytest.approx(1 / (1 + math.exp(-logit)))


def test_factorization_machine_learns_xor():
    rows = [
        SparseFeatures(np.array([a, 2 + b]), np.ones(2)) for a in (0, 1) for b in (0, 1)
    ]
    model = FactorizationMachine.fit(rows, [0, 1, 1, 0], np.full(4, 0.1), steps=3_000)
    assert [round(model.probability(row), 1) for row in rows] == [0, 1, 1, 0]


def test_model_uses_lexical_structural_and_metadata_features(spark):
    def make_document(doc_id):
        text = generate_text(doc_id, 40)
        variants = [
            (text, "page"),
            (text.replace(" ", "!! "), "page"),
            (f"{text} viagra casino", "page"),
            (text, "log"),
        ]
        return doc_id, *variants[doc_id % 2 * (1 + doc_id % 3)]

    docs_df = create_df(
        spark, map(make_document, range(1_500)), "doc_id long, text string, kind string"
    )
    labels_df = create_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(1_200)], LABEL_SCHEMA
    )
    filtered_df = fit_quality_model(
        docs_df, labels_df, ["kind"], training_rows=1_000
    ).keep_good(docs_df.filter("doc_id >= 1200"), 0.5)
    assert filtered_df.columns == docs_df.columns
    assert (
        len({row.doc_id for row in filtered_df.collect()} ^ set(range(1_200, 1_500, 2)))
        <= 6
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = make_edge_case_documents() + [(20, generate_text(8, 250_000))]
    labels = [
        (-3, 0),
        (-2, 0),
        (3, 1),
        (3, 1),
        (4, None),
        (5, 1),
        (20, 1),
        (None, 0),
        (99, 0),
        (0, 7),
    ]
    docs_df = create_df(spark, rows)
    scores = (
        fit_quality_model(docs_df, create_df(spark, labels, LABEL_SCHEMA), ["NULL"])
        .score(docs_df)
        .collect()
    )
    assert sort_rows(row[:1] for row in scores) == sort_rows(row[:1] for row in rows)
    assert all(0 <= row.score <= 1 for row in scores)
    score_by_id = dict(scores)
    assert score_by_id[-3] == score_by_id[-2] < 0.3 < score_by_id[3] == score_by_id[4]


def test_handles_empty_labels_or_documents(spark):
    docs_df = create_df(spark, [(1, "a"), (2, None)])
    empty_df = create_df(spark, [])
    assert dict(
        fit_quality_model(docs_df, create_df(spark, [], LABEL_SCHEMA))
        .score(docs_df)
        .collect()
    ) == {1: 0.5, 2: 0.5}
    assert (
        fit_quality_model(empty_df, create_df(spark, [(1, 1)], LABEL_SCHEMA))
        .score(empty_df)
        .count()
        == 0
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(spark, generated):
    true_labels = dict(read_table_rows(generated, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, generated.folder).collect()
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9

    docs_df, labels_df = (
        queries.read_table(spark, generated.folder, name)
        for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(col("quality") - queries.in_fold(0, 5).cast("int"))
    )
    perturbed_docs_df = docs_df.withColumns(
        {"lang": lit("xx"), "source": lit("elsewhere")}
    ).repartition(5)
    rescored_df = queries.train_quality_model(
        perturbed_docs_df, flipped_labels_df
    ).score(perturbed_docs_df)
    assert dict(rescored_df.collect()) == pytest.approx(
        {row.doc_id: row.score for row in scores}
    )
