from __future__ import annotations

import corpus_pipeline
from claimloom.sources.scratch import stage
from tests.llm.corpus import create_df, make_edge_case_documents, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(1_000, 60)
QUESTION = generate_text(1_001, 12)


def write_tables(spark, folder, rows):
    docs_df = create_df(
        spark,
        [(*row, None, "web", row[1] and len(row[1]) or None) for row in rows],
        DOCUMENT_SCHEMA,
    )
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in rows
        if doc_id is not None and doc_id < 240
    ]
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return docs_df


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 100) for doc_id in range(100, 160)} | {
        160: generate_text(160, 5_000)
    }
    # Synthetic low-quality documents.
    low_quality = {
        doc_id: generate_text(doc_id, 100).upper().replace(" ", "$$$ ")
        for doc_id in range(200, 250)
    }
    duplicates = {300: clean[100], 301: clean[160] + " more"}
    overlapping = {
        310: f"{generate_text(310, 40)}.{PASSAGE}",
        311: f"{generate_text(311, 40)} {PASSAGE}",
    }
    contaminated = {
        320: f"{generate_text(320, 50)} {QUESTION} {generate_text(321, 50)}"
    }
    docs_df = write_tables(
        spark,
        tmp_path,
        [
            *make_edge_case_documents(),
            *(clean | low_quality | duplicates | overlapping | contaminated).items(),
        ],
    )

    deduplicated = overlapping | {311: f"{generate_text(311, 40)} "}
    expected_by_stage = [
        clean | duplicates | overlapping | contaminated,
        clean | overlapping | contaminated,
        clean | deduplicated | contaminated,
        clean | deduplicated,
    ]
    result_df = docs_df
    for (_, transform), expected_texts in zip(
        corpus_pipeline.STAGES, expected_by_stage
    ):
        result_df = stage(transform(spark, result_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        assert (
            dict(result_df.filter("doc_id >= 100").select("doc_id", "text").collect())
            == expected_texts
        )
        assert result_df.filter("n_chars <> length(text)").isEmpty()

    first_chunks_df = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").select("doc_id")
    )
    assert (
        first_chunks_df.count() == result_df.count()
        and first_chunks_df.exceptAll(result_df.select("doc_id")).isEmpty()
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
