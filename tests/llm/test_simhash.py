from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from claimloom.llm import documents, queries
from claimloom.llm.simhash import (
    fingerprint,
    cluster_fingerprints,
    keep_one_per_class,
    find_near_duplicates,
)
from claimloom.sources.scratch import stage
from tests.llm.corpus import (
    find_connected_components,
    create_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def get_min_ids_by_fingerprint(rows, max_distance):
    """Map each fingerprint to the minimum document ID in its cluster, using all-pairs Hamming distance."""
    fingerprints = {value for _, value in rows}
    components = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if int.__xor__(*pair).bit_count() <= max_distance
        ),
    )
    return {
        node: min(
            doc_id
            for doc_id, value in rows
            if doc_id is not None and value in components[node]
        )
        for node in fingerprints
    }


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_handles_edge_case_documents(spark):
    rows = make_edge_case_documents() + [
        (30, generate_text(5, 900)),
        (31, generate_text(5, 900) + " more"),
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    min_ids = get_min_ids_by_fingerprint(fingerprints, 2)
    actual = (
        find_near_duplicates(create_df(spark, rows))
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, to_signed_int64(value), min_ids[value])
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("words", [1, 2, 3, 4, 3_000])
def test_chunked_reading_does_not_change_fingerprint(monkeypatch, words):
    monkeypatch.setattr(documents, "_PART_BYTES", 3)
    text = generate_text(6, words).replace(" ", "  \n ")
    assert fingerprint(text.encode()) == to_signed_int64(reference_simhash(text))


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(0, 1_024), (2, 1_024), (2, 3), (3, 8)]
)
def test_clusters_match_brute_force(spark, distance, cell_size):
    rng, fingerprints = Random(distance), []
    for _ in range(25):
        variants = [rng.getrandbits(64)]
        for _ in range(rng.choice((0, 3, 40))):
            bits_to_flip = rng.sample(range(64), rng.randint(0, 4))
            variants.append(
                rng.choice(variants) ^ sum(1 << bit for bit in bits_to_flip)
            )
        fingerprints += variants
    rows = list(zip(rng.sample(range(10_000), len(fingerprints)), fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(doc_id, to_signed_int64(value)) for doc_id, value in rows],
        "doc_id long, fingerprint long",
    )
    result_df = cluster_fingerprints(fingerprints_df, distance, cell_size).select(
        "fingerprint", "component_id"
    )
    assert dict(result_df.collect()) == {
        to_signed_int64(value): min_id
        for value, min_id in get_min_ids_by_fingerprint(rows, distance).items()
    }


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = generate_text(7, 250_000)
    docs_df = create_df(
        spark,
        make_edge_case_documents()
        + [(41, long_text), (40, long_text + " end"), (None, "alone"), (None, "alone")],
    )
    deduplicated_df = keep_one_per_class(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip([-3, 0, 1, 2, 3, 5, 5, 40, None])
    )


def test_text_column_is_shuffled_only_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = (
        keep_one_per_class(stage(create_df(spark, [(1, "a")])))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    plan_above_text_scan = plan[: plan.index("FileScan")]
    assert plan_above_text_scan.count("Exchange") == 1


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, generated):
    fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_table_rows(generated, "documents", "doc_id", "text")
    ]
    min_ids = get_min_ids_by_fingerprint(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", min_ids[value]) for doc_id, value in fingerprints
    ]
    assert sort_rows(
        queries.simhash_classes(spark, generated.folder).collect()
    ) == sort_rows(expected)
