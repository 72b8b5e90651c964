"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full output
of the previous stage. All but the last preserve their input columns, including any extra ones. Null text is treated
as empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimloom.llm import decontamination, packing, queries, simhash, substrings
from claimloom.session import build_session
from claimloom.sources.scratch import ScratchSpace, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Duplicate rows get the same result, and null IDs are allowed."""
    return queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash cluster, exact duplicates included. Keep the smallest ID, nulls last."""
    return simhash.keep_one_per_class(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that repeat 100 bytes of earlier text, drop documents this leaves empty, and recompute `n_chars`.

    Duplicate rows count as one document and get the same edits. Text in rows with a null ID is left unchanged.
    """
    return substrings.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item, regardless of ID."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their IDs and positions in 2,048-token sequences."""
    return queries.with_piece_checksums(packing.pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared checkpoint directory."""
    *filter_stages, (_, final_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, filter_stage in filter_stages:
            docs = scratch.stage(filter_stage(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write the packed sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
