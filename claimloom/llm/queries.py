"""Predefined queries that run the operators on a directory of tables. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    crc32,
    length,
    sort_array,
)

from claimloom.llm import (
    decontamination,
    embeddings,
    extraction,
    language_model,
    packing,
    quality,
    simhash,
    substrings,
)
from claimloom.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
)
from claimloom.sources.scratch import stage

LENGTH_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999)
# The stored length in log2 buckets. Language and source are excluded to avoid biasing scores by a text's origin.
QUALITY_METADATA = ("floor(log2(n_chars))",)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in `fold`, one of `num_folds` equal folds assigned by the CRC-32 of `doc_id`."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a quality model on the corpus, holding out the labels in the first of five folds."""
    return quality.fit_quality_model(
        docs, labels.filter(~in_fold(0, 5)), QUALITY_METADATA
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, returning each document's removal counts and a hash of what remains."""
    return substrings.cut_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest `doc_id` in its near-duplicate cluster."""
    clustered_docs = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clustered_docs.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under a trigram model trained on six of seven folds of the corpus."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a token length histogram, with each length's quantiles and the tokens retained if it were the limit."""
    histogram = stage(
        compute_length_histogram(read_table(spark, data_dir, "documents"))
    )
    quantile_labels = array_join(sort_array(collect_list("share")), ",").alias(
        "quantiles"
    )
    quantiles = (
        compute_length_quantiles(histogram, LENGTH_QUANTILES)
        .groupBy("n_tokens")
        .agg(quantile_labels)
    )
    return histogram.join(quantiles, "n_tokens", "left")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extraction.extract_main_text(pages, extraction.fit_extractor(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return with_piece_checksums(
        packing.pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each document's words overlap benchmark items, with a count and hash of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS long) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the first vector in its cluster."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    predicted = (col("score") >= quality.MIN_SCORE).cast("int")
    return model.score(docs).select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )
