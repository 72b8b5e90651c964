"""Train a quality classifier on labelled documents to filter training data.

A factorisation machine models a text's hashed words, structural statistics and metadata, plus all their pairwise
interactions: a low distinct word count, for example, means something different in a short text than in a long one.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from claimloom.llm.documents import text_bytes, words
from claimloom.llm.factorization import FactorizationMachine, SparseFeatures
from claimloom.llm.sliding import hash_ngrams, run_starts
from claimloom.llm.tasks import derive_columns, sample_by_hash
from claimloom.operators.joins import filter_by_keys
from claimloom.sources.scratch import ScratchSpace

MIN_SCORE = 0.3
TRAINING_ROWS = 20_000
WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10

_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"|/\\",
    b"#$%&*+<=>@^_~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _CHARACTER_CLASSES], float
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_STATISTICS_OFFSET = WORD_BUCKETS + METADATA_BUCKETS
_SPARSE_RATE, _STATISTIC_RATE = 0.02, 0.1


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine, its `metadata` expressions, and each statistic's mean and standard deviation."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]
    mean: np.ndarray
    deviation: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a quality `score` from 0 to 1, where higher is better.

        Null text is scored as empty, and long texts are not truncated. Null metadata is its own category. The id is
        not a feature, so identical rows get identical scores. Extra columns are ignored, and empty input returns an
        empty result.
        """
        return self._scored(docs, col("doc_id"))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows whose `score` is at least `min_score`, preserving all input columns."""
        return (
            self._scored(docs, struct("*").alias("row"))
            .filter(col("score") >= min_score)
            .select("row.*")
        )

    def _scored(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        def predict_score(data: bytes, metadata: list[int]) -> tuple[float]:
            return (
                self.machine.probability(
                    _build_features(
                        *extract_text_features(data),
                        metadata,
                        self.mean,
                        self.deviation,
                    )
                ),
            )

        inputs = docs.select(
            passthrough_col, text_bytes(), _metadata_buckets(self.metadata)
        )
        return derive_columns(
            inputs, predict_score, ["data", "metadata"], "score double"
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training_rows: int = TRAINING_ROWS,
) -> QualityModel:
    """Fit a model to `labels.quality` (0 or 1, joined on `doc_id`) using up to `training_rows` hash-sampled documents.

    `metadata` holds SQL expressions over the document columns, whose values are used as categorical features. Null
    and unmatched labels are ignored, and duplicate documents or labels count once. With no labels, every text scores
    0.5.
    """

    def serialize_features(data: bytes) -> tuple[bytes, ...]:
        return tuple(array.tobytes() for array in extract_text_features(data))

    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        matched_labels = scratch.stage(
            filter_by_keys(valid_labels, docs, ["doc_id"]).distinct()
        )
        sampled_labels = broadcast(
            sample_by_hash(matched_labels, matched_labels.columns, training_rows)
        )
        texts = docs.select("doc_id", text_bytes(), _metadata_buckets(metadata)).join(
            sampled_labels, "doc_id"
        )
        featurized = derive_columns(
            texts, serialize_features, ["data"], "buckets binary, statistics binary"
        ).distinct()
        sample = (
            featurized.orderBy(xxhash64("doc_id"), "quality", "statistics")
            .limit(training_rows)
            .collect()
        )
    statistics = np.array(
        [np.frombuffer(row.statistics) for row in sample]
        or np.zeros((1, _NUM_STATISTICS))
    )
    mean = statistics.mean(axis=0)
    std = statistics.std(axis=0) + 0.02
    features = [
        _build_features(
            np.frombuffer(row.buckets, np.uint16),
            row_statistics,
            row.metadata,
            mean,
            std,
        )
        for row, row_statistics in zip(sample, statistics)
    ]
    learning_rates = np.repeat(
        np.float32([_SPARSE_RATE, _STATISTIC_RATE]),
        [_STATISTICS_OFFSET, _NUM_STATISTICS],
    )
    machine = FactorizationMachine.fit(
        features, [row.quality for row in sample], learning_rates
    )
    return QualityModel(machine, tuple(metadata), mean, std)


def extract_text_features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct word hash buckets and its structural statistics."""
    hashes = np.fromiter(map(zlib.crc32, words(data.lower())), np.uint32)
    num_words = max(1, len(hashes))
    num_bytes = max(1, len(data))
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    trigrams = np.sort(hash_ngrams(hashes, 3))
    ratios = [
        *_BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        / num_bytes,
        (len(hashes) - len(unique_hashes)) / num_words,
        (counts.max(initial=1) - 1) / num_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / num_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / num_words,
        1 / num_words,
    ]
    buckets = np.sort(unique_hashes % WORD_BUCKETS).astype(np.uint16)
    return buckets[run_starts(buckets)], np.append(
        np.sqrt(ratios), np.log([num_words, num_bytes / num_words])
    )


def _metadata_buckets(metadata: Sequence[str]) -> Column:
    hashes = (
        xxhash64(lit(expression), expr(expression).cast("string"))
        for expression in metadata
    )
    buckets = F.array(*(pmod(value, lit(METADATA_BUCKETS)) for value in hashes))
    return array_distinct(buckets.cast("array<int>")).alias("metadata")


def _build_features(
    buckets: np.ndarray,
    statistics: np.ndarray,
    metadata: list[int],
    mean: np.ndarray,
    std: np.ndarray,
) -> SparseFeatures:
    """Build a sparse vector. Word features are L2-normalised so they don't outweigh a long text's statistics."""
    indices = [
        buckets,
        WORD_BUCKETS + np.array(metadata, np.int32),
        _STATISTICS_OFFSET + np.arange(_NUM_STATISTICS),
    ]
    standardized = ((statistics - mean) / std).clip(-6, 6)
    values = [
        np.full(len(buckets), max(1, len(buckets)) ** -0.5),
        np.ones(len(metadata)),
        standardized,
    ]
    return SparseFeatures(
        np.concatenate(indices, dtype=np.int32),
        np.concatenate(values, dtype=np.float32),
    )
