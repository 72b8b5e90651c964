"""Exact token totals, quantiles and truncation losses, computed from a single histogram of document lengths.

A corpus of N tokens has fewer than sqrt(2N) + 1 distinct lengths, so the histogram stays small. Persist it to
evaluate any context limit without tokenizing the corpus again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from claimloom.llm.documents import text_bytes
from claimloom.llm.tasks import derive_columns
from claimloom.llm.tokenizer import ID_BYTES, broadcast_encoder
from claimloom.operators.ordering import with_running_totals
from claimloom.sources.scratch import stage


def compute_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row. Texts are not truncated; null and empty texts have zero tokens."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    texts = docs.select("doc_id", text_bytes())
    return derive_columns(
        texts,
        lambda data: (len(encoder.value(data)) // ID_BYTES,),
        ["data"],
        "n_tokens long",
    )


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per distinct `n_tokens` from `compute_token_counts`, with `n_docs` and cumulative totals.

    `longer_docs` and `longer_tokens` sum over longer documents; `total_docs` and `total_tokens` cover the corpus.
    `truncated_tokens` is the token count after truncating every document to this length. All rows are counted,
    including duplicates and null ids. Other columns are ignored, and empty input produces an empty histogram.
    """
    counts = (
        compute_token_counts(docs, tokenizer_path)
        .groupBy("n_tokens")
        .agg(count("*").alias("docs"))
    )
    weighted = stage(counts).withColumn("tokens", col("n_tokens") * col("docs"))
    return with_running_totals(
        weighted, "n_tokens", ["docs", "tokens"], descending=True
    ).selectExpr(
        "n_tokens",
        "docs AS n_docs",
        "docs_before AS longer_docs",
        "tokens_before AS longer_tokens",
        "tokens_overall - tokens_before + n_tokens * docs_before AS truncated_tokens",
        "docs_overall AS total_docs",
        "tokens_overall AS total_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (`share`), return the smallest `n_tokens` whose cumulative document fraction reaches it."""
    exploded = histogram.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    candidates = exploded.filter(
        "total_docs - longer_docs >= CAST(share AS DECIMAL(13, 12)) * total_docs"
    )
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the truncated document count (`cut_docs`), `kept_tokens` and `lost_tokens` for each `context_limit`."""
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    totals = exploded.groupBy("context_limit", "total_tokens").agg(
        expr("max(IF(n_tokens > context_limit, longer_docs + n_docs, 0)) AS cut_docs"),
        expr(
            "max(IF(n_tokens > context_limit, longer_tokens + n_tokens * n_docs, 0)) AS their_tokens"
        ),
    )
    n_dropped = col("their_tokens") - col("context_limit") * col("cut_docs")
    n_retained = col("total_tokens") - n_dropped
    return totals.select(
        "context_limit",
        "cut_docs",
        n_retained.alias("kept_tokens"),
        n_dropped.alias("lost_tokens"),
    )
