"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model scores how likely each node's subtree is to contain main text. Decoding then finds the highest-scoring
selection in which every selected node's parent is also selected. The selected leaves form the extracted text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from claimloom.llm.boosting import BoostedTrees
from claimloom.llm.forest import DomForest
from claimloom.llm.layouts import SyntheticPage
from claimloom.llm.tasks import (
    Batches,
    derive_columns,
    map_batches,
    sample_by_hash,
    split_batches,
)

SAMPLE_PAGES = 300
SYNTHETIC_PAGES = 1_500
TRAINING_NODES = 150_000

_HTML_BATCH_BYTES = 1 << 19


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return each input row's `page_id`, `url` and the main `text` extracted from its `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    A line break element also ends a block. Null or empty HTML and pages without main text produce an empty string.
    There is no limit on page length or depth, and unclosed elements are closed as late as possible. Duplicate rows
    and null ids or URLs pass through, other columns are ignored, and empty input gives an empty result.
    """

    def extract(batches: Batches) -> Batches:
        for batch, forest in _parse_html_batches(batches):
            is_selected = forest.decode(model.log_odds(forest.features()))[
                forest.leaves
            ]
            blocks = [[] for _ in range(batch.num_rows)]
            for page, text in compress(
                zip(forest.page[forest.leaves].tolist(), forest.texts), is_selected
            ):
                blocks[page].append(text)
            yield batch.drop_columns("html").append_column(
                "text", pa.array(map("\n".join, blocks), pa.string())
            )

    rows = pages.select("page_id", "url", _html_bytes())
    return map_batches(
        rows,
        extract,
        StructType([*rows.drop("html").schema, StructField("text", StringType())]),
    )


def fit_extractor(
    pages: DataFrame,
    labelled: DataFrame | None = None,
    sample_pages: int = SAMPLE_PAGES,
    training_nodes: int = TRAINING_NODES,
) -> BoostedTrees:
    """Train the extraction model on at most `training_nodes` nodes from labelled pages.

    `labelled` must have `html` and its main `text`, and defaults to `generate_synthetic_pages`. In addition,
    `sample_pages` rows are sampled from `pages` by a hash of their id and URL. Those with exactly one article element
    are weakly labelled, using that element's content as the main text.
    """
    labelled = (
        generate_synthetic_pages(pages.sparkSession) if labelled is None else labelled
    )
    page_sample = sample_by_hash(
        pages.select("page_id", "url", "html"), ["page_id", "url"], sample_pages
    )
    examples = labelled.select(_html_bytes(), coalesce("text", lit("")).alias("text"))
    examples = examples.unionByName(
        page_sample.select(_html_bytes()), allowMissingColumns=True
    )
    nodes = map_batches(examples, _label_nodes, "features binary, label boolean")
    sample = (
        nodes.withColumn("draw", xxhash64("features", "label"))
        .orderBy("draw")
        .limit(training_nodes)
        .toArrow()
    )
    if not sample.num_rows:
        raise ValueError("There is no labelled page to learn from")
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(sample.num_rows, -1)
    return BoostedTrees.fit(features, pc.cast(sample["label"], pa.float64()).to_numpy())


def generate_synthetic_pages(
    spark: SparkSession, count: int = SYNTHETIC_PAGES
) -> DataFrame:
    """Deterministically generate the `html` and main `text` of synthetic pages with varied layouts."""

    def generate_page(seed: int) -> tuple[str, str]:
        page = SyntheticPage(seed)
        return page.html, page.text

    return derive_columns(
        spark.range(count), generate_page, ["id"], "html string, text string"
    )


def _html_bytes() -> Column:
    return coalesce(col("html").cast("string"), lit("")).cast("binary").alias("html")


def _parse_html_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, DomForest]]:
    for batch in split_batches(batches, _HTML_BATCH_BYTES):
        yield batch, DomForest(
            [html.decode("utf-8-sig", "replace") for html in batch["html"].to_pylist()]
        )


def _label_nodes(batches: Batches) -> Batches:
    """Yield node features and labels, where a node is positive if its subtree contains a main text block.

    Pages with null `text` are labelled from their article element if they have exactly one, and skipped otherwise.
    """
    for batch, forest in _parse_html_batches(batches):
        texts = batch["text"].to_pylist()
        main_lines = [set((text or "").split("\n")) for text in texts]
        has_text = np.array([text is not None for text in texts])
        is_main_text = [
            text in main_lines[page]
            for page, text in zip(forest.page[forest.leaves], forest.texts)
        ]
        article_leaves = forest.declared_leaves()
        article_leaves = article_leaves[~has_text[forest.page[article_leaves]]]
        labels = forest.holding(
            np.concatenate(
                [forest.leaves[np.array(is_main_text, bool)], article_leaves]
            )
        )
        is_labelled = has_text[forest.page] | np.isin(
            forest.page, forest.page[article_leaves]
        )
        features = pa.array(
            [row.tobytes() for row in forest.features()[is_labelled]], pa.binary()
        )
        yield pa.record_batch({"features": features, "label": labels[is_labelled]})
