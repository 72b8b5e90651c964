"""Detect the license of each file using only built-in Spark expressions.

File passages are matched to license templates by TF-IDF cosine similarity, computed with a join on terms.
A file with no license of its own inherits one from the nearest ancestor directory that contains a license file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from claimloom.llm.documents import IDENTITY, select_with_identity
from claimloom.llm.license_templates import TEMPLATES
from claimloom.llm.tasks import Workspace
from claimloom.operators.joins import null_safe_join
from claimloom.session import create_small_df
from claimloom.sources.scratch import stage

MIN_SIMILARITY = 0.8
UNRECOGNISED = "NOASSERTION"

_FILE_KEY = (*IDENTITY, "path")
_TERM_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)?"
_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/.]*(?:\.[0-9]+)?)?(?:\.(?:txt|md|rst|lesser))?$"
_BLANK_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_NON_COMMENT_LINE_PATTERN = r"(?md)^(?![ \t]*+(?:[#*;%]|//|/\*|--)).*+"
_ROUNDING_MARGIN = 1e-9


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the `license` and its source for each row of `files` (`doc_id`, `path`, `text`).

    The full text is split into passages: lines, paragraphs and comment blocks. An entire license file also counts as
    a passage. Each passage is matched to its most similar template, provided it scores at least `min_similarity`.
    `own_license` and `similarity` come from the file's top match, ranked by similarity times template norm, and
    `licenses_found` lists all matched licenses. A file with no match inherits its license from the directory in
    `inherited_from`. An unmatched license file yields `UNRECOGNISED`, which also overrides licenses higher up the tree.

    Ties are broken by ascending license id. Null or empty text never matches, and a file with no path never inherits.
    Duplicate rows are each counted and returned, other columns are ignored, and empty input produces an empty result.
    """
    keyed_files = select_with_identity(
        files, col("path").cast("string"), col("text").cast("string")
    )
    keyed_files = keyed_files.withColumn(
        "is_license_file",
        coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)),
    )
    with Workspace(files.sparkSession) as workspace:
        with_matches = null_safe_join(
            keyed_files.drop("text"),
            _match_file_licenses(keyed_files, templates, min_similarity, workspace),
            _FILE_KEY,
            "left",
        )
        own_license = coalesce(
            "own_license", when(col("is_license_file"), UNRECOGNISED)
        )
        scanned = workspace.stage(
            with_matches.withColumns(
                {"own_license": own_license, "directory": _parent_directory("path")}
            )
        )
        inherits_license = col("own_license").isNull()
        return stage(
            null_safe_join(
                scanned, _find_nearest_licenses(scanned), ["directory"], "left"
            ).select(
                "doc_id",
                "path",
                coalesce("own_license", "nearest.license").alias("license"),
                "own_license",
                "similarity",
                coalesce("licenses_found", array()).alias("licenses_found"),
                when(inherits_license, col("nearest.ancestor")).alias("inherited_from"),
            )
        )


def _match_file_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]],
    min_similarity: float,
    workspace: Workspace,
) -> DataFrame:
    """Return the licenses of each file with a matching passage. Passages are deduplicated before scoring."""
    terms = files.select(explode(array_distinct(_extract_terms("text"))).alias("term"))
    doc_frequencies = workspace.stage(
        terms.groupBy("term").agg(count("*").alias("files"))
    )
    num_files = files.count()

    template_rows = (
        {"license": license_id, "text": text}
        for license_id, texts in templates.items()
        for text in texts
    )
    templates_df = create_small_df(
        files.sparkSession,
        template_rows,
        StructType.fromDDL("license string, text string"),
    ).distinct()
    templates_df = templates_df.withColumn("template", xxhash64("text"))
    template_vectors = workspace.stage(
        _compute_tfidf_vectors(
            templates_df, ["license", "template"], doc_frequencies, num_files
        )
    )

    has_key_term = _contains_key_term(template_vectors, min_similarity)
    passages = (
        files.filter(has_key_term)
        .select(*_FILE_KEY, explode(_extract_passages()).alias("text"))
        .filter(has_key_term)
    )
    passages = workspace.stage(passages.withColumn("passage", unhex(md5("text"))))
    passage_vectors = _compute_tfidf_vectors(
        passages.select("passage", "text").distinct(),
        ["passage"],
        doc_frequencies,
        num_files,
    )

    best_matches = (
        passage_vectors.drop("norm")
        .join(
            broadcast(template_vectors.withColumnRenamed("weight", "template_weight")),
            "term",
        )
        .groupBy("passage", "license", "template", "norm")
        .agg(
            F.round(F.sum(col("weight") * col("template_weight")), 9).alias(
                "similarity"
            )
        )
        .filter(col("similarity") >= min_similarity)
        .withColumn(
            "match",
            expr("struct(round(-similarity * norm, 6) AS rank, license, similarity)"),
        )
        .groupBy("passage")
        .agg(expr("min_by(match, struct(-similarity, license)) AS match"))
    )
    return (
        null_safe_join(passages.drop("text"), best_matches, ["passage"])
        .groupBy(*_FILE_KEY)
        .agg(
            F.min("match").alias("match"),
            sort_array(collect_set("match.license")).alias("licenses_found"),
        )
        .select(
            *_FILE_KEY,
            col("match.license").alias("own_license"),
            "match.similarity",
            "licenses_found",
        )
    )


def _extract_terms(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(_TERM_PATTERN), 0)


def _extract_passages() -> Column:
    full_text = when(col("is_license_file"), array("text")).otherwise(array())
    splits = (
        split("text", separator)
        for separator in ("\n", _BLANK_LINE_PATTERN, _NON_COMMENT_LINE_PATTERN)
    )
    return array_distinct(concat(full_text, *splits))


def _compute_tfidf_vectors(
    texts: DataFrame, key_cols: list[str], doc_frequencies: DataFrame, num_files: int
) -> DataFrame:
    """Compute the L2-normalized TF-IDF `weight` for each text and `term`.

    The weight is (1 + ln count) * (1 + ln((1 + num_files) / (1 + files))), divided by the text's `norm`.
    """
    term_counts = (
        texts.select(*key_cols, explode(_extract_terms("text")).alias("term"))
        .groupBy(*key_cols, "term")
        .count()
    )
    weight = (1 + log("count")) * (1 + log((1 + num_files) / (1 + zeroifnull("files"))))
    return (
        null_safe_join(term_counts, doc_frequencies, ["term"], "left")
        .select(*key_cols, "term", weight.alias("weight"))
        .withColumn(
            "norm", sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy(*key_cols)))
        )
        .withColumn("weight", col("weight") / col("norm"))
    )


def _contains_key_term(template_vectors: DataFrame, min_similarity: float) -> Column:
    """Build a prefix filter that checks whether `text` contains a key term, which any match requires.

    A template's lowest-weight terms cannot reach the threshold on their own; its remaining terms are the key terms.
    Only template terms are collected to the driver.
    """
    weight_window = Window.partitionBy("license", "template").orderBy("weight", "term")
    cumulative_norms = template_vectors.withColumn(
        "reach", sqrt(F.sum(col("weight") ** 2).over(weight_window))
    )
    key_terms = (
        cumulative_norms.filter(col("reach") >= min_similarity - _ROUNDING_MARGIN)
        .agg(collect_set("term"))
        .first()[0]
    )
    return exists(_extract_terms("text"), lambda term: term.isin(sorted(key_terms)))


def _parent_directory(path_col: str) -> Column:
    """Return the parent directory of a path, normalized to the form /a/b, or / for the root."""
    normalized_path = regexp_replace(
        concat(lit("/"), col(path_col)), r"/(?:\.?/)*+", "/"
    )
    return regexp_replace(normalized_path, "(?<=.)/[^/]*+$|(?<=^/)[^/]++$", "")


def _find_nearest_licenses(files: DataFrame) -> DataFrame:
    """For each `directory`, return the `nearest` ancestor (including itself) with a license file, and its license."""
    preferred_license = F.min(
        struct(col("own_license") == UNRECOGNISED, "own_license")
    )["own_license"]
    licensed_dirs = (
        files.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(preferred_license.alias("license"))
    )
    levels = sequence(lit(2), size(split("directory", "/")))
    prefixes = transform(
        levels,
        lambda level: call_function("substring_index", "directory", lit("/"), level),
    )
    directories = files.select("directory").dropna().distinct()
    ancestors = directories.withColumn("ancestor", explode(array_append(prefixes, "/")))
    nearest = max_by(struct("ancestor", "license"), length("ancestor"))
    return (
        null_safe_join(ancestors, licensed_dirs, ["ancestor"])
        .groupBy("directory")
        .agg(nearest.alias("nearest"))
    )
