"""Tests for license detection. All files, copyright holders and notices are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from claimloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from claimloom.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import create_df, sort_rows, generate_text

FILE_SCHEMA = "doc_id long, path string, text string"
GPL_HEADER = """import os
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
print(os.name)"""


def test_detects_declared_and_inherited_licenses(spark):
    mit, bsd = (
        f"Copyright 2020 Jo Doe\n\n{TEMPLATES[name][-1]}"
        for name in ("MIT", "BSD-3-Clause")
    )
    cases = [
        ("app/LICENSE", mit, "MIT", None),
        ("app/main.py", generate_text(1, 50), "MIT", "/app"),
        ("./app//deep/er/x.py", None, "MIT", "/app"),
        ("app/gpl.py", GPL_HEADER, "GPL-2.0", None),
        ("app/tag.c", "// SPDX-License-Identifier: MPL-2.0\nint x;", "MPL-2.0", None),
        (
            "app/license.py",
            "Ask whether you need a license for the boat.",
            "MIT",
            "/app",
        ),
        (
            "app/vendor/COPYING.txt",
            "All rights reserved.\n" + bsd.replace(". ", ".\n\n"),
            "BSD-3-Clause",
            None,
        ),
        ("app/vendor/lib/a.c", "", "BSD-3-Clause", "/app/vendor"),
        ("app/secret/Licence.md", "Ours alone.", UNRECOGNISED, None),
        ("app/secret/b.c", "int y;", UNRECOGNISED, "/app/secret"),
        ("application/c.c", "int z;", None, None),
        ("dual/LICENSE-MIT", mit, "MIT", None),
        (
            "dual/LICENSE-APACHE",
            "Licensed under the Apache License, Version 2.0",
            "Apache-2.0",
            None,
        ),
        ("dual/LICENSE", None, UNRECOGNISED, None),
        ("dual/d.rs", "fn main() {}", "Apache-2.0", "/dual"),
        (
            "long.txt",
            generate_text(2, 250_000) + "\r\nALL RIGHTS RESERVED\r\nThe end",
            ALL_RIGHTS_RESERVED,
            None,
        ),
        (None, "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", None),
        (None, None, None, None),
    ]
    cases += cases[:2] + [
        (f"other/{n}.txt", f"the {generate_text(n, 20)} of this and a", None, None)
        for n in range(40)
    ]
    result_df = scan_licenses(
        create_df(spark, [(None, path, text) for path, text, *_ in cases], FILE_SCHEMA)
    )
    expected = [(path, *expected_values) for path, _, *expected_values in cases]
    assert sort_rows(
        result_df.select("path", "license", "inherited_from").collect()
    ) == sort_rows(expected)


def test_similarity_matches_dense_tfidf_cosine_similarity(spark):
    rng, vocabulary = Random(0), list("abcdefghijkl")
    lines = [
        " ".join(rng.choices(vocabulary, range(12, 0, -1), k=rng.randint(1, 9)))
        for _ in range(308)
    ]
    templates = {f"L{index}": [line] for index, line in enumerate(lines[:8])}
    texts = lines[8:]
    doc_freq = Counter(term for text in texts for term in set(text.split()))

    def to_unit_tfidf(text):
        term_freq = Counter(text.split())
        vector = [
            term_freq[t]
            and (1 + math.log(term_freq[t])) * (1 + math.log(301 / (1 + doc_freq[t])))
            for t in vocabulary
        ]
        return [weight / math.hypot(*vector) for weight in vector]

    max_similarities = [
        max(
            math.sumprod(to_unit_tfidf(text), to_unit_tfidf(line)) for line in lines[:8]
        )
        for text in texts
    ]
    result_df = scan_licenses(
        create_df(
            spark,
            [(doc_id, "x", text) for doc_id, text in enumerate(texts)],
            FILE_SCHEMA,
        ),
        templates,
        0.7,
    )
    similarity_by_id = dict(result_df.select("doc_id", "similarity").dropna().collect())
    assert 20 < len(similarity_by_id) < 280
    assert similarity_by_id == pytest.approx(
        {
            doc_id: cosine
            for doc_id, cosine in enumerate(max_similarities)
            if cosine >= 0.7
        }
    )


def test_root_license_is_inherited_without_python_udfs(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    rows = [(1, "LICENSE", "The MIT License"), (2, "a.c", "x"), (3, "/b/c.c", "y")]
    result_df = scan_licenses(create_df(spark, rows, FILE_SCHEMA)).select(
        "doc_id", "license", "inherited_from"
    )
    assert sorted(result_df.collect()) == [
        (1, "MIT", None),
        (2, "MIT", "/"),
        (3, "MIT", "/"),
    ]
    assert plans and not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_handles_empty_input(spark):
    assert scan_licenses(create_df(spark, [], FILE_SCHEMA)).count() == 0
