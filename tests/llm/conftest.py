from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_views(generated):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, pq.read_table(f"{generated.folder}/{name}.parquet"))
    return connection
