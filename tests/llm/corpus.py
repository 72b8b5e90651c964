"""Small test corpora. All text is synthetic, including the low-quality samples."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go ku la mé ni pö ra su ti vo wa 字 zu".split()

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = "data row text_key spans score fingerprint node block start n count metadata rest kept a.b".split()


def generate_text(seed, num_words):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_df(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' intermediate columns."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    table = spark.createDataFrame([], schema).toArrow()
    table = pa.Table.from_pylist(
        [dict(zip(column_names, row)) for row in rows], table.schema
    )
    return (
        spark.createDataFrame(table)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x")))
        .repartition(3)
    )


def make_edge_case_documents():
    """Return rows covering null, empty, blank, short and duplicate texts, a duplicate row, an ID collision and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "one  TWO",
        "É é\x1cx",
        generate_text(1, 80),
        generate_text(1, 80),
        generate_text(2, 90),
    ]
    return [
        *enumerate(texts, -3),
        (5, generate_text(2, 90)),
        (5, generate_text(3, 70)),
        (None, generate_text(1, 80)),
        (None, None),
    ]


def read_table_rows(tables, table_name, *columns):
    return list(
        zip(
            *pq.read_table(
                f"{tables.folder}/{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
