"""Helpers for building small corpora, and brute-force reference implementations for checking the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = """
key row id size count weight score label fingerprint root node line site cuts kept window start slots words
template host path rule verdict vector copies copy place tokens json part lines_removed item_id
""".split()

# Synthetic words for the tests.
VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba de fi go ku la me ni po ru sa te".split(), repeat=3)
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in CLASHING_NAMES
            if name not in df.columns
        }
    )


def generate_text(seed: object, num_words: int = 60) -> str:
    """Generate synthetic text with word frequencies heavily skewed towards the start of the vocabulary."""
    rng = random.Random(str(seed))
    return " ".join(
        VOCABULARY[int(len(VOCABULARY) ** rng.random()) - 1] for _ in range(num_words)
    )


@cache
def edit_distance(one: str, other: str) -> int:
    """Recursively compute edit distance with insertions, deletions, substitutions and adjacent transpositions."""
    if not one or not other:
        return len(one + other)
    cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    if len(one) > 1 and one[:2] == other[1::-1]:
        cost = min(cost, 1 + edit_distance(one[2:], other[2:]))
    return min(
        cost, 1 + edit_distance(one[1:], other), 1 + edit_distance(one, other[1:])
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = parent[src] = parent[dst] = low
    return {node: find_root(node) for node in parent}


def run_duckdb_query(data_dir: str, sql: str, table_name: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against a single Parquet table and return the rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    return connection.sql(sql).fetchall()
