"""Synthetic documents and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Nulls, empty strings, duplicate rows, one id with two texts, and Unicode edge cases for casing and length.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n "),
    (9004, "Twice the same row, word for word."),
    (9004, "Twice the same row, word for word."),
    (9005, "One id with a first text"),
    (9005, "and the same id with another"),
    (None, "A row that has no id at all."),
    (None, None),
    (
        -7,
        "İstanbul ΟΔΟΣ Straße 日本語 👩‍👩‍👧 é \x00\x1c\x85   it's 12,5% <|endoftext|>\r\n",
    ),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "version",
    "node",
    "line",
    "lines",
    "key",
    "score",
    "fingerprint",
    "ids",
    "count",
    "a.b",
)


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text``, extra string columns and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})
    )


def make_vocabulary(
    rng: random.Random, size: int = 2000, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size)]


def make_random_text(
    rng: random.Random, vocabulary: Sequence[str], num_words: int
) -> str:
    return " ".join(rng.choices(vocabulary, k=num_words))


def compute_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
