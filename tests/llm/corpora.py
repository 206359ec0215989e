"""Small test corpora. All texts are synthetic."""

import random

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import data_dir

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = (
    "key_id",
    "_key_id_0",
    "_repeats_0",
    "_leader_0",
    "_plan_0",
    "_tree_0",
    "spans",
    "copies",
    "row",
    "a.b",
)


def make_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdklmnrsté", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (4, "one", "b"),
    (None, make_text(1, 80), "b"),
    (None, make_text(2, 80), None),
    (5, f"{make_text(3, 60)}\n{make_text(4, 60)}", "a"),
    (5, f"{make_text(3, 60)}\n{make_text(4, 60)}", "a"),
    (5, make_text(5, 70), "c"),
    (6, f"{make_text(3, 60)}\n{make_text(4, 60)}", "c"),
    (-7, "Ünï 日本語 \U0001f600\x00 end here " * 20, "é"),
    (2**62, make_text(6, 60_000), "b"),
]


def make_documents_df(spark: SparkSession, input_rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in input_rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CONFLICTING_COLUMNS`` with the sentinel value 'mine'."""
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that each conflicting column appears exactly once with its values unchanged."""
    actual = df.toArrow()
    assert all(
        set(actual[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS
    )


def load_test_table(name: str, scale: str = "sf0.01") -> pd.DataFrame:
    """Load a test table into pandas at the given scale factor."""
    return pd.read_parquet(f"{data_dir(scale)}/{name}.parquet")


def connected_components(n_nodes: int, edges) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]
