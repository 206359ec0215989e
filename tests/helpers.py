"""Helpers for building small test tables and comparing results. All transactions are synthetic."""

import math
import os
from collections.abc import Callable, Iterable, Sequence

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from txnsentry.operators.frames import create_small_df
from txnsentry.schema import (
    BATCH,
    COLUMNS,
    CSV_HEADERS,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    ID,
    LABEL,
    MEASURES,
)

NAN, INF = math.nan, math.inf
TABLES = ("txn_history", "txn_feed", "raw_txns", "csv_lines")
HEADER = ",".join(CSV_HEADERS.values())


def data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def covers_query(query: Callable, *datasets: str):
    """Parametrize a test with a query and the datasets to run it on (only ``given`` by default)."""
    cases = [pytest.param(query, name, id=name) for name in datasets or ["given"]]
    return pytest.mark.parametrize(("query", "tables"), cases)


def run_duckdb_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{folder}/{name}.parquet"
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def table(
    folder: str, name: str, finite: bool = True, labelled: bool = False
) -> pd.DataFrame:
    """Load a test table into pandas. By default, drop rows with null or non-finite values, which models cannot use."""
    pdf = pd.read_parquet(f"{folder}/{name}.parquet")
    if finite:
        pdf = pdf[np.isfinite(pdf[list(COLUMNS)]).all(axis=1)]
    return pdf[pdf[LABEL].isin([0, 1])] if labelled else pdf


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            list(actual_row), list(expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: pa.Table, folder: str, sql: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    expected = run_duckdb_sql(folder, sql)
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def _sort_key(row: Sequence) -> tuple:
    def value_key(value) -> tuple:
        if value is None or value != value:
            return (int(value is not None),)
        return 2, float(f"{value:.9g}") if isinstance(value, float) else value

    return tuple(map(value_key, row))


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def roc_auc(labels: Sequence, scores: Sequence) -> float:
    """Compute the rank-based ROC AUC, treating fraud as positive and all other rows as negative."""
    is_fraud = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_fraud = is_fraud.sum()
    return (ranks[is_fraud].sum() - n_fraud * (n_fraud + 1) / 2) / (
        n_fraud * (~is_fraud).sum()
    )


def make_transactions(
    n_rows: int, n_fraud: int = 0, seed: int = 0, first_id: int = 0, **overrides
) -> list[dict]:
    """Generate random transactions. The first ``n_fraud`` are labelled as fraud and have elevated v2, v4 and v11."""
    rng = np.random.default_rng(seed)
    transactions = []
    for i, values in enumerate(rng.normal(size=(n_rows, len(MEASURES))).tolist()):
        row = {ID: first_id + i, **dict(zip(MEASURES, values)), LABEL: int(i < n_fraud)}
        row |= {"time_s": float(i), "amount": int(rng.exponential(5000)) / 100}
        row |= {column: row[column] + 6 * row[LABEL] for column in ("v2", "v4", "v11")}
        transactions.append(row | overrides)
    return transactions


def make_transactions_df(
    spark: SparkSession, transactions: Sequence[dict]
) -> DataFrame:
    """Build a DataFrame with the feed schema if the transactions have batch numbers, otherwise the history schema."""
    is_feed = bool(transactions) and BATCH in transactions[0]
    columns = (ID, BATCH, *COLUMNS) if is_feed else (ID, *COLUMNS)
    return create_small_df(
        spark,
        [[row[c] for c in columns] for row in transactions],
        FEED_SCHEMA if is_feed else HISTORY_SCHEMA,
    )


def to_csv_text(transactions: Sequence[dict], with_ids: bool = False) -> str:
    """Serialize transactions to CSV text with a header row."""
    columns = (ID, *COLUMNS) if with_ids else COLUMNS
    lines = [
        ",".join("" if row[column] is None else repr(row[column]) for column in columns)
        for row in transactions
    ]
    return "\n".join([f"{ID},{HEADER}" if with_ids else HEADER, *lines, ""])


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
