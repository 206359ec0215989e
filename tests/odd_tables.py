"""Small test tables of edge-case rows. All transactions and corrupted values are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import INF, NAN, make_transactions
from txnsentry.schema import BATCH, COLUMNS, ID, LABEL, MEASURES

EDGE_CASE_CELLS = [
    *(
        None,
        "",
        "  ",
        " 2 ",
        "\t3",
        "+.5",
        "5.",
        "1.2E+01",
        "1e999",
        "0." + "3" * 60,
        "9" * 40,
    ),
    *("NaN", "inf", "-Infinity", "N/A", "0x1F", "2.5d", "12,50", "1e", ".", "4\n"),
    *("€5", "1\N{NO-BREAK SPACE}", "\N{MINUS SIGN}1", "\N{FULLWIDTH DIGIT ONE}"),
]

EDGE_CASE_VALUES = [
    {"amount": None},
    {"amount": NAN},
    {"amount": INF},
    {"amount": -0.0},
    {"amount": -12.5},
    {"v11": -INF, "v4": None},
    {"v2": None, "amount": 1e6},
    {"v17": NAN},
    {"time_s": None},
    {"time_s": NAN},
    {"time_s": -1.0},
    {"time_s": -7200.0},
    {"time_s": 0.1234567},
    {"time_s": 1e9},
    {"time_s": -3e12},
    {"time_s": 5970600.0},
    {LABEL: None},
    {LABEL: -1},
    dict.fromkeys(COLUMNS),
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write each table as multiple Parquet files, with rows in random order."""
    _write_table(output_dir / "txn_history.parquet", _history(), pa.float64())
    _write_table(output_dir / "txn_feed.parquet", _make_feed(), pa.float64())
    _write_table(output_dir / "raw_txns.parquet", _make_raw_export(), pa.string())


def _make_edge_case_rows(seed: int, **fixed_values) -> list[dict]:
    return [
        row | overrides
        for label in (0, 1)
        for row, overrides in zip(
            make_transactions(
                len(EDGE_CASE_VALUES),
                seed=seed + label,
                class_label=label,
                **fixed_values,
            ),
            EDGE_CASE_VALUES,
        )
    ]


def _history() -> list[dict]:
    """Build history rows in which a third duplicate one row, some fraud rows are duplicates, and v28 is constant."""
    records = make_transactions(400, 30, seed=1, v28=0.1)
    noise = np.random.default_rng(1).normal(0, 0.1, size=(60, 8)).tolist()
    near_duplicates = [
        records[50]
        | {
            f"v{n}": records[50][f"v{n}"] + offset
            for n, offset in enumerate(offsets, 1)
        }
        for offsets in noise
    ]
    records += (
        [records[40]] * 250
        + [records[0]] * 8
        + near_duplicates
        + _make_edge_case_rows(2, v28=0.1)
    )
    return [row | {ID: 2**60 + 3 * i if i % 2 else -i} for i, row in enumerate(records)]


def _make_feed() -> list[dict]:
    """Build feed rows with non-contiguous batch IDs.

    One batch is mostly duplicates of one row, one has a single row, and one has a null in every row.
    """
    records = []
    for batch_id in (0, 3, 19, 20, 21, 2**40):
        records += make_transactions(
            40,
            3,
            seed=batch_id % 97,
            first_id=batch_id % 97 * 30 - 50,
            batch_id=batch_id,
        )
    records += [records[45]] * 150 + [
        records[45] | {"amount": 7.0},
        records[45] | {BATCH: 21, LABEL: 1},
    ]
    records += make_transactions(1, seed=5, batch_id=5) + make_transactions(
        4, seed=6, batch_id=6, v21=None
    )
    return records + _make_edge_case_rows(7, batch_id=20)


def _make_raw_export() -> list[dict]:
    records = [
        {column: str(row[column]) for column in COLUMNS}
        for row in make_transactions(700, 12, seed=9)
    ]
    for column in ("v3", "amount", LABEL):
        records += [records[20] | {column: cell} for cell in EDGE_CASE_CELLS]
    records += [records[1] | {LABEL: "1.0"}, records[1] | {LABEL: "-1"}]
    return [row | {ID: 7 * i} for i, row in enumerate(records)]


def _write_table(path: Path, records: list[dict], measure_type: pa.DataType) -> None:
    key_fields = [
        (column, pa.int64()) for column in (ID, BATCH) if column in records[0]
    ]
    label_field = (LABEL, pa.int32() if measure_type == pa.float64() else measure_type)
    table = pa.Table.from_pylist(
        records,
        pa.schema(
            [*key_fields, *[(column, measure_type) for column in MEASURES], label_field]
        ),
    )
    path.mkdir()
    for part_index, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(table)), 3)
    ):
        pq.write_table(table.take(row_indices), path / f"part-{part_index}.parquet")
