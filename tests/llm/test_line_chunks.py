"""Tests for line chunk deduplication against a brute-force reference. All texts are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.helpers import assert_same_rows, data_dir, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    load_test_table,
    make_text,
    with_conflicting_columns,
)
from txnsentry.llm import line_chunks as chunking
from txnsentry.llm import queries
from txnsentry.llm.line_chunks import extract_line_chunks, remove_repeated_chunks


def make_lines(first_seed: int, count: int) -> list[str]:
    return [make_text(seed, 6) for seed in range(first_seed, first_seed + count)]


def reference_remove_chunks(input_rows: list[tuple], min_lines: int = 2) -> list[tuple]:
    """Remove repeated runs of lines without chunking, by extending a match from every earlier occurrence of a line."""
    occurrences, cleaned = defaultdict(list), []
    for doc_id, text in sorted(input_rows):
        lines, removed = text.encode().split(b"\n"), set()
        for pos, line in enumerate(lines):
            if not line.strip():
                if pos - 1 in removed:
                    removed.add(pos)
                continue
            for prev_lines, prev_pos in occurrences[line]:
                match_len, max_len = 0, min(
                    len(lines) - pos,
                    (pos if prev_lines is lines else len(prev_lines)) - prev_pos,
                )
                while (
                    match_len < max_len
                    and lines[pos + match_len] == prev_lines[prev_pos + match_len]
                ):
                    match_len += 1
                if (
                    sum(
                        bool(matched_line.strip())
                        for matched_line in lines[pos : pos + match_len]
                    )
                    >= min_lines
                ):
                    removed.update(range(pos, pos + match_len))
            occurrences[line].append((lines, pos))
        cleaned.append(
            (
                doc_id,
                b"\n".join(
                    line for i, line in enumerate(lines) if i not in removed
                ).decode(),
            )
        )
    return cleaned


def test_query_matches_brute_force(spark):
    table = load_test_table("documents").sort_values("doc_id")
    actual = rows(queries.line_chunk_removal(spark, data_dir("sf0.01")))
    assert [row[:2] for row in actual] == reference_remove_chunks(
        list(zip(table.doc_id, table.text))
    )
    assert [row[2] for row in actual] == [len(text.encode()) for text in table.text]
    assert 0 < sum(row[3] > 0 for row in actual) < len(actual) / 4


@pytest.mark.parametrize("min_lines", [2, 4])
def test_chunks_are_shift_invariant_sliding_windows(min_lines):
    def extract_and_check_chunks(lines: list[str]) -> list[bytes]:
        data = "".join(f"{line}\n" for line in lines).encode()
        chunks = [
            data[start:end] for start, end, *_ in extract_line_chunks(data, min_lines)
        ]
        windows = [lines[i : i + min_lines] for i in range(len(lines) - min_lines + 1)]
        assert chunks == [
            "".join(f"{line}\n" for line in window).encode() for window in windows
        ]
        return chunks

    baseline = extract_and_check_chunks(make_lines(0, 300))
    for n_inserted in range(1, 6):
        assert (
            extract_and_check_chunks(make_lines(1000, n_inserted) + make_lines(0, 300))[
                n_inserted:
            ]
            == baseline
        )


def test_short_duplicate_passage_is_fully_removed_in_any_context(spark):
    originals, duplicates, remainders = [], [], []
    for n in range(40):
        passage = make_lines(100 * n, 2 + n % 5)
        prefix = make_lines(100 * n + 10, n % 4)
        suffix = make_lines(100 * n + 20, n % 3)
        originals.append(
            (
                n,
                "\n".join(
                    make_lines(100 * n + 30, 2) + passage + make_lines(100 * n + 40, 1)
                ),
            )
        )
        duplicates.append((100 + n, "\n".join(prefix + passage + suffix)))
        remainders.append((100 + n, "\n".join(prefix + suffix)))
    assert (
        rows(
            remove_repeated_chunks(make_documents_df(spark, originals + duplicates)),
            "doc_id",
            "text",
        )
        == originals + remainders
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_overlapping_runs_and_blank_lines_match_brute_force(
    spark, monkeypatch, min_lines
):
    rng = random.Random(0)
    input_rows = [
        (
            n,
            "\n".join(
                rng.choices(["", " ", *make_lines(n // 3 * 3, 3)], k=rng.randint(1, 16))
            ),
        )
        for n in range(300)
    ]
    input_rows += [(300, "echo\necho\necho"), (301, "echo\necho\necho")]
    monkeypatch.setattr(chunking, "_digest", len)
    actual = rows(
        remove_repeated_chunks(make_documents_df(spark, input_rows), min_lines),
        "doc_id",
        "text",
    )
    assert actual == reference_remove_chunks(input_rows, min_lines) and actual[-2:] == [
        input_rows[-2],
        (301, ""),
    ]


def test_keeps_only_first_occurrence_despite_hash_collisions(spark, monkeypatch):
    passage = make_lines(0, 30)
    input_rows = [
        (
            n,
            "\n".join(
                [*make_lines(100 * n, n % 4), *passage, *make_lines(100 * n + 50, 2)]
            ),
        )
        for n in range(1, 20)
    ]
    input_rows += [
        (50, "\n".join(["again"] * 40)),
        (51, passage[0]),
        (52, "\n\n".join(make_lines(9000, 5)) + "\n"),
    ]
    monkeypatch.setattr(chunking, "_digest", len)
    actual = rows(
        remove_repeated_chunks(make_documents_df(spark, input_rows)), "doc_id", "text"
    )
    assert (
        actual == reference_remove_chunks(input_rows)
        and actual[0] == input_rows[0]
        and actual[-2:] == input_rows[-2:]
    )
    assert sum(passage[15] in text for _, text in actual) == 1 and actual[-3][
        1
    ] == "\n".join(["again"] * 2)


def test_handles_edge_case_rows_and_empty_input(spark, many_partitions):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    cleaned = remove_repeated_chunks(docs)
    assert cleaned.columns == docs.columns
    assert_same_rows(
        rows(cleaned, "doc_id", "text"),
        [(doc_id, "" if doc_id == 6 else text) for doc_id, text, _ in EDGE_CASE_ROWS],
    )
    assert_conflicting_columns_preserved(cleaned)
    assert remove_repeated_chunks(docs.limit(0)).isEmpty()
