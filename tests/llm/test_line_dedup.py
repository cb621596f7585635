"""Tests for sliding-window line deduplication."""

import random

import pytest

from clickgrove.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    has_python_udf,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, records, collect_tuples


def brute_force_dedup_lines(texts, window):
    seen = set()
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            window_lines = tuple(line.strip() for line in lines[start : start + window])
            if window_lines in seen and any(window_lines):
                duplicate_indices.update(range(start, start + window))
            seen.add(window_lines)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ), len(duplicate_indices)


@pytest.mark.parametrize("window", [1, 3])
def test_line_dedup_matches_brute_force(spark, as_if_large, window):
    rng = random.Random(window)
    texts = [
        "\n".join(rng.choices([*"abcdef", "", " a\r"], k=rng.randrange(12)))
        for _ in range(150)
    ]
    deduped_df = remove_repeated_lines(documents(spark, texts), window).orderBy(
        "doc_id"
    )
    assert collect_tuples(deduped_df.select("text", "n_lines_removed")) == list(
        brute_force_dedup_lines(texts, window)
    )


def test_merges_overlapping_and_adjacent_windows_into_ranges(spark):
    deduped_df = remove_repeated_lines(
        documents(spark, map("\n".join, ["abcd-xyz", "1abcdxyz2bcd"]))
    )
    first, second = records(deduped_df.orderBy("doc_id"))
    assert (first["removed"], second["text"], second["n_lines"]) == ([], "1\n2", 12)
    assert [tuple(line_range.values()) for line_range in second["removed"]] == [
        (1, 7),
        (9, 11),
    ]
    assert not has_python_udf(
        get_physical_plan(deduped_df)
    ) and "Window" not in get_physical_plan(deduped_df)


def test_removes_duplicates_within_a_long_document(spark):
    unique_text = "\n".join(map(str, range(50_000)))
    assert (
        remove_repeated_lines(documents(spark, [f"{unique_text}\n{unique_text}"]))
        .first()
        .text
        == unique_text
    )


def test_handles_edge_case_rows_clashing_columns_and_empty_table(spark):
    duplicates = [(None, "a\nb\nc\nd"), (5, "a\nb\nc"), (5, "a\nb\nc"), (6, "a\nb\nc")]
    docs = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, *duplicates]))
    expected = [*EDGE_CASE_ROWS, (None, "d"), *duplicates[1:3]]
    assert_same_rows(
        collect_tuples(remove_repeated_lines(docs).select("doc_id", "text")),
        [*expected, (6, "")],
    )
    assert_same_rows(
        collect_tuples(drop_repeated_lines(docs)),
        collect_tuples(with_clashing_columns(documents(spark, expected))),
    )
    assert collect_tuples(remove_repeated_lines(documents(spark, []))) == []
