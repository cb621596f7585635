"""Tests for greedy string tiling and benchmark contamination detection."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickgrove.llm import decontamination
from clickgrove.llm.decontamination import (
    ContaminationRule,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from clickgrove.llm.tiling import greedy_tiles
from clickgrove.llm.words import mix64
from clickgrove.sources.small import from_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, records, collect_tuples

BENCHMARK_ITEM = random_words(24, seed="item")


def tiles_by_brute_force(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        longest_tile = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while (
                    i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                ):
                    n += 1
                longest_tile = max(longest_tile, (i, j, n), key=lambda tile: tile[2])
        i, j, n = longest_tile
        if n < min_match:
            return tiles
        item[i : i + n], doc[j : j + n] = ["marked in item"] * n, ["marked in doc"] * n
        tiles.append(longest_tile)


def benchmark(spark, texts):
    return from_rows(spark, list(enumerate(texts)), "item_id bigint, text string")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    hashes = (mix64(np.array(tokens, np.uint64)) for tokens in (item, doc))
    assert greedy_tiles(*hashes, min_match) == tiles_by_brute_force(
        item, doc, min_match
    )


def test_detects_reordered_edited_and_embedded_items(spark):
    texts = [
        " ".join(
            [
                *BENCHMARK_ITEM[14:],
                "and",
                *BENCHMARK_ITEM[:6],
                "so",
                *BENCHMARK_ITEM[6:14],
            ]
        ),
        ", ".join([*BENCHMARK_ITEM[:10], "changed", *BENCHMARK_ITEM[11:]]).upper(),
        f"{random_text(200_000, 1)} {' '.join(BENCHMARK_ITEM)}",
        " ".join(BENCHMARK_ITEM[:11] * 3),
        " ".join(reversed(BENCHMARK_ITEM)),
    ]
    report_df = contamination_report(
        documents(spark, texts), benchmark(spark, [" ".join(BENCHMARK_ITEM)])
    )
    rows_by_id = {row["doc_id"]: row for row in records(report_df)}
    assert [rows_by_id[doc_id]["coverage"] for doc_id in range(5)] == [
        1,
        23 / 24,
        1,
        0,
        0,
    ]
    assert [rows_by_id[doc_id]["contaminated"] for doc_id in range(5)] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert [tuple(tile.values()) for tile in rows_by_id[0]["tiles"]] == [
        (14, 0, 10),
        (6, 18, 8),
        (0, 11, 6),
    ]
    assert rows_by_id[2]["tiles"][0]["doc_start"] == 200_000


@pytest.mark.parametrize("max_block_bytes", [10**6, 150])
def test_seed_index_and_block_splitting_miss_no_leaks(spark, max_block_bytes):
    items = [random_words(12, seed, n_distinct=4) for seed in range(8)]
    docs = [random_words(20, seed, n_distinct=4) for seed in range(100, 130)]
    expected = [
        (doc_id, item_id, n_covered / 12)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (n_covered := sum(tile[2] for tile in tiles_by_brute_force(item, doc, 3)))
        >= 6
    ]
    input_dfs = documents(spark, map(" ".join, docs)), benchmark(
        spark, map(" ".join, items)
    )
    leaks_df = find_leaks(*input_dfs, ContaminationRule(3, 0.5), max_block_bytes)
    assert 20 < len(expected) < 200
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert_same_rows(
        collect_tuples(leaks_df.select("doc_id", "item_id", "coverage")), expected
    )


def test_tiles_repetitive_texts_without_enumerating_word_pairs():
    repeated_hashes = mix64(np.ones(300_000, np.uint64))
    assert greedy_tiles(repeated_hashes[:5000], repeated_hashes, 4) == [(0, 0, 5000)]


def test_full_benchmark_dump_is_not_rescanned_per_item(monkeypatch):
    n_words_tiled = []

    def spy_greedy_tiles(item, doc, min_match):
        n_words_tiled.append(len(doc))
        return greedy_tiles(item, doc, min_match)

    monkeypatch.setattr(decontamination, "greedy_tiles", spy_greedy_tiles)
    questions = [random_text(20, n) for n in range(200)]
    answers = [random_text(10, -n - 1000) for n in range(200)]
    items = pa.table(
        {"item_id": range(200), "text": list(map(" ".join, zip(questions, answers)))}
    )
    [leaks] = decontamination._SeedIndex(items, ContaminationRule()).leaks(
        pa.array([" ".join(answers + questions)])
    )
    assert [leak["tiles"] for leak in leaks] == [
        [(0, 2000 + 20 * n, 20), (20, 10 * n, 10)] for n in range(200)
    ]
    assert max(n_words_tiled) < 40


def test_handles_edge_case_rows_and_clashing_columns(spark):
    leaked_text = " ".join(BENCHMARK_ITEM)
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (None, leaked_text),
                (9004, leaked_text),
                (9004, leaked_text),
            ],
        )
    )
    items_df = with_clashing_columns(
        benchmark(spark, [None, "", "said twice", leaked_text, leaked_text])
    )
    clean_df = drop_contaminated(docs, items_df.union(items_df))
    assert clean_df.columns == docs.columns
    assert_same_rows(collect_tuples(clean_df.select("doc_id", "text")), EDGE_CASE_ROWS)
    flagged_df = contamination_report(docs, items_df.union(items_df)).filter(
        "contaminated"
    )
    assert_same_rows(
        collect_tuples(flagged_df.select("doc_id", "n_items", "item_id")),
        [(None, 2, 3), (9004, 2, 3), (9004, 2, 3)],
    )


def test_handles_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        collect_tuples(
            contamination_report(
                documents(spark, []), benchmark(spark, [" ".join(BENCHMARK_ITEM)])
            )
        )
        == []
    )
