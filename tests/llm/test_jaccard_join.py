"""Tests for the exact Jaccard similarity join and its connected components."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from clickgrove.llm import jaccard_join
from clickgrove.llm.components import find_component_roots
from clickgrove.llm.jaccard_join import (
    JaccardJoin,
    SimilaritySettings,
    drop_near_duplicates,
)
from clickgrove.llm.rows import document_key, semi_join_documents, anti_join_documents
from clickgrove.sources.small import from_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def shingles(text, n):
    words = text.lower().split()
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def min_id_per_component(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def make_near_duplicate_clusters(seed):
    """Generate texts by slightly editing earlier ones, producing chains, ties and pairs just below the threshold."""
    rng = random.Random(seed)
    texts = [
        random_words(n_words, n_words, n_distinct=40)
        for n_words in (1, 2, 6, 12, 30, 60, 90)
    ]
    for _ in range(250):
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(2)] = random_words(
            rng.randrange(3), rng.random(), n_distinct=40
        )
        texts.append(words)
    rng.shuffle(texts)
    return list(map(" ".join, texts))


@pytest.mark.parametrize(("n_words", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.6")])
def test_pairs_and_groups_match_brute_force(spark, monkeypatch, n_words, threshold):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_BLOCK", 3)
    texts = make_near_duplicate_clusters(n_words)
    sets = [shingles(text, n_words) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]
    join = JaccardJoin(
        documents(spark, texts), SimilaritySettings(n_words, float(threshold))
    )

    roots = list(min_id_per_component(range(len(texts)), edges).values())
    expected = [
        (n, len(sets[n]), root, roots.count(root), n == root)
        for n, root in enumerate(roots)
    ]
    assert_same_rows(collect_tuples(join.groups().drop("text_hash")), expected)

    set_ids = dict(collect_tuples(join.members().select("doc_id", "set_id")))
    pairs = {
        (*sorted((set_ids[a], set_ids[b])), len(sets[a] & sets[b]))
        for a, b in edges
        if sets[a] != sets[b]
    }
    assert len(pairs) > 50
    assert_same_rows(collect_tuples(join.pairs().select("a", "b", "overlap")), pairs)


def test_link_counts_match_brute_force_with_duplicates_and_edge_case_rows(spark):
    rows = [*enumerate(make_near_duplicate_clusters(7)), *EDGE_CASE_ROWS]
    sets = [shingles(text or "", 3) for _, text in rows]
    counts = [
        sum(10 * len(a & b) >= 9 * len(a | b) for b in sets) - 1 if a else 0
        for a in sets
    ]
    result_df = JaccardJoin(
        with_clashing_columns(documents(spark, rows)), SimilaritySettings(3, 0.9)
    ).link_counts()
    assert_same_rows(
        collect_tuples(result_df.drop("text_hash")),
        [(doc_id, n) for (doc_id, _), n in zip(rows, counts)],
    )


def test_clusters_near_duplicates_without_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_links = JaccardJoin._links

    def spy_links(self, candidates):
        candidate_counts.append(candidates.count())
        return original_links(self, candidates)

    monkeypatch.setattr(JaccardJoin, "_links", spy_links)
    docs = documents(spark, [f"{random_text(60, 0)} edit{i}" for i in range(3000)])
    assert set(
        collect_tuples(
            JaccardJoin(docs).groups().select("component_id", "component_size")
        )
    ) == {(0, 3000)}
    assert sum(candidate_counts) < 3000


def test_keeps_one_row_per_cluster_with_edge_case_rows_and_long_texts(spark):
    long_text = random_text(100_000, 1)
    expected = [
        *EDGE_CASE_ROWS[:-1],
        (9005, ""),
        (1, long_text),
        (3, f"{long_text[:400_000]} {random_text(30_000, 2)}"),
    ]
    duplicates = [
        EDGE_CASE_ROWS[-1],
        (None, "Said\nTWICE"),
        (2, f"new start {long_text}"),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, [*duplicates, *expected]))
    )
    assert_same_rows(
        collect_tuples(deduped_df),
        collect_tuples(with_clashing_columns(documents(spark, expected))),
    )


def test_handles_empty_table(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []


def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(999, n) for n in range(500, 700)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    expected = [
        pair
        for pair in min_id_per_component(range(1000), edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        collect_tuples(
            find_component_roots(from_rows(spark, edges, "a bigint, b bigint"))
        ),
        expected,
    )


@pytest.mark.parametrize("n_links", [1, 3, 12])
def test_roots_size_estimate_stays_bounded_across_iterations(spark, n_links):
    chain_df = (
        spark.range(n_links)
        .join(spark.range(100_000), "id")
        .selectExpr("id AS a", "id + 1 AS b")
    )
    roots_df = find_component_roots(chain_df)
    assert_same_rows(
        collect_tuples(roots_df), [(node + 1, 0) for node in range(n_links)]
    )
    assert (
        roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000
    )


@pytest.mark.parametrize("n_words", [1, 2**18], ids=["crowded bitmap", "sparse bitmap"])
def test_prefilters_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, as_if_large, monkeypatch, n_words
):
    monkeypatch.setattr("clickgrove.llm.rows.MAX_BROADCAST_KEY_BYTES", 0)
    monkeypatch.setattr("clickgrove.llm.rows._BITMAP_WORDS", n_words)
    matched = [*EDGE_CASE_ROWS, *((n, f"text {n}") for n in range(30))]
    unmatched = [
        (None, "another without an id"),
        (0, "another of this id"),
        *((n, "text 1") for n in range(30, 300)),
    ]
    docs = documents(spark, [*matched, *unmatched])
    keys_df = documents(spark, matched).select(*document_key())
    for df, expected in (
        (semi_join_documents(docs, keys_df), matched),
        (anti_join_documents(docs, keys_df), unmatched),
    ):
        assert_same_rows(collect_tuples(df), collect_tuples(documents(spark, expected)))
        assert "BroadcastHashJoin" in get_physical_plan(df)
