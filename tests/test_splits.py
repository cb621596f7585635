"""Tests for train/test splits: exact sizes, class proportions and independence from input partitioning."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickgrove.operators import splits
from clickgrove.plans.biopsies import biopsy_stratified_split
from clickgrove.plans.flowers import flower_holdout_split
from clickgrove.plans.sales import sales_random_split
from clickgrove.sources.tables import read_table
from tests.support import assert_same_rows, records, collect_tuples


@pytest.mark.parametrize(("n_rows", "n_train"), [(975, 780), (4, 3), (1, 0), (0, 0)])
def test_ordered_split_assigns_first_80_percent_to_train(
    spark, as_if_large, n_rows, n_train
):
    split = splits.split_in_order(spark.range(n_rows).repartition(3), ["id"])
    assert (split.n_train, split.n_test) == (n_train, n_rows - n_train)
    assert sorted(row["id"] for row in records(split.train)) == list(range(n_train))


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (15, 3), (30_001, 6_001)]
)
def test_holdout_split_has_exact_sizes(spark, n_rows, n_test):
    split = splits.split_holdout(spark.range(n_rows), "id", 0.2, seed=1)
    assert (split.n_test, split.test.count(), split.train.count()) == (
        n_test,
        n_test,
        n_rows - n_test,
    )


def test_holdout_split_depends_on_seed_not_partitioning(spark):
    def collect_test_rows(n_partitions, seed):
        df = (
            spark.range(400)
            .selectExpr("concat('key ', id) AS key")
            .repartition(n_partitions)
        )
        return set(collect_tuples(splits.split_holdout(df, "key", 0.25, seed).test))

    assert (
        collect_test_rows(1, seed=5)
        == collect_test_rows(7, seed=5)
        != collect_test_rows(1, seed=6)
    )


def test_stratified_split_meets_quotas_for_tiny_and_null_strata(spark):
    label_expr = (
        "CASE WHEN id < 70 THEN 0 WHEN id < 95 THEN 1 WHEN id = 95 THEN 2 END AS y"
    )
    df = spark.range(104).selectExpr("id", label_expr)
    split = splits.split_stratified(df, "id", "y", 0.25, seed=42)
    assert Counter(row["y"] for row in records(split.test)) == {0: 18, 1: 6, None: 2}
    assert set(collect_tuples(split.rows.select("y", "class_test_rows"))) == {
        (0, 18),
        (1, 6),
        (2, 0),
        (None, 2),
    }


def test_subdividing_large_buckets_preserves_test_set(spark, monkeypatch):
    def collect_test_rows():
        df = spark.range(40_000).selectExpr("id", "if(id % 3 = 0, NULL, 1) AS y")
        return set(
            collect_tuples(splits.split_stratified(df, "id", "y", 0.25, seed=3).test)
        )

    expected = collect_test_rows()
    monkeypatch.setattr(splits, "MAX_RANKED_ROWS", 0)
    assert collect_test_rows() == expected


def test_quota_ties_favor_lower_class_label():
    assert splits.allocate_class_quotas({1: 6, 0: 6}, 3) == {0: 2, 1: 1}


@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=6), st.fractions(0, 1))
def test_quotas_are_proportional_and_sum_to_test_size(sizes, test_fraction):
    n_test = math.ceil(test_fraction * sum(sizes))
    quotas = splits.allocate_class_quotas(dict(enumerate(sizes)), n_test)
    assert sum(quotas.values()) == n_test
    assert all(
        abs(quotas[label] * sum(sizes) - n_test * size) < sum(sizes)
        for label, size in enumerate(sizes)
    )


def test_flower_holdout_is_not_biased_by_id_or_class(spark, medium_dir):
    rows = records(flower_holdout_split(spark, medium_dir))
    test_counts = Counter(row["target"] for row in rows if row["split_name"] == "test")
    assert (
        {row["n_test"] for row in rows}
        == {test_counts.total()}
        == {math.ceil(len(rows) / 5)}
    )
    for target, size in Counter(row["target"] for row in rows).items():
        assert abs(test_counts[target] / size - 0.2) < 2 / math.sqrt(size)


def test_biopsy_split_preserves_class_proportions(spark, medium_dir):
    rows = records(biopsy_stratified_split(spark, medium_dir))
    test_counts = Counter(row["target"] for row in rows if row["split_name"] == "test")
    assert test_counts.total() == math.ceil(len(rows) / 4)
    assert {(row["target"], row["class_test_rows"]) for row in rows} == set(
        test_counts.items()
    )
    for target, size in Counter(row["target"] for row in rows).items():
        assert abs(test_counts[target] - test_counts.total() * size / len(rows)) < 1


def test_random_split_assigns_each_sale_to_one_split(spark, medium_dir):
    split_df = sales_random_split(spark, medium_dir)
    assert_same_rows(
        collect_tuples(split_df.drop("split_name")),
        collect_tuples(read_table(spark, medium_dir, "sale_events")),
    )
    assignments = sorted(set(collect_tuples(split_df.select("event_id", "split_name"))))
    assert len(assignments) == len(dict(assignments))
    for subset in (
        assignments,
        assignments[: len(assignments) // 2],
        assignments[len(assignments) // 2 :],
    ):
        assert abs(
            sum(split == "train" for _, split in subset) / len(subset) - 0.7
        ) < 2.5 / math.sqrt(len(subset))
