"""Tests for forest model training, tuning, persistence and scoring."""

import math
import random
from dataclasses import asdict, replace

import numpy as np
import pytest

from clickgrove.ml import forest as forest_module
from clickgrove.ml import scoring
from clickgrove.ml.registry import ExportedModels, ModelNotFound, ModelStore
from clickgrove.sources.small import SizeLimitError, from_rows
from clickgrove.sources.tables import SCHEMAS
from tests.support import records

FEATURES = ["x", "y"]


@pytest.fixture(scope="module")
def examples(spark):
    """Return random points labeled by whether they lie inside a circle, with some label noise."""
    rng = random.Random(4)
    points = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(1_500)]
    rows = [
        (key, x, y, int(math.hypot(x, y) + rng.gauss(0, 0.05) < 0.75))
        for key, (x, y) in enumerate(points)
    ]
    return from_rows(spark, rows, "key bigint, x double, y double, target int")


@pytest.fixture
def stumps(spark):
    """Return two exported versions of a single-stump forest. Version 2 has tied class counts in its left leaf."""

    def make_stump_row(version, feature, left_counts):
        nodes = [
            (0, 0.5, 1, 2, [left_counts[0], left_counts[1] + 4]),
            (-1, 0.0, -1, -1, left_counts),
        ]
        return version, "stump", version, [feature], [*nodes, (-1, 0.0, -1, -1, [0, 4])]

    return from_rows(
        spark,
        [make_stump_row(1, "source_Smart_TV", [3, 1]), make_stump_row(2, "x", [2, 2])],
        SCHEMAS["forest_trees"],
    )


def assert_same_forest(left, right):
    np.testing.assert_equal(asdict(left), asdict(right))


class TestModelStore:

    def test_not_found_error_identifies_path_version_or_name(
        self, spark, tmp_path, stumps
    ):
        with pytest.raises(ModelNotFound, match=str(tmp_path)):
            ModelStore(spark, tmp_path).load()
        with pytest.raises(ModelNotFound, match=r"no version 9, only \[1, 2\]"):
            ExportedModels(stumps, "stump").load(9)
        with pytest.raises(ModelNotFound, match="named 'other'"):
            ExportedModels(stumps, "other").load()

    def test_load_rejects_forest_above_node_limit(self, stumps, monkeypatch):
        monkeypatch.setattr(forest_module, "MAX_NODES", 2)
        with pytest.raises(SizeLimitError, match="3 nodes"):
            ExportedModels(stumps, "stump").load()

    def test_only_load_all_applies_node_limit_across_versions(
        self, stumps, monkeypatch
    ):
        monkeypatch.setattr(forest_module, "MAX_NODES", 5)
        assert ExportedModels(stumps, "stump").load().version == 2
        with pytest.raises(SizeLimitError, match="6 nodes"):
            ExportedModels(stumps, "stump").load_all()


class TestScoring:

    def test_ties_resolve_to_lowest_class_index(self, spark, stumps):
        model = replace(
            ExportedModels(stumps, "stump").load(), class_names=("no", "yes")
        )
        (row,) = scoring.score_classes(
            spark.range(1).selectExpr("0.0D AS x"), model
        ).collect()
        assert tuple(row) == (0.0, 0, "no", 0.5, {"no": 0.5, "yes": 0.5})

    def test_exported_one_hot_feature_matches_spaces_and_underscores(
        self, spark, stumps
    ):
        df = from_rows(
            spark,
            [("Smart TV",), ("Smart_TV",), ("smart tv",), (None,)],
            "source string",
        )
        scored_df = scoring.score_binary(df, ExportedModels(stumps, "stump").load(1))
        assert [row["proba"] for row in records(scored_df)] == [1.0, 1.0, 0.25, 0.25]
