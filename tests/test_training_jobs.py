"""Tests for the random forest training jobs, covering holdout metrics and workspace outputs."""

import math
import re
import uuid
from datetime import datetime, timezone

import numpy as np
import pytest

from clickgrove.ml.registry import ModelNotFound, ModelStore
from clickgrove.ml.scoring import score_classes
from clickgrove.operators.metrics import QUALITY_METRICS, binary_quality
from clickgrove.plans import biopsies, flowers
from clickgrove.plans.clickstream_sql import SESSION_TEMPORAL_SPLIT
from clickgrove.plans.sales_sql import SALES_TREND_LABELS
from clickgrove.sources.small import from_rows
from clickgrove.sources.tables import (
    BIOPSY_FEATURES,
    FLOWER_MEASUREMENTS,
    read_table,
    columns_ddl,
)
from tests.support import records, run_sql, collect_tuples, utc


@pytest.fixture(scope="module")
def sessions(medium_dir):
    columns, rows = run_sql(medium_dir, SESSION_TEMPORAL_SPLIT)
    return [dict(zip(columns, row)) for row in rows]


class TestFlowers:
    def test_training_is_accurate_and_deterministic_and_prints_metrics(
        self, spark, small_dir, capsys
    ):
        first, second = (
            flowers.flower_train_evaluate(spark, small_dir).first() for _ in range(2)
        )
        assert first == second
        assert first.n_test == math.ceil((first.n_train + first.n_test) / 5)
        assert 0.85 <= first.accuracy <= 1 and 0.85 <= first.f1_macro <= 1
        assert f"macro F1 {first.f1_macro:.4f}" in capsys.readouterr().out

    def test_bundle_includes_metadata_and_predicts_setosa(
        self, spark, small_dir, tmp_path
    ):
        path = str(tmp_path / "models" / "flower")
        summary = flowers.flower_model_bundle(
            spark, small_dir, bundle_path=path
        ).first()
        assert summary[:3] == (
            "1.0.0",
            list(FLOWER_MEASUREMENTS),
            ["setosa", "versicolor", "virginica"],
        )
        assert (
            min(summary.accuracy, summary.f1_macro) >= 0.85
            and summary.n_reload_mismatches == 0
        )
        sample_df = from_rows(
            spark, [(5.1, 3.5, 1.4, 0.2)], columns_ddl(FLOWER_MEASUREMENTS, "double")
        )
        prediction = score_classes(sample_df, ModelStore(spark, path).load()).first()
        assert prediction.prediction_label == "setosa" and prediction.confidence > 0.5

    def test_missing_bundle_raises(self, spark, small_dir, tmp_path):
        with pytest.raises(ModelNotFound):
            flowers.flower_predict_requests(spark, small_dir, bundle_path=str(tmp_path))

    def test_each_valid_request_gets_one_traceable_prediction(
        self, spark, medium_dir, workspace
    ):
        started_at = datetime.now(timezone.utc)
        predictions = records(
            flowers.flower_predict_requests(spark, medium_dir, workspace.root.uri)
        )
        valid_df = workspace.table(flowers.VALID_TABLE).select(
            "request_id", *FLOWER_MEASUREMENTS
        )
        measurements = {
            request_id: values for request_id, *values in collect_tuples(valid_df)
        }
        assert sorted(row["request_id"] for row in predictions) == sorted(measurements)
        assert len({uuid.UUID(row["prediction_id"]) for row in predictions}) == len(
            predictions
        )
        for row in predictions:
            probabilities = [row[f"p_{species}"] for species in flowers.SPECIES]
            assert sum(probabilities) == pytest.approx(1)
            assert (row["prediction"], row["confidence"]) == (
                np.argmax(probabilities),
                max(probabilities),
            )
            assert row["prediction_label"] == flowers.SPECIES[row["prediction"]]
            assert re.fullmatch(r".+T.+Z", row["predicted_at"])
            assert (
                started_at
                <= datetime.fromisoformat(row["predicted_at"])
                <= datetime.now(timezone.utc)
            )

        samples = read_table(spark, medium_dir, "flower_samples").toArrow().to_pandas()
        medians = (
            samples.groupby("target")[list(FLOWER_MEASUREMENTS)].median().to_numpy()
        )
        nearest_classes = [
            np.linalg.norm(medians - measurements[row["request_id"]], axis=1).argmin()
            for row in predictions
        ]
        assert (
            np.mean(
                np.equal(nearest_classes, [row["prediction"] for row in predictions])
            )
            >= 0.85
        )


class TestBiopsies:

    def test_no_dataset_drift_between_random_splits(self, spark, medium_dir, workspace):
        report = biopsies.biopsy_drift_report(spark, medium_dir, workspace.root.uri)
        rows = {row["column_name"]: row for row in records(report)}
        assert set(rows) == {*BIOPSY_FEATURES, "target", "prediction", "proba"}
        drift_share = sum(row["drifted"] for row in rows.values()) / 33
        assert {
            (row["drift_share"], row["dataset_drift"]) for row in rows.values()
        } == {(drift_share, False)}
        assert (rows["target"]["method"], rows["target"]["drifted"]) == (
            "jensen_shannon",
            False,
        )
        assert {
            row["metric"] for row in records(workspace.table(biopsies.QUALITY_TABLE))
        } == set(QUALITY_METRICS)

    def test_uninformative_features_rank_outside_top_five_by_importance_and_shap(
        self, spark, medium_dir, workspace
    ):
        rows = records(
            biopsies.biopsy_model_explanation(spark, medium_dir, workspace.root.uri)
        )
        assert sum(row["importance"] for row in rows) == pytest.approx(1)
        assert all(row["max_additivity_error"] < 1e-9 for row in rows)
        for rank_column, score_column in [
            ("importance_rank", "importance"),
            ("phi_rank", "mean_abs_phi"),
        ]:
            ranking = sorted(rows, key=lambda row: (-row[score_column], row["feature"]))
            assert [row[rank_column] for row in ranking] == list(range(1, 31))
            assert not any("fractal_dimension" in row["feature"] for row in ranking[:5])
        assert (
            workspace.table(biopsies.ATTRIBUTIONS_TABLE).count()
            == rows[0]["n_explained"] * 30 * 2
        )
