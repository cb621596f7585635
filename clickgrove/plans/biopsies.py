"""Tuning, monitoring and explainability jobs for the benign/malignant biopsy classifier."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_max, array_min, col, lit

from clickgrove.functions.numbers import all_finite
from clickgrove.ml import explain
from clickgrove.ml.registry import ExportedModels, Model, ModelStore
from clickgrove.ml.runs import RunLog
from clickgrove.ml.scoring import score_binary
from clickgrove.ml.serving import OUTCOME_COLUMNS, serve, with_outcomes
from clickgrove.ml.training import ForestSettings, ForestTrainer
from clickgrove.ml.tuning import Experiment, Trial, ranked
from clickgrove.operators import drift, metrics
from clickgrove.operators.encoding import assemble_features
from clickgrove.operators.payloads import batch_in_order, encode_inputs
from clickgrove.operators.quality import exact_profile
from clickgrove.operators.relational import spread
from clickgrove.operators.splits import Split, split_stratified
from clickgrove.session import map_concurrently
from clickgrove.sources.scratch import materialize
from clickgrove.sources.small import from_rows
from clickgrove.sources.tables import (
    BIOPSY_FEATURES,
    FOREST_PARAMETERS,
    read_table,
    columns_ddl,
)
from clickgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

BIOPSY_MODEL = "biopsy"
SEED = 42
TEST_FRACTION = 0.25

# (n_estimators, max_depth) pairs for grid search, and the hyperparameter space for adaptive search.
PARAM_GRID = ((50, 3), (100, 5), (150, 7), (200, 9))
SEARCH_SPACE = {
    "n_estimators": (50, 100, 150, 200),
    "max_depth": (3, 5, 7, 9),
    "min_samples_split": range(2, 11),
    "min_samples_leaf": range(1, 6),
}

# Fixed hyperparameters for the drift and explainability jobs, which skip tuning.
DEFAULT_FOREST_SETTINGS = ForestSettings(n_estimators=50, max_depth=5)

DRIFT_TABLE = "biopsy_drift_report"
QUALITY_TABLE = "biopsy_quality_report"
ATTRIBUTIONS_TABLE = "biopsy_attributions"

_SPLIT_SIZES_SCHEMA = "n_train bigint, n_test bigint"
_METRICS_SCHEMA = columns_ddl(metrics.QUALITY_METRICS, "double")


def biopsy_grid_search(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a grid search under one parent run, save each model with its reports, and flag the best trial."""
    workspace = Workspace(spark, work_dir)
    split = _load_stratified_split(spark, data_dir)
    experiment = Experiment(_create_trainer(split), split.test, RunLog(workspace))
    trials = experiment.grid_search(
        "biopsy_grid", [ForestSettings(*params) for params in PARAM_GRID]
    )
    _save_models(workspace, "biopsy_grid", trials)
    rows = [
        _trial_row(trial, split, is_best=trial is ranked(trials)[0]) for trial in trials
    ]
    counts_ddl = columns_ddl(metrics.CONFUSION_COUNTS, "bigint")
    return from_rows(
        spark,
        rows,
        f"n_estimators int, max_depth int, {_SPLIT_SIZES_SCHEMA}, {counts_ddl}, {_METRICS_SCHEMA}, is_best boolean",
    )


def biopsy_adaptive_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    n_trials: int = 20,
    n_kept: int = 3,
) -> DataFrame:
    """Run an adaptive hyperparameter search, rank the trials, and save the top ``n_kept`` models and reports."""
    workspace = Workspace(spark, work_dir)
    split = _load_stratified_split(spark, data_dir)
    experiment = Experiment(_create_trainer(split), split.test, RunLog(workspace))
    trials = experiment.adaptive_search(
        "biopsy_search",
        SEARCH_SPACE,
        n_trials,
        SEED,
        n_reported=n_kept,
        n_models=n_kept,
    )
    ranked_trials = ranked(trials)
    _save_models(workspace, "biopsy_search", ranked_trials[:n_kept])
    rows = []
    for trial_no, trial in enumerate(trials):
        best_so_far = ranked(trials[: trial_no + 1])[0].metrics["roc_auc"]
        rank_no = ranked_trials.index(trial) + 1
        rows.append(
            _trial_row(
                trial,
                split,
                trial_no=trial_no,
                best_so_far=best_so_far,
                rank_no=rank_no,
            )
        )
    params_ddl = columns_ddl(FOREST_PARAMETERS, "int")
    return from_rows(
        spark,
        rows,
        f"trial_no int, {params_ddl}, {_SPLIT_SIZES_SCHEMA}, {_METRICS_SCHEMA}, best_so_far double, rank_no int",
    )


def biopsy_drift_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a forest, score the train and test sets, and write performance metrics and per-column drift."""
    workspace = Workspace(spark, work_dir)
    split = _load_stratified_split(spark, data_dir)
    model = Model(_create_trainer(split).fit(DEFAULT_FOREST_SETTINGS))
    scored = Split(
        materialize(score_binary(split.rows, model)), split.n_train, split.n_test
    )
    column_drift = drift.column_drift(
        scored.train, scored.test, [*BIOPSY_FEATURES, *OUTCOME_COLUMNS]
    )
    drift_results = column_drift.select(
        "column_name", "n_reference", "n_current", "method", "score", "drifted"
    )
    shift = metrics.performance_shift(scored.train, scored.test)
    report, quality = workspace.replace_tables(
        {DRIFT_TABLE: drift.with_dataset_drift(drift_results), QUALITY_TABLE: shift}
    )
    for row in quality.collect():
        log.info(
            "%s: %s on the reference side, %s on the current.",
            row.metric,
            row.reference_value,
            row.current_value,
        )
    return report


def biopsy_model_explanation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a forest and rank its features by impurity importance and by Shapley values on the test set."""
    split = _load_stratified_split(spark, data_dir)
    model = Model(_create_trainer(split).fit(DEFAULT_FOREST_SETTINGS))
    background = explain.background_sample(split.train, "sample_id", model, SEED)
    scored = score_binary(spread(split.test), model)
    attributed = materialize(explain.attribute(scored, model, background=background))
    attributions = explain.per_feature(attributed, ["sample_id"], model)
    stack_expr = "stack(2, 0, 0 - phi, 1 - base_value, 1, phi, base_value) AS (class_no, phi, base_value)"
    class_attributions = attributions.selectExpr("sample_id", "feature", stack_expr)
    Workspace(spark, work_dir).replace_table(ATTRIBUTIONS_TABLE, class_attributions)

    reconstructed_proba = aggregate("phi", "base_value", lambda acc, phi: acc + phi)
    max_additivity_error = attributed.agg(
        F.max(F.abs(reconstructed_proba - col("proba")))
    ).first()[0]
    importances = explain.impurity_importance(model.forest.to_trees(spark))
    return importances.join(explain.summarize(attributions), "feature").select(
        "feature",
        col("n_rows").alias("n_explained"),
        "importance",
        "mean_abs_phi",
        explain.feature_rank(col("importance")).alias("importance_rank"),
        col("rank_no").alias("phi_rank"),
        lit(max_additivity_error).alias("max_additivity_error"),
    )


def biopsy_registered_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sample with the latest registered model, loaded once per task and reused across batches."""
    model = ExportedModels(
        read_table(spark, data_dir, "forest_trees"), BIOPSY_MODEL
    ).load()
    scored = score_binary(read_table(spark, data_dir, "biopsy_samples"), model)
    return scored.select("sample_id", "target", "prediction", "proba")


def biopsy_endpoint_check(
    spark: SparkSession, data_dir: str, by_column: bool = True
) -> DataFrame:
    """Send all samples to the latest model as column- or row-oriented JSON and compare predictions with labels."""
    model = ExportedModels(
        read_table(spark, data_dir, "forest_trees"), BIOPSY_MODEL
    ).load()
    samples = read_table(spark, data_dir, "biopsy_samples")
    predictions = serve(
        samples,
        "sample_id",
        model,
        ["target"],
        partial(encode_inputs, by_column=by_column),
    )
    return with_outcomes(
        predictions.select("sample_id", "served_prediction", "served_proba", "target"),
        "target",
    )


def biopsy_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid samples 75/25 into train and test sets, stratified by class."""
    return _load_stratified_split(spark, data_dir).rows.select(
        "sample_id", "target", "split_name", "class_test_rows"
    )


def biopsy_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one feature vector per sample, skipping samples with missing features."""
    assembled = assemble_features(
        read_table(spark, data_dir, "biopsy_samples"), BIOPSY_FEATURES
    )
    return assembled.select("sample_id", "features", "target")


def biopsy_inputs_payloads(
    spark: SparkSession, data_dir: str, by_column: bool = True
) -> DataFrame:
    """Batch the samples into size-limited JSON requests with column- or row-oriented inputs."""
    samples = batch_in_order(
        read_table(spark, data_dir, "biopsy_samples").drop("target"), "sample_id"
    )
    return encode_inputs(
        samples, "sample_id", BIOPSY_FEATURES, by_column=by_column
    ).select(
        "request_no",
        "n_rows",
        array_min("request_rows.sample_id").alias("first_sample_id"),
        array_max("request_rows.sample_id").alias("last_sample_id"),
        "payload",
    )


def biopsy_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and IQR outliers per feature, using exact quartiles."""
    return exact_profile(read_table(spark, data_dir, "biopsy_samples"), BIOPSY_FEATURES)


def _load_stratified_split(spark: SparkSession, data_dir: str) -> Split:
    samples = read_table(spark, data_dir, "biopsy_samples")
    valid_samples = samples.filter(
        all_finite(BIOPSY_FEATURES) & col("target").isin(0, 1)
    )
    return split_stratified(valid_samples, "sample_id", "target", TEST_FRACTION, SEED)


def _create_trainer(split: Split) -> ForestTrainer:
    return ForestTrainer(split.train, ["sample_id"], BIOPSY_FEATURES, "target", SEED)


def _save_models(
    workspace: Workspace, search_name: str, trials: Sequence[Trial]
) -> None:
    def save_model(trial: Trial) -> None:
        ModelStore.registered(workspace, f"{search_name}_{trial.name}").save(
            trial.model
        )

    map_concurrently(workspace.spark, save_model, trials)


def _trial_row(trial: Trial, split: Split, **extra_fields: object) -> dict:
    return {
        **trial.as_row(),
        "n_train": split.n_train,
        "n_test": split.n_test,
        **extra_fields,
    }
