"""Feature importance and Shapley attribution jobs for registered forest models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickgrove.functions.numbers import all_finite, zero_below
from clickgrove.ml import explain
from clickgrove.ml.registry import ExportedModels, Model
from clickgrove.operators.relational import spread
from clickgrove.plans.biopsies import BIOPSY_MODEL, SEED
from clickgrove.plans.monitoring import filter_snapshot
from clickgrove.plans.serving import PLAYBACK_MODEL
from clickgrove.sources.scratch import materialize
from clickgrove.sources.tables import BIOPSY_FEATURES, SESSION_FEATURES, read_table
from clickgrove.sources.workspace import Workspace

BIOPSY_REPORT_TABLE = "biopsy_explanation_report"


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of every registered forest by their decrease in Gini impurity."""
    model_keys = ["model_name", "model_version"]
    importances = explain.impurity_importance(
        read_table(spark, data_dir, "forest_trees"), model_keys
    )
    return importances.withColumn(
        "rank_no", explain.feature_rank(col("importance"), model_keys)
    )


def session_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values for the playback probability of each session in the current snapshot."""
    attributed, model = _compute_session_attributions(spark, data_dir)
    return explain.per_feature(attributed, ["score_id"], model)


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the magnitude and direction of each feature's contribution to playback predictions."""
    return explain.summarize(session_attributions(spark, data_dir)).withColumnRenamed(
        "n_rows", "n_sessions"
    )


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each feature's contribution to the playback probability varies with its value."""
    return explain.dependence(session_attributions(spark, data_dir)).withColumnRenamed(
        "n_rows", "n_sessions"
    )


def attribution_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate each session's attributions, largest first, from the base value to the predicted probability."""
    attributed, model = _compute_session_attributions(spark, data_dir)
    return explain.waterfall(attributed, "score_id", model).drop("feature_value")


def biopsy_background_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each biopsy's feature attributions for both classes, using a seeded background sample."""
    attributed, model = _compute_biopsy_attributions(spark, data_dir)
    return explain.per_feature(attributed, ["sample_id"], model).selectExpr(
        "sample_id",
        "feature",
        "0 - phi AS phi_class0",
        "phi AS phi_class1",
        "base_value",
    )


def biopsy_explanation_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the biopsy model's explanation report, with a 'waterfall' per sample and a signed 'summary' per feature.

    The stored table also includes the base value and model version.
    """
    attributed, model = _compute_biopsy_attributions(spark, data_dir)
    attributed = materialize(attributed)
    waterfall = explain.waterfall(attributed, "sample_id", model).selectExpr(
        "'waterfall' AS section",
        "sample_id",
        "feature",
        "step_no AS rank_no",
        "feature_value",
        "phi",
        "value_after",
    )
    summary = explain.summarize(explain.per_feature(attributed, [], model)).drop(
        "n_rows"
    )
    report = waterfall.unionByName(
        summary.withColumn("section", lit("summary")), allowMissingColumns=True
    )
    report = report.withColumns(
        {name: zero_below(col(name)) for name in ("value_after", "value_covariance")}
    )
    metadata = {
        "base_value": attributed.agg(F.max("base_value")).scalar(),
        "model_version": lit(model.version),
    }
    return (
        Workspace(spark, work_dir)
        .replace_table(BIOPSY_REPORT_TABLE, report.withColumns(metadata))
        .drop(*metadata)
    )


def _compute_biopsy_attributions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Model]:
    model = ExportedModels(
        read_table(spark, data_dir, "forest_trees"), BIOPSY_MODEL
    ).load()
    samples = read_table(spark, data_dir, "biopsy_samples").filter(
        all_finite(BIOPSY_FEATURES)
    )
    background = explain.background_sample(samples, "sample_id", model, SEED)
    return explain.attribute(spread(samples), model, background=background), model


def _compute_session_attributions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Model]:
    model = ExportedModels(
        read_table(spark, data_dir, "forest_trees"), PLAYBACK_MODEL
    ).load()
    valid_sessions = filter_snapshot(
        read_table(spark, data_dir, "scored_sessions"), "current"
    ).dropna(subset=SESSION_FEATURES)
    return explain.attribute(spread(valid_sessions), model), model
