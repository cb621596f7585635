"""Model monitoring jobs: prediction quality metrics and drift between the reference and current snapshots."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from clickgrove.functions.times import utc_date, utc_week
from clickgrove.ml.runs import RunLog
from clickgrove.operators import drift, metrics
from clickgrove.operators.drift_screen import approximate_ks, paired_histograms
from clickgrove.session import run_concurrently
from clickgrove.sources.scratch import materialize
from clickgrove.sources.tables import SESSION_FEATURES, read_table
from clickgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

MONITORED_COLUMNS = (*SESSION_FEATURES, "source", "target", "prediction", "proba")

SNAPSHOT_TABLES = {
    "reference": "clickstream_reference_data",
    "current": "clickstream_current_data",
}
REPORT_TABLE = "monitoring_report"
ALERT_TABLE = "auc_alerts"


def monitoring_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a report of column drift, dataset drift and performance changes between the two snapshots.

    Each snapshot is first saved to its own table, so the report stays reproducible as the prediction log grows.
    """
    workspace = Workspace(spark, work_dir)
    snapshots = zip(SNAPSHOT_TABLES.values(), _load_snapshots(spark, data_dir))
    workspace.replace_tables(
        {table: df.select(*MONITORED_COLUMNS) for table, df in snapshots}
    )
    return build_monitoring_report(workspace, MONITORED_COLUMNS)


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each high-cardinality numeric column for drift."""
    return drift.numeric_drift(*_load_snapshots(spark, data_dir), MONITORED_COLUMNS)


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ``source`` and each low-cardinality column, including ``target`` and ``prediction``, for drift."""
    return drift.categorical_drift(*_load_snapshots(spark, data_dir), MONITORED_COLUMNS)


def weekly_dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each week of current sessions for dataset drift against the full reference snapshot."""
    reference_df, current_df = _load_snapshots(spark, data_dir)
    current_df = current_df.withColumn("week_start", utc_week("session_start"))
    column_drift_df = drift.column_drift(
        reference_df, current_df, MONITORED_COLUMNS, period="week_start"
    )
    row_counts_df = current_df.groupBy("week_start").agg(count("*").alias("n_rows"))
    return row_counts_df.join(
        drift.dataset_drift(column_drift_df, ["week_start"]), "week_start"
    )


def numeric_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily numeric drift from the reference snapshot with an approximate Kolmogorov-Smirnov statistic."""
    reference_df, current_df = _load_snapshots(spark, data_dir)
    current_df = current_df.withColumn("session_day", utc_date("session_start"))
    return approximate_ks(
        reference_df, current_df, [*SESSION_FEATURES, "proba"], "session_day"
    )


def drift_histograms(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Compute reference and current histograms for each numeric column, using shared bins."""
    numeric_columns = [name for name in MONITORED_COLUMNS if name != "source"]
    return paired_histograms(*_load_snapshots(spark, data_dir), numeric_columns, n_bins)


def performance_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five performance metrics between the snapshots. A drop may indicate either drift or overfitting."""
    return metrics.performance_shift(*_load_snapshots(spark, data_dir))


def binary_metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and rates per logged model and client type."""
    group_cols = ["run_name", "source"]
    scored_df = read_table(spark, data_dir, "scored_sessions")
    valid_df = scored_df.filter(col("target").isin(0, 1) & col("prediction").isin(0, 1))
    return metrics.binary_metrics(valid_df, group_cols).select(
        *group_cols, *metrics.CONFUSION_COUNTS, *metrics.RATES
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per snapshot and logged model, including zero-count cells."""
    by = ["snapshot_name", "run_name"]
    return metrics.confusion_matrix(
        metrics.confusion_cells(read_table(spark, data_dir, "scored_sessions"), by), by
    )


def snapshot_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per snapshot and class, to identify which class caused a performance drop."""
    group_cols = ["snapshot_name"]
    confusion_df = metrics.confusion_cells(
        read_table(spark, data_dir, "scored_sessions"), group_cols
    )
    return metrics.classification_report(confusion_df, group_cols)


def score_calibration(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compare predicted probabilities with observed playback rates per snapshot and score bin."""
    return metrics.calibration(
        read_table(spark, data_dir, "scored_sessions"), ["snapshot_name"], n_bins
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's precision and recall at every distinct score."""
    return metrics.precision_recall_curve(
        read_table(spark, data_dir, "scored_sessions"), ["snapshot_name"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's true and false positive rates at every distinct score, for threshold selection."""
    return metrics.roc_curve(
        read_table(spark, data_dir, "scored_sessions"), ["snapshot_name"]
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC per snapshot and logged model in one pass, for logs too large to rank."""
    return metrics.approximate_roc_auc(
        read_table(spark, data_dir, "scored_sessions"), ["snapshot_name", "run_name"]
    )


def weekly_auc_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    min_auc: float = metrics.MIN_AUC,
) -> DataFrame:
    """Compute each logged model's exact AUC per week, and write the weeks below ``min_auc`` to the alert table."""
    group_cols = ["run_name", "week_start"]
    scored_df = read_table(spark, data_dir, "scored_sessions").withColumn(
        "week_start", utc_week("session_start")
    )
    weekly_auc_df = materialize(
        metrics.binary_quality(scored_df, group_cols).select(
            *group_cols,
            "n_positive",
            "n_negative",
            expr("n_rows - n_positive - n_negative").alias("n_skipped"),
            "roc_auc",
            metrics.is_low_auc(min_auc).alias("alert"),
        )
    )
    Workspace(spark, work_dir).replace_table(ALERT_TABLE, weekly_auc_df.filter("alert"))
    return weekly_auc_df


def filter_snapshot(scored_df: DataFrame, snapshot_name: str) -> DataFrame:
    return scored_df.filter(col("snapshot_name") == snapshot_name)


def build_monitoring_report(workspace: Workspace, columns: Sequence[str]) -> DataFrame:
    """Compare the workspace's two snapshot tables, write the report and log it as a run artifact.

    The report has the sections 'column', 'dataset' and 'performance'.
    """
    reference_df, current_df = map(workspace.table, SNAPSHOT_TABLES.values())
    drift_df, performance_df, row_counts = run_concurrently(
        workspace.spark,
        lambda: materialize(drift.column_drift(reference_df, current_df, columns)),
        lambda: materialize(metrics.performance_shift(reference_df, current_df)),
        lambda: {"n_reference": reference_df.count(), "n_current": current_df.count()},
    )
    log.info(
        "Compared %(n_current)d current rows with %(n_reference)d reference rows.",
        row_counts,
    )
    column_section_df = drift_df.selectExpr(
        "'column' AS section", "column_name AS item", "method", "score", "drifted"
    )
    dataset_section_df = drift.dataset_drift(drift_df).selectExpr(
        "'dataset' AS section",
        "'drift_share' AS item",
        "drift_share AS score",
        "dataset_drift AS drifted",
    )
    performance_section_df = performance_df.selectExpr(
        "'performance' AS section",
        "metric AS item",
        "difference AS score",
        "reference_value",
        "current_value",
    )
    report_df = column_section_df.unionByName(
        dataset_section_df, allowMissingColumns=True
    ).unionByName(performance_section_df, allowMissingColumns=True)
    saved_report_df = workspace.replace_table(REPORT_TABLE, report_df)
    uri = workspace.table_version(REPORT_TABLE).data_uri
    RunLog(workspace).log("monitoring", metrics=row_counts, artifacts={"report": uri})
    return saved_report_df


def _load_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    scored_df = read_table(spark, data_dir, "scored_sessions")
    return filter_snapshot(scored_df, "reference"), filter_snapshot(
        scored_df, "current"
    )
