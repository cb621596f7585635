"""Jobs that clean and sessionize the raw click log and compute session features."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from clickgrove.operators import clicks, sessions, splits
from clickgrove.operators.incremental_sessions import IncrementalSessions
from clickgrove.operators.quality import text_completeness
from clickgrove.operators.sessions import DEFAULT_RULE, SessionConfig
from clickgrove.sources.click_csv import read_click_csv, write_click_csv
from clickgrove.sources.scratch import materialize
from clickgrove.sources.small import collect_bounded
from clickgrove.sources.tables import CLICK_COLUMNS, read_table
from clickgrove.sources.versions import VersionedFolder
from clickgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

FEATURE_TABLE = "clickstream_session_features"
MAX_EXPORTS = 10_000


def clickstream_session_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    csv_path: str | None = None,
    gap_minutes: int = DEFAULT_RULE.gap_minutes,
) -> DataFrame:
    """Build and write the leakage-free session feature table from click CSV files.

    Reads ``csv_path`` if given; otherwise exports the click log to CSV and reads that export.
    """
    workspace = Workspace(spark, work_dir)
    return build_feature_table(
        workspace,
        csv_path or export_clicks(workspace, data_dir),
        SessionConfig(gap_minutes),
    )


def session_features_incremental(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update session features one export at a time, correcting existing sessions for late-arriving clicks.

    The result replaces the workspace feature table used for training and scoring.
    """
    workspace = Workspace(spark, work_dir)
    raw_clicks = read_table(spark, data_dir, "clickstream")
    table = IncrementalSessions(workspace, FEATURE_TABLE)
    for (export_no,) in sorted(
        collect_bounded(
            raw_clicks.select("export_no").distinct(), MAX_EXPORTS, "exports"
        )
    ):
        table.apply(export_no, raw_clicks.filter(col("export_no") == export_no))
    log.info("Exports applied: %s", table.applied_exports())
    return workspace.replace_table(FEATURE_TABLE, table.read())


def clickstream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse click timestamps, drop rows with an invalid timestamp, and log the number dropped."""
    raw_clicks = read_table(spark, data_dir, "clickstream")
    log.info(
        "Dropped %d clicks with an invalid time.",
        clicks.count_invalid_times(raw_clicks),
    )
    return clicks.clean_clicks(raw_clicks)


def clickstream_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, rows with invalid timestamps and retained rows per export."""
    return clicks.audit_exports(read_table(spark, data_dir, "clickstream"))


def clickstream_column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column completeness per export, to detect columns that are safe to drop or no longer populated."""
    return text_completeness(
        read_table(spark, data_dir, "clickstream"), ["export_no"], CLICK_COLUMNS
    )


def distinct_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw click log across exports, comparing all click columns."""
    return read_table(spark, data_dir, "clickstream").select(*CLICK_COLUMNS).distinct()


def profile_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each profile's clicks, distinct actions and pages, and first and last visit."""
    return clicks.summarize_profiles(_clean_clicks(spark, data_dir))


def action_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct profile and page counts per navigation action and month."""
    return clicks.monthly_action_reach(_clean_clicks(spark, data_dir))


def sessionize_clicks(
    spark: SparkSession, data_dir: str, gap_minutes: int = DEFAULT_RULE.gap_minutes
) -> DataFrame:
    """Add the previous click timestamp, inactivity gap and session ID to each click."""
    click_events = _clean_clicks(spark, data_dir).select(
        "profile_name", "navigation_level", "click_ts"
    )
    return sessions.sessionize(click_events, SessionConfig(gap_minutes))


def session_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every session with its first playback, including sessions excluded from the feature table."""
    return sessions.session_targets(_clean_clicks(spark, data_dir))


def session_gap_sensitivity(
    spark: SparkSession,
    data_dir: str,
    gaps_minutes: Sequence[int] = (5, 15, 30, 60, 120),
) -> DataFrame:
    """Count total, playback and usable sessions for each inactivity gap threshold."""
    return sessions.gap_sensitivity(_clean_clicks(spark, data_dir), gaps_minutes)


def session_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the oldest 80% of sessions to the training set and the rest to the test set."""
    return split_by_time(sessions.usable_sessions(_clean_clicks(spark, data_dir))).rows


def session_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the playback class distribution, overall and for the temporal train and test sets."""
    balance = splits.class_balance(
        session_temporal_split(spark, data_dir), "had_playback"
    )
    return balance.withColumnRenamed("n_rows", "n_sessions")


def compute_session_features(raw_clicks: DataFrame) -> DataFrame:
    """Compute session features from raw clicks without writing them to a table."""
    return sessions.session_features(clicks.clean_clicks(raw_clicks))


def load_session_features(workspace: Workspace, data_dir: str) -> DataFrame:
    """Read the workspace feature table to avoid reparsing clicks; if missing, compute features from the click log."""
    if workspace.has_table(FEATURE_TABLE):
        return workspace.table(FEATURE_TABLE)
    return compute_session_features(
        read_table(workspace.spark, data_dir, "clickstream")
    )


def split_by_time(features: DataFrame) -> splits.Split:
    """Split sessions chronologically to prevent leakage: no training session starts after a test session."""
    return splits.split_in_order(features, ["session_start", "session_id"])


def export_clicks(workspace: Workspace, data_dir: str) -> str:
    """Export the click log to CSV files in the workspace and return the output directory URI."""
    raw_clicks = read_table(workspace.spark, data_dir, "clickstream")
    exports = VersionedFolder(workspace.root / "click_exports")
    return exports.add(
        lambda folder: write_click_csv(raw_clicks, folder), {"data_dir": str(data_dir)}
    ).data_uri


def build_feature_table(
    workspace: Workspace, csv_path: str, config: SessionConfig = DEFAULT_RULE
) -> DataFrame:
    """Rebuild the feature table, parsing the click CSV files once. Counts use observations to avoid an extra scan."""
    cleaning_obs = Observation()
    class_obs = Observation()
    cleaned = materialize(
        clicks.clean_clicks(read_click_csv(workspace.spark, csv_path), cleaning_obs)
    )
    features = sessions.session_features(cleaned, config)
    class_counts = [
        count_if(col("had_playback") == target).alias(f"class_{target}")
        for target in (0, 1)
    ]
    feature_table = workspace.replace_table(
        FEATURE_TABLE, features.observe(class_obs, *class_counts)
    )
    n_negative, n_positive = class_obs.get.values()
    log.info("Dropped %d clicks with an invalid time.", cleaning_obs.get["n_dropped"])
    log.info(
        "Stored %d sessions: %d with a playback and %d without.",
        n_positive + n_negative,
        n_positive,
        n_negative,
    )
    return feature_table


def _clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.clean_clicks(read_table(spark, data_dir, "clickstream"))
