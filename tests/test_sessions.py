"""Tests for sessionization, leakage-free session features and incremental updates."""

import logging
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from clickgrove.operators import incremental_sessions, sessions
from clickgrove.operators.clicks import clean_clicks
from clickgrove.operators.incremental_sessions import IncrementalSessions
from clickgrove.operators.ordering import accumulate
from clickgrove.operators.sessions import SessionConfig
from clickgrove.plans import clickstream, clickstream_sql
from clickgrove.sources.keyed_table import KeyedTable
from clickgrove.sources.scratch import materialize
from clickgrove.sources.small import from_rows
from clickgrove.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_tuples,
)


def make_raw_clicks(spark, *clicks):
    """Build raw clicks dated Sunday 7 January 2024 from (profile, time, action, url) tuples."""
    rows = [
        (profile, "TV", action, url, f"2024-01-07 {time}")
        for profile, time, action, url in clicks
    ]
    schema = "profile_name string, source string, navigation_level string, webpage_url string, click_utc_ts string"
    return from_rows(spark, rows, schema)


@pytest.fixture
def boundary_clicks(spark):
    return clean_clicks(
        make_raw_clicks(
            spark,
            ("a", "10:00:00", "search", "u1"),
            ("a", "10:30:00", "movieDetails", "u2"),
            ("a", "11:00:00.5", "search", "u1"),
            ("a", "11:01:00", "playback", "u3"),
            ("a", "11:01:00", "browseTitles", "u4"),
            ("a", "11:05:00", "postPlay", "u3"),
            ("a", "11:35:01", "playback", "u3"),
            ("b", "09:00:00", "profilesGate", None),
            ("b", "not a time", "search", "u1"),
        )
    )


def test_features_use_only_clicks_strictly_before_playback(boundary_clicks):
    columns = [
        "session_id",
        "n_clicks",
        "n_distinct_actions",
        "n_distinct_urls",
        "session_duration_sec",
    ]
    features = sessions.session_features(boundary_clicks).select(
        *columns, "hour_of_day", "day_of_week", "had_playback"
    )
    assert sorted(collect_tuples(features)) == [
        ("a_1", 3, 2, 2, 3600, 10, 1, 1),
        ("b_1", 1, 1, 0, 0, 9, 1, 0),
    ]


def test_targets_include_sessions_starting_with_playback(boundary_clicks):
    targets = sessions.session_targets(boundary_clicks).select(
        "session_id", "n_clicks_total", "n_clicks_before"
    )
    assert sorted(collect_tuples(targets)) == [
        ("a_1", 6, 3),
        ("a_2", 1, 0),
        ("b_1", 1, 1),
    ]


def test_gap_goal_and_counted_actions_are_configurable(boundary_clicks):
    config = SessionConfig(
        gap_minutes=29, goal="postPlay", counted_actions={"n_plays": "playback"}
    )
    features = sessions.session_features(boundary_clicks, config).filter(
        "profile_name = 'a'"
    )
    assert sorted(
        collect_tuples(
            features.select("session_id", "n_clicks", "n_plays", "had_playback")
        )
    ) == [
        ("a_1", 1, 0, 0),
        ("a_2", 1, 0, 0),
        ("a_3", 3, 1, 1),
        ("a_4", 1, 1, 0),
    ]


def test_counts_stay_exact_when_sessions_are_sliced(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sessions, "CLICKS_PER_SLICE", 2)
    features = clickstream.compute_session_features(
        read_table(spark, small_dir, "clickstream")
    )
    assert_matches_sql(
        features, small_dir, clickstream_sql.CLICKSTREAM_SESSION_FEATURES
    )


@pytest.mark.parametrize(
    "clicks_per_window", [0, 3, 100], ids=["all long", "mixed", "all short"]
)
def test_running_counts_handle_ties_duplicates_and_nulls_at_any_session_length(
    spark, monkeypatch, clicks_per_window
):
    monkeypatch.setattr(sessions, "CLICKS_PER_WINDOW", clicks_per_window)
    clicks = make_raw_clicks(
        spark,
        ("a", "10:00:00", "search", "u1"),
        ("a", "10:00:00", "search", "u1"),
        ("a", "10:00:00", "movieDetails", "u2"),
        ("a", "10:01:00", None, "u1"),
        ("a", "10:31:00", "search", "u3"),
        ("a", "10:32:00", "search", "u4"),
        ("a", "10:32:00", "playback", "u4"),
        ("a", "12:00:00", "playback", "u1"),
        (None, "10:00:00", None, None),
        (None, "10:00:05", "search", ""),
    )
    features = sessions.running_features(clean_clicks(clicks))
    count_columns = ["n_clicks", "n_distinct_actions", "n_distinct_urls", "n_search"]
    assert sorted(
        collect_tuples(
            features.select(
                "session_id", "session_duration_sec", *count_columns, "had_playback"
            )
        )
    ) == [
        ("1", 0, 1, 0, 0, 0, 0),
        ("1", 5, 2, 1, 0, 1, 0),
        ("a_1", 0, 3, 2, 2, 2, 1),
        ("a_1", 60, 4, 2, 2, 2, 1),
        ("a_1", 1860, 5, 2, 3, 3, 1),
    ]


def test_running_features_are_empty_for_empty_input(spark):
    clicks = clean_clicks(make_raw_clicks(spark))
    features = sessions.running_features(clicks)
    assert (collect_tuples(features), features.dtypes) == (
        [],
        sessions.session_features(clicks).dtypes,
    )


def test_only_long_sessions_are_range_partitioned(spark, monkeypatch):
    def spy_accumulate(df, *args, **kwargs):
        range_partitioned_profiles.update(collect_tuples(df.select("profile_name")))
        return accumulate(df, *args, **kwargs)

    range_partitioned_profiles = set()
    monkeypatch.setattr(sessions, "accumulate", spy_accumulate)
    busy_clicks = [
        ("busy", f"10:{n // 60:02}:{n % 60:02}", "search", f"u{n}") for n in range(1000)
    ]
    features = sessions.running_features(
        clean_clicks(
            make_raw_clicks(spark, *busy_clicks, ("calm", "10:00:00", "search", "u1"))
        )
    )
    assert range_partitioned_profiles == {("busy",)}
    expected = [*(("busy", n + 1) for n in range(1000)), ("calm", 1)]
    assert (
        sorted(collect_tuples(features.select("profile_name", "n_distinct_urls")))
        == expected
    )


def test_session_gap_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        SessionConfig(gap_minutes=0)


def test_feature_job_logs_counts_and_replaces_table(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "clickgrove"):
        features = clickstream.clickstream_session_features(spark, small_dir)
    audit_sql = clickstream_sql.CLICKSTREAM_LOAD_AUDIT
    _, [(n_dropped,)] = run_sql(
        small_dir, f"SELECT sum(n_invalid_time) FROM ({audit_sql})"
    )
    assert f"Dropped {n_dropped} clicks" in caplog.text
    assert (
        f"Stored {features.count()} sessions: {features.filter('had_playback = 1').count()} with"
        in caplog.text
    )
    assert spark.table(clickstream.FEATURE_TABLE).count() == features.count()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_monthly_reach_is_estimated_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, exact = run_sql(
        data_dir,
        f"""SELECT date_trunc('month', click_ts)::DATE, navigation_level, count(*), count(DISTINCT profile_name),
                   count(DISTINCT webpage_url) FROM ({clickstream_sql.CLICKSTREAM_CLEAN}) GROUP BY ALL""",
    )
    estimated = {
        row[:3]: row[3:]
        for row in collect_tuples(clickstream.action_reach_approx(spark, data_dir))
    }
    assert estimated == {row[:3]: pytest.approx(row[3:], rel=0.05) for row in exact}


class TestIncrementalSessions:
    EXPORTS = {
        "three sessions": [
            ("a", time, "search", "u1") for time in ("10:00:00", "11:00:00", "15:00:00")
        ]
        + [(None, "10:00:00", "search", "u1"), ("idle", "08:00:00", "search", "u1")],
        "a bridge joins two": [
            ("a", "10:30:00", "movieDetails", "u1"),
            ("a", "10:00:00", "search", "u1"),
        ],
        "an earlier one shifts all": [
            ("a", "01:00:00", "search", "u2"),
            (None, "01:00:00", "playback", "u2"),
        ],
        "a playback removes a row": [("a", "09:59:00", "playback", "u3")],
        "nothing valid": [("a", "not a time", "search", "u1")],
        "a click revives it": [("a", "09:58:00", "search", "u4")],
    }

    def test_matches_full_rebuild_after_each_export(self, spark, workspace):
        table = IncrementalSessions(workspace, "features")
        applied_clicks = []
        for export_no, clicks in enumerate(self.EXPORTS.values()):
            table.apply(export_no, make_raw_clicks(spark, *clicks))
            applied_clicks += clicks
            assert_same_rows(
                collect_tuples(table.read()),
                collect_tuples(
                    clickstream.compute_session_features(
                        make_raw_clicks(spark, *applied_clicks)
                    )
                ),
            )

    def test_finds_historical_clicks_when_broadcast_limit_is_exceeded(
        self, spark, workspace, monkeypatch
    ):
        monkeypatch.setattr(incremental_sessions, "MAX_BROADCAST_CELLS", 0)
        first = self.EXPORTS["three sessions"]
        second = self.EXPORTS["a bridge joins two"]
        table = IncrementalSessions(workspace, "features")
        table.apply(1, make_raw_clicks(spark, *first))
        table.apply(2, make_raw_clicks(spark, *second))
        assert_same_rows(
            collect_tuples(table.read()),
            collect_tuples(
                clickstream.compute_session_features(
                    make_raw_clicks(spark, *first, *second)
                )
            ),
        )

    def test_late_click_scans_only_affected_day_partitions(
        self, spark, workspace, monkeypatch
    ):
        def make_clicks_at(*timestamps):
            rows = [
                {"profile_name": "a", "navigation_level": "search", "click_utc_ts": ts}
                for ts in timestamps
            ]
            return from_rows(spark, rows, SCHEMAS["clickstream"])

        def spy_read_clicks(self, exports, days=None):
            clicks = original_read_clicks(self, exports, days)
            scanned_partitions.update(
                Path(file).parent.name for file in clicks.inputFiles()
            )
            return clicks

        history_df = make_clicks_at(
            "2025-01-01 23:50:00",
            "2025-01-02 00:10:00",
            "2025-02-01 10:00:00",
            "2025-03-01 10:00:00",
        )
        late_df = make_clicks_at("2025-01-02 00:20:00")
        table = IncrementalSessions(workspace, "features")
        table.apply(1, history_df)
        scanned_partitions = set()
        original_read_clicks = IncrementalSessions._clicks
        monkeypatch.setattr(IncrementalSessions, "_clicks", spy_read_clicks)
        table.apply(2, late_df)
        assert scanned_partitions == {"day=20089", "day=20090"}
        assert_same_rows(
            collect_tuples(table.read()),
            collect_tuples(
                clickstream.compute_session_features(history_df.union(late_df))
            ),
        )

    def test_clicks_are_aggregated_to_spans_once_and_never_checkpointed(
        self, spark, workspace, monkeypatch
    ):
        def spy_materialize(df):
            assert "click_ts" not in df.columns
            plans.append(get_physical_plan(df))
            return materialize(df)

        plans = []
        table = IncrementalSessions(workspace, "features")
        table.apply(1, make_raw_clicks(spark, *self.EXPORTS["three sessions"]))
        monkeypatch.setattr(incremental_sessions, "materialize", spy_materialize)
        table.apply(2, make_raw_clicks(spark, *self.EXPORTS["a bridge joins two"]))
        assert len(re.findall(r"FileScan parquet \[[^]]*click_ts", "".join(plans))) == 1

    def test_handles_empty_exports_duplicates_nulls_and_pre_epoch_dates(
        self, spark, workspace
    ):
        timestamps = [
            "1969-12-31 23:50:00",
            "1969-12-31 23:50:00",
            "1970-01-01 00:10:00",
            None,
            "1970-01-01 00:20:00",
        ]
        rows = [{"source": "", "click_utc_ts": ts} for ts in timestamps]
        table = IncrementalSessions(workspace, "features")
        for export_no, export in enumerate([[], rows[:3], rows[3:4], rows[4:]]):
            table.apply(export_no, from_rows(spark, export, SCHEMAS["clickstream"]))
        features = table.read().select(
            "session_id",
            "source",
            "n_clicks",
            "n_distinct_urls",
            "session_duration_sec",
        )
        assert collect_tuples(features) == [("1", None, 4, 0, 1800)]
        assert table.applied_exports() == [0, 1, 2, 3]

    def test_training_and_scoring_read_incremental_table(
        self, spark, workspace, tmp_path
    ):
        export_df = make_raw_clicks(spark, *self.EXPORTS["three sessions"]).withColumn(
            "export_no", lit(1)
        )
        export_df.write.parquet(str(tmp_path / "clickstream.parquet"))
        stored_df = clickstream.session_features_incremental(
            spark, str(tmp_path), workspace.root.uri
        )
        assert_same_rows(
            collect_tuples(clickstream.load_session_features(workspace, "unused")),
            collect_tuples(stored_df),
        )

    def test_export_is_applied_exactly_once_after_interrupt_and_replay(
        self, spark, workspace, monkeypatch
    ):
        export_df = make_raw_clicks(spark, ("a", "10:00:00", "search", "u1"))

        def raise_interrupt(*_args, **_kwargs):
            raise KeyboardInterrupt

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(KeyedTable, "upsert", raise_interrupt)
            IncrementalSessions(workspace, "features").apply(7, export_df)
        resumed = IncrementalSessions(workspace, "features")
        assert resumed.applied_exports() == []
        resumed.apply(7, export_df)
        resumed.apply(7, export_df)
        assert resumed.applied_exports() == [7]
        assert collect_tuples(resumed.read().select("session_id", "n_clicks")) == [
            ("a_1", 1)
        ]

    def test_reopening_with_different_config_raises(self, workspace):
        IncrementalSessions(workspace, "features")
        with pytest.raises(ValueError, match="another rule"):
            IncrementalSessions(workspace, "features", SessionConfig(gap_minutes=45))
