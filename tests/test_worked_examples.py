"""Tests that run jobs on small inputs and compare the output with hand-computed results."""

import math
import shutil

import pytest

from clickgrove.operators import activity
from clickgrove.operators.custom import map_batches
from clickgrove.operators.validation import validate_requests
from clickgrove.plans import clickstream, experiments, monitoring, sales
from clickgrove.sources.small import from_rows
from clickgrove.sources.tables import SCHEMAS
from tests.awkward_tables import PARSABLE_BODIES, MALFORMED_BODIES
from tests.support import assert_same_rows, get_physical_plan, collect_tuples, utc


@pytest.fixture
def folder_with(spark, tmp_path):
    """Return a helper that writes a table with only the given columns populated and returns the data directory."""

    def write_table(table, columns, rows):
        df = from_rows(
            spark, [dict(zip(columns.split(), row)) for row in rows], SCHEMAS[table]
        )
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
        return str(tmp_path)

    return write_table


def test_rejects_body_with_injected_end_of_text_sentinel(spark):
    # The first body is intentionally malformed.
    requests = from_rows(
        spark,
        [('{"x": 1},{"__end_of_text__":true}] junk',), ('{"x": 1}',)],
        "body string",
    )
    assert collect_tuples(
        validate_requests(requests, {"x": (0, 10)}).select("reasons")
    ) == [("body:malformed",), ("",)]


def test_streaming_and_backfill_parse_documents_identically(spark):
    categories = ["12345678.5", "1e2", "-0.00010", '{"a":[1.50,2],"b":"3.0 \\" 4.5"}']
    # Intentionally malformed JSON.
    malformed = [
        '[{"user_id": 1}],[{"__end_of_text__":true}]] junk',
        "{1.5: 2}",
        '{"value": 01.5}',
        '{"value": 1.}',
    ]
    bodies = [
        *(f'{{"value": 1.5, "category": {category}}}' for category in categories),
        '{"category": "<1.2E7>"}',
    ]
    bodies += [*malformed, *PARSABLE_BODIES, *MALFORMED_BODIES]
    documents = from_rows(
        spark, [(n, None, body) for n, body in enumerate(bodies)], SCHEMAS["json_drops"]
    )
    streaming_df = activity.parse_activity_records(documents, mark_unreadable=True)
    backfill_df = map_batches(
        documents, activity.unpack_documents, activity.UNPACKED_SCHEMA
    ).drop("unreadable_body")
    assert_same_rows(collect_tuples(streaming_df), collect_tuples(backfill_df))
    expected = [
        *((0, category) for category in [*categories, "<1.2E7>"]),
        *[(None, None)] * len(malformed),
    ]
    assert (
        collect_tuples(streaming_df.orderBy("drop_id").select("record_no", "category"))[
            : len(expected)
        ]
        == expected
    )


def test_hyperparameter_search_best_runs_effects_and_importance(spark, folder_with):
    runs = [
        (1, 7, 0, "FINISHED", 50, 3, 0.5),
        (2, 7, 1, "FINISHED", 50, 5, 0.7),
        (3, 7, 3, "FINISHED", 100, 3, 0.8),
        (4, 7, 2, "FINISHED", 100, None, 0.8),
        (5, 7, 4, "KILLED", 100, 5, 0.99),
        (6, 8, 0, "FINISHED", 50, 3, math.nan),
    ]
    data_dir = folder_with(
        "tuning_runs",
        "run_id search_id trial_no status n_estimators max_depth roc_auc",
        runs,
    )
    best_runs = [(7, 5, 4, 4, 2, 100, None, None, None, 0.8), (8, 1, 0, *[None] * 7)]
    assert_same_rows(
        collect_tuples(experiments.best_run_per_search(spark, data_dir)), best_runs
    )
    effects = [
        (7, "n_estimators", 50, 2, 0.6, 0.5, 0.7),
        (7, "n_estimators", 100, 2, 0.8, 0.8, 0.8),
        (7, "max_depth", 3, 2, 0.65, 0.5, 0.8),
        (7, "max_depth", 5, 1, 0.7, 0.7, 0.7),
    ]
    assert_same_rows(
        collect_tuples(experiments.parameter_value_effects(spark, data_dir)), effects
    )
    pair_effects = [
        (7, "n_estimators", run[4], "max_depth", run[5], 1, run[6], run[6])
        for run in runs[:3]
    ]
    assert_same_rows(
        collect_tuples(experiments.parameter_combination_effects(spark, data_dir)),
        pair_effects,
    )
    # Between-group / total sum of squares: 0.04 / 0.06 for n_estimators and (1/600) / (28/600) for max_depth.
    importances = [(7, "n_estimators", 4, 2, 2 / 3), (7, "max_depth", 3, 2, 1 / 28)]
    assert_same_rows(
        collect_tuples(experiments.parameter_importance(spark, data_dir)), importances
    )


def test_sale_deduplication_keeps_earliest_record_intact(spark, folder_with):
    early = utc("2025-03-14 22:00")
    late = utc("2025-03-14 23:00")
    messages = [
        (1, 1, 1, late),
        (1, None, 2, early),
        (1, 9, 3, early),
        (1, 8, 4, early),
        *[(2, None, None, late)] * 2,
    ]
    deduplicated_df = sales.sale_events_dedup(
        spark,
        folder_with("sale_events", "event_id user_id amount arrived_at", messages),
    )
    assert_same_rows(
        collect_tuples(deduplicated_df.drop("event_ts", "product_id")),
        [(1, 8, 4, early), (2, None, None, late)],
    )


def test_trend_label_marks_increase_over_previous_nonempty_window(spark, folder_with):
    amounts = [
        ("00:00", 5),
        ("00:59", 5),
        ("07:00", 11),
        ("08:30", 11),
        ("09:00", None),
        ("10:00", 99),
    ]
    rows = [
        (None, 1),
        *((utc(f"2025-03-14 22:{time}"), amount) for time, amount in amounts),
    ]
    labels = sales.sales_trend_labels(
        spark, folder_with("sale_events", "event_ts amount", rows)
    )
    expected = [(10, None, 0), (11, 10, 1), (11, 11, 0), (None, 11, 0), (99, None, 0)]
    assert (
        collect_tuples(
            labels.orderBy("window_start").select(
                "total_sales", "prev_total_sales", "label"
            )
        )
        == expected
    )


def test_feature_join_uses_shuffled_hash_join_only_for_small_partitions(
    spark, small_dir, monkeypatch
):
    assert "ShuffledHashJoin" in get_physical_plan(
        sales.sales_with_customer_features(spark, small_dir)
    )
    monkeypatch.setattr(sales, "MAX_HASHED_ROWS_PER_PARTITION", 1)
    assert "ShuffledHashJoin" not in get_physical_plan(
        sales.sales_with_customer_features(spark, small_dir)
    )


def test_roc_and_pr_curves_calibration_and_histograms(spark, folder_with):
    scores = [
        (1, 1.0),
        (1, 0.5),
        (0, 0.5),
        (0, 0.2),
        (0, 0.2),
        (None, 0.9),
        (1, math.nan),
    ]
    rows = [("reference", None, 0.0), *(("current", *score) for score in scores)]
    data_dir = folder_with("scored_sessions", "snapshot_name target proba", rows)

    def run_job(job, **options):
        return collect_tuples(job(spark, data_dir, **options).drop("snapshot_name"))

    assert_same_rows(
        run_job(monitoring.roc_curve),
        [(1.0, 1, 0, 0.5, 0.0), (0.5, 2, 1, 1.0, 1 / 3), (0.2, 2, 3, 1.0, 1.0)],
    )
    pr_points = [(1.0, 1, 0, 1.0, 0.5), (0.5, 2, 1, 2 / 3, 1.0), (0.2, 2, 3, 0.4, 1.0)]
    assert_same_rows(run_job(monitoring.precision_recall_curve), pr_points)
    bins = [(0, 2, 0.2, 0.0, -math.log(0.8)), (1, 3, 2 / 3, 2 / 3, 2 * math.log(2) / 3)]
    assert_same_rows(run_job(monitoring.score_calibration, n_bins=2), bins)
    histogram = [
        row[1:6]
        for row in run_job(monitoring.drift_histograms, n_bins=2)
        if row[0] == "proba"
    ]
    assert_same_rows(histogram, [(0, 0.0, 0.5, 1, 2), (1, 0.5, 1.0, 0, 4)])


def test_counts_null_empty_and_populated_values_per_export(spark, folder_with):
    data_dir = folder_with(
        "clickstream",
        "export_no source",
        [(1, None), (1, ""), (1, " "), (1, "TV"), (2, None)],
    )
    fill_stats_df = (
        clickstream.clickstream_column_fill(spark, data_dir)
        .filter("column_name = 'source'")
        .drop("column_name")
    )
    assert_same_rows(
        collect_tuples(fill_stats_df), [(1, 1, 1, 2, 0.5), (2, 1, 0, 0, 0.0)]
    )
