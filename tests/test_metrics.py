"""Tests for classification metrics against hand-computed values and brute-force references."""

import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from clickgrove.operators import metrics
from clickgrove.plans import monitoring, monitoring_sql
from clickgrove.sources.small import from_rows
from tests.support import assert_same_rows, run_sql, collect_tuples

PREDICTION_SCHEMA = "target int, prediction int, proba double"


def make_random_predictions(spark, n_rows, score_fn):
    rng = random.Random(3)
    targets = [rng.randrange(2) for _ in range(n_rows)]
    rows = [(target, target, score_fn(rng, target)) for target in targets]
    return rows, from_rows(spark, rows, PREDICTION_SCHEMA).repartition(4)


def compute_pairwise_auc(rows):
    positives, negatives = (
        [proba for target, _, proba in rows if target == label] for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


@pytest.mark.parametrize(
    ("counts", "accuracy", "f1"),
    [((83, 35, 31, 46), 0.6615384615, 0.7155172414), ((0, 0, 2, 3), 0.6, 0.0)],
)
def test_binary_metrics_match_confusion_matrix(spark, counts, accuracy, f1):
    outcomes = [(1, 1), (0, 1), (1, 0), (0, 0)]
    rows = [
        (*outcome, None)
        for outcome, count in zip(outcomes, counts)
        for _ in range(count)
    ]
    result = metrics.binary_metrics(
        from_rows(spark, [*rows, (None, 1, None), (2, 0, None)], PREDICTION_SCHEMA)
    ).first()
    assert (result.tp, result.fp, result.fn, result.tn, result.n_skipped) == (
        *counts,
        2,
    )
    assert (result.accuracy, result.f1) == pytest.approx((accuracy, f1))


def test_auc_counts_ties_as_half_and_skips_invalid_rows(spark):
    rows = [
        (0, 0, 0.1),
        (0, 0, 0.5),
        (1, 0, 0.5),
        (1, 1, 0.9),
        (0, 0, math.nan),
        (1, 1, None),
        (None, 1, 0.3),
    ]
    assert (
        metrics.binary_quality(from_rows(spark, rows, PREDICTION_SCHEMA))
        .first()
        .roc_auc
        == 0.875
    )


def test_single_class_has_null_auc_and_no_alert(spark):
    metrics_df = metrics.binary_quality(
        from_rows(spark, [(1, 1, 0.2), (1, 0, 0.4)], PREDICTION_SCHEMA)
    )
    assert collect_tuples(metrics_df.select("roc_auc", metrics.is_low_auc())) == [
        (None, False)
    ]


def test_auc_is_exact_across_range_partitions(spark, as_if_large):
    rows, df = make_random_predictions(
        spark, 900, lambda rng, target: round(rng.gauss(target, 1), 1)
    )
    exact_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="proba", labelCol="target", numBins=0
    )
    roc_auc = metrics.binary_quality(df).first().roc_auc
    assert roc_auc == compute_pairwise_auc(rows)
    assert roc_auc == pytest.approx(exact_evaluator.evaluate(df))


@pytest.mark.parametrize(
    "score",
    [
        pytest.param(
            lambda rng, target: 0.5 + 1e-9 * rng.gauss(target, 1), id="bunched"
        ),
        pytest.param(
            lambda rng, target: float(rng.random() < 0.3 + 0.4 * target),
            id="two values",
        ),
        pytest.param(
            lambda rng, target: rng.choice([0.5, math.exp(9 * rng.gauss(target, 1))]),
            id="wide",
        ),
    ],
)
def test_approximate_auc_is_within_error_bound_across_score_distributions(spark, score):
    rows, df = make_random_predictions(spark, 3_000, score)
    assert metrics.approximate_roc_auc(df).first().roc_auc == pytest.approx(
        compute_pairwise_auc(rows), abs=0.005
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_auc_job_returns_exact_class_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    metrics_sql = monitoring_sql.binary_metrics_sql(
        "scored_sessions", "snapshot_name, run_name"
    )
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT snapshot_name, run_name, n_positive, n_negative, roc_auc
            FROM ({metrics_sql}) WHERE n_positive + n_negative > 0""",
    )
    approx_aucs = {
        row[:4]: row[4]
        for row in collect_tuples(monitoring.roc_auc_approx(spark, data_dir))
    }
    assert approx_aucs == pytest.approx(
        {row[:4]: row[4] for row in exact_rows}, abs=0.005
    )


def test_classification_report_includes_predicted_class_with_zero_support(spark):
    scored_df = from_rows(
        spark, [(0, 0), (0, 0), (0, 2), (1, 1), (None, 1)], "target int, prediction int"
    )
    report_df = metrics.classification_report(
        metrics.confusion_cells(scored_df), class_names=["a", "b", "c"]
    )
    assert_same_rows(
        collect_tuples(report_df),
        [
            ("a", 1.0, 2 / 3, 0.8, 3, 0.75),
            ("b", 1.0, 1.0, 1.0, 1, 0.75),
            ("c", 0.0, 0.0, 0.0, 0, 0.75),
            ("macro avg", 2 / 3, 5 / 9, 0.6, 4, 0.75),
            ("weighted avg", 1.0, 0.75, 0.85, 4, 0.75),
        ],
    )
    assert_same_rows(
        collect_tuples(metrics.multiclass_quality(scored_df)), [(0.75, 0.6)]
    )


def test_empty_snapshot_has_zero_rates_and_null_auc(spark):
    reference_df = from_rows(spark, [(0, 0, 0.1), (1, 1, 0.9)], PREDICTION_SCHEMA)
    shift_by_metric = {
        row[0]: row[1:]
        for row in collect_tuples(
            metrics.performance_shift(reference_df, reference_df.limit(0))
        )
    }
    assert shift_by_metric == {
        **dict.fromkeys(metrics.RATES, (1.0, 0.0, -1.0)),
        "roc_auc": (1.0, None, None),
    }
