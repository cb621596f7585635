"""Classification metrics over scored rows: ``target``, ``prediction`` and, for ranking metrics, ``proba``.

Use the optional ``by`` grouping columns to evaluate multiple models, snapshots or weeks in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from clickgrove.functions.numbers import finite_or_null, is_finite, ratio
from clickgrove.operators.ordering import (
    RANGE_COLUMN,
    accumulate,
    preceding_rows_window,
    assign_range_ids,
)
from clickgrove.sources.scratch import materialize
from clickgrove.sources.small import collect_bounded

# Maps each binary confusion matrix count to its (target, prediction) pair.
CONFUSION_COUNTS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
RATES = ("accuracy", "precision", "recall", "f1")
QUALITY_METRICS = (*RATES, "roc_auc")

MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"
MAX_MATRIX_CLASSES = 1_000

# The ROC AUC below which a serving model needs attention.
MIN_AUC = 0.80

# Probabilities are clipped to this minimum to keep the log loss finite.
_MIN_PROBABILITY = 1e-15


def binary_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and ``RATES`` for positive class 1 on a batch or streaming DataFrame.

    Rows whose target or prediction is not 0 or 1 are excluded and counted in ``n_skipped``. Division by zero gives 0.
    """
    counts = predictions.groupBy(*by).agg(
        *_confusion_counts(), count("*").alias("n_rows")
    )
    return _with_rates(counts).withColumn(
        "n_skipped", expr("n_rows - tp - fp - fn - tn")
    )


def binary_quality(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the counts and rates of ``binary_metrics`` plus the exact ``roc_auc`` in a single scan.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting as half.
    It uses the ``n_positive`` and ``n_negative`` rows with a finite ``proba`` and is null if either class is missing.
    Pairs are counted within each score, then within each score range, then across ranges.
    """
    count_columns = [*CONFUSION_COUNTS, "n_rows"]
    per_score = (
        predictions.groupBy(*by, finite_or_null("proba").alias("score"))
        .agg(*_class_counts(), *_confusion_counts(), count("*").alias("n_rows"))
        .withColumn("wins", col("n_positive") * (col("n_negative") / 2))
    )
    per_range = _merge_auc_blocks(
        assign_range_ids(per_score, [*by, "score"]),
        [RANGE_COLUMN, *by],
        "score",
        count_columns,
    )
    return (
        _with_rates(_merge_auc_blocks(per_range, by, RANGE_COLUMN, count_columns))
        .withColumn("roc_auc", _auc_from_counts())
        .drop("wins")
    )


def approximate_roc_auc(
    predictions: DataFrame, by: Sequence[str] = (), max_error: float = 0.005
) -> DataFrame:
    """Estimate the AUC within ``max_error`` from one quantile sketch per class. Only sketches are shuffled.

    Each class is approximated by evenly spaced quantiles. The combined discretization and sketch error in its CDF
    is less than half of ``max_error``, regardless of the score distribution or ties.
    """
    n_points = round(2 / max_error)
    quantile_levels = expr(
        f"array({', '.join(f'{(point + 0.5) / n_points}D' for point in range(n_points))})"
    )

    def estimate_quantiles(target: int) -> Column:
        return percentile_approx(
            when(col("target") == target, col("proba")), quantile_levels, 10 * n_points
        )

    sketches = (
        _filter_valid_scores(predictions)
        .groupBy(*by)
        .agg(
            struct(*_class_counts()).alias("sizes"),
            array(estimate_quantiles(0), estimate_quantiles(1)).alias("classes"),
        )
    )
    class_quantiles = sketches.select(
        *by, "sizes", posexplode("classes").alias("target", "quantiles")
    )
    per_score = (
        class_quantiles.withColumn("proba", explode("quantiles"))
        .groupBy(*by, "sizes", "proba")
        .agg(*_class_counts())
        .withColumn("wins", col("n_positive") * (col("n_negative") / 2))
    )
    return _merge_auc_blocks(per_score, [*by, "sizes"], "proba").select(
        *by, "sizes.*", _auc_from_counts().alias("roc_auc")
    )


def is_low_auc(min_auc: float = MIN_AUC) -> Column:
    """Return whether ``roc_auc`` is non-null and strictly below ``min_auc``."""
    return coalesce(col("roc_auc") < min_auc, lit(False))


def precision_recall_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall for ``proba >= threshold`` at each distinct score."""
    tp, fp = col("tp"), col("fp")
    return _threshold_curve(
        predictions,
        by,
        precision=ratio(tp, tp + fp),
        recall=ratio(tp, col("n_positive_total")),
    )


def roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive rates for ``proba >= threshold`` at each distinct score."""
    return _threshold_curve(
        predictions,
        by,
        true_positive_rate=ratio(col("tp"), col("n_positive_total")),
        false_positive_rate=ratio(col("fp"), col("n_negative_total")),
    )


def calibration(
    predictions: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute mean ``proba``, fraction of positives and log loss for each non-empty, equal-width bin over [0, 1]."""
    proba = col("proba")
    bin_no = least(floor(proba * n_bins), lit(n_bins - 1)).cast("int").alias("bin_no")
    true_class_proba = when(col("target") == 1, proba).otherwise(1 - proba)
    bins = (
        _filter_valid_scores(predictions)
        .filter(proba.between(0, 1))
        .groupBy(*by, bin_no)
    )
    return bins.agg(
        count("*").alias("n_rows"),
        avg(proba).alias("mean_proba"),
        avg("target").alias("positive_share"),
        avg(-log(greatest(true_class_proba, lit(_MIN_PROBABILITY)))).alias("log_loss"),
    )


def performance_shift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Compare ``QUALITY_METRICS`` between two snapshots. The difference is current minus reference."""
    columns = ["target", "prediction", "proba"]
    snapshots = reference.select(*columns, lit(True).alias("is_reference")).unionByName(
        current.select(*columns, lit(False).alias("is_reference"))
    )

    def get_snapshot_metric(metric: str, is_reference: bool) -> Column:
        value = F.max(when(col("is_reference") == is_reference, col(metric)))
        return coalesce(value, lit(0.0)) if metric in RATES else value

    metrics = [
        struct(
            lit(metric).alias("metric"),
            get_snapshot_metric(metric, True).alias("reference_value"),
            get_snapshot_metric(metric, False).alias("current_value"),
        )
        for metric in QUALITY_METRICS
    ]
    comparison = binary_quality(snapshots, ["is_reference"]).agg(
        array(*metrics).alias("metrics")
    )
    return comparison.select(inline("metrics")).withColumn(
        "difference", expr("current_value - reference_value")
    )


def confusion_cells(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows for each observed (``actual``, ``predicted``) pair, ignoring rows where either is missing."""
    labelled = predictions.dropna(subset=["target", "prediction"])
    label_columns = [
        col("target").alias("actual"),
        col("prediction").alias("predicted"),
    ]
    return labelled.groupBy(*by, *label_columns).agg(count("*").alias("n_rows"))


def confusion_matrix(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Zero-fill ``confusion_cells`` output so that every group has a square matrix over the same classes."""
    cells = materialize(cells)
    distinct_classes = cells.select(explode(array("actual", "predicted"))).distinct()
    classes = lit(
        [
            row[0]
            for row in collect_bounded(distinct_classes, MAX_MATRIX_CLASSES, "classes")
        ]
    )
    classes = classes.cast(f"array<{cells.schema['actual'].dataType.simpleString()}>")
    zeros = (
        cells.select(*by, lit(0).alias("n_rows"))
        .distinct()
        .withColumn("actual", explode(classes))
        .withColumn("predicted", explode(classes))
    )
    return (
        cells.unionByName(zeros)
        .groupBy(*by, "actual", "predicted")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def classification_report(
    cells: DataFrame, by: Sequence[str] = (), class_names: Sequence[str] = ()
) -> DataFrame:
    """Summarize ``confusion_cells`` as precision, recall and F1 (per class, macro, weighted), support and accuracy."""
    actual_struct = (
        "named_struct('class', actual, 'support', n_rows, 'n_predicted', 0L)"
    )
    predicted_struct = (
        "named_struct('class', predicted, 'support', 0L, 'n_predicted', n_rows)"
    )
    per_class = (
        cells.select(
            *by,
            "actual",
            "predicted",
            expr(f"inline(array({actual_struct}, {predicted_struct}))"),
        )
        .groupBy(*by, "class")
        .agg(
            F.sum("support").alias("support"),
            F.sum("n_predicted").alias("n_predicted"),
            expr("sum(if(actual = predicted, support, 0))").alias("n_correct"),
        )
    )
    support = col("support")
    n_predicted = col("n_predicted")
    n_correct = col("n_correct")
    rates = {
        "precision": ratio(n_correct, n_predicted),
        "recall": ratio(n_correct, support),
        "f1": ratio(2 * n_correct, support + n_predicted),
    }
    group_window = Window.partitionBy(*by)
    class_name = (
        get(lit(list(class_names)), "class")
        if class_names
        else col("class").cast("string")
    )
    # Each class contributes to three report rows: its own, the macro average and the support-weighted average.
    weights = create_map(
        class_name, lit(1), lit(MACRO_AVERAGE), lit(1), lit(WEIGHTED_AVERAGE), support
    )
    return (
        per_class.withColumn(
            "accuracy",
            ratio(
                F.sum(n_correct).over(group_window), F.sum(support).over(group_window)
            ),
        )
        .select("*", explode(weights).alias("label", "weight"))
        .groupBy(*by, "label")
        .agg(
            *(
                ratio(F.sum(rate * col("weight")), F.sum("weight")).alias(metric)
                for metric, rate in rates.items()
            ),
            F.sum(support).alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def multiclass_quality(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``accuracy`` and ``f1_macro``, the unweighted mean of the per-class F1 scores."""
    report = classification_report(confusion_cells(predictions, by), by)
    return report.filter(col("label") == MACRO_AVERAGE).select(
        *by, "accuracy", col("f1").alias("f1_macro")
    )


def _confusion_counts() -> list[Column]:
    return [
        expr(f"count_if(target = {target} AND prediction = {prediction})").alias(name)
        for name, (target, prediction) in CONFUSION_COUNTS.items()
    ]


def _with_rates(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    return counts.withColumns(
        {
            "accuracy": ratio(tp + tn, tp + fp + fn + tn),
            "precision": ratio(tp, tp + fp),
            "recall": ratio(tp, tp + fn),
            "f1": ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def _filter_valid_scores(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col("target").isin(0, 1) & is_finite("proba"))


def _class_counts() -> list[Column]:
    has_score = is_finite("proba")
    return [
        count_if(has_score & (col("target") == 1)).alias("n_positive"),
        count_if(has_score & (col("target") == 0)).alias("n_negative"),
    ]


def _threshold_curve(
    predictions: DataFrame, by: Sequence[str], **rates: Column
) -> DataFrame:
    per_score = (
        _filter_valid_scores(predictions)
        .groupBy(*by, col("proba").alias("threshold"))
        .agg(*_class_counts())
    )
    running_totals = accumulate(
        per_score, by, [desc("threshold")], sums=["n_positive", "n_negative"]
    )
    counts = running_totals.selectExpr(
        "*",
        "n_positive_before + n_positive AS tp",
        "n_negative_before + n_negative AS fp",
    )
    return counts.withColumns(rates).select(*by, "threshold", "tp", "fp", *rates)


def _merge_auc_blocks(
    blocks: DataFrame,
    by: Sequence[str],
    order_by: str,
    count_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge AUC pair counts across score blocks. A block's positives also outrank the negatives in all lower blocks."""
    negatives_below = coalesce(
        F.sum("n_negative").over(preceding_rows_window(by, [order_by])), lit(0)
    ).cast("double")
    grouped = blocks.withColumn(
        "wins", col("wins") + col("n_positive") * negatives_below
    ).groupBy(*by)
    return grouped.agg(
        *(
            F.sum(name).alias(name)
            for name in ["wins", "n_positive", "n_negative", *count_columns]
        )
    )


def _auc_from_counts() -> Column:
    return expr("try_divide(wins, double(n_positive) * n_negative)")
