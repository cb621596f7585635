"""Low-cost, histogram-based drift checks for numeric columns. Input rows are not sorted; only bin counts are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    when,
)

from clickgrove.functions.numbers import finite_or_null, is_finite, ratio
from clickgrove.operators.relational import melt, restore_column_names


def approximate_ks(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    period: str,
    max_error: float = 0.01,
) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov statistic against ``reference`` for each column and period of ``current``.

    Bin edges are the reference quantiles. Each quantile gets its own bin, so ties form a single CDF step, and
    each bin in between holds less than ``max_error`` of the reference. The CDF difference is exact at bin edges
    and at most that fraction larger within a bin, so the result is accurate to ``max_error``.
    """
    value_cols = [f"_value_{index}" for index in range(len(columns))]
    values = [
        finite_or_null(name).cast("double").alias(value_col)
        for name, value_col in zip(columns, value_cols)
    ]
    baseline = reference.select(*values, lit(True).alias("is_reference"))
    observed = current.select(*values, lit(False).alias("is_reference"), period)

    n_bins = math.ceil(1.5 / max_error)
    quantiles = baseline.approxQuantile(
        value_cols, [i / n_bins for i in range(n_bins + 1)], max_error / 10
    )
    bin_cols = [f"_bin_{index}" for index in range(len(columns))]
    bucketizer = Bucketizer(
        splitsArray=[_bin_edges(splits) for splits in quantiles],
        inputCols=value_cols,
        outputCols=bin_cols,
    )
    binned = bucketizer.transform(
        baseline.unionByName(observed, allowMissingColumns=True)
    )
    renamed = binned.select("is_reference", period, *bin_cols).toDF(
        "is_reference", period, *columns
    )
    melted = melt(renamed, ["is_reference", period], columns, "int")
    counts = melted.groupBy("column_no", "is_reference", period, "value").agg(
        count("value").alias("n")
    )
    return _max_cdf_gaps(restore_column_names(counts, columns), period)


def paired_histograms(
    reference: DataFrame, current: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Return both datasets' counts and proportions per column and non-empty bin.

    Bins have equal width and span the combined range of both datasets.
    """

    def melt_finite_values(df: DataFrame, is_reference: bool) -> DataFrame:
        return (
            melt(df, [], columns)
            .filter(is_finite("value"))
            .withColumn("is_reference", lit(is_reference))
        )

    combined = melt_finite_values(reference, True).unionByName(
        melt_finite_values(current, False)
    )
    ranges = combined.groupBy("column_no").agg(
        F.min("value").alias("low"),
        ((F.max("value") - F.min("value")) / n_bins).alias("width"),
    )
    bin_no = least(
        floor(ratio(expr("value - low"), col("width"))), lit(n_bins - 1)
    ).cast("int")
    # Safe to broadcast: the ranges have only one row per column.
    bins = combined.join(broadcast(ranges), "column_no").groupBy(
        "column_no", "low", "width", bin_no.alias("bin_no")
    )
    counts = bins.agg(
        count_if("is_reference").alias("n_reference"),
        count_if(~col("is_reference")).alias("n_current"),
    )
    column_window = Window.partitionBy("column_name")
    return restore_column_names(counts, columns).select(
        "column_name",
        "bin_no",
        expr("low + bin_no * width AS bin_start"),
        expr("low + (bin_no + 1) * width AS bin_end"),
        "n_reference",
        "n_current",
        ratio(col("n_reference"), F.sum("n_reference").over(column_window)).alias(
            "reference_share"
        ),
        ratio(col("n_current"), F.sum("n_current").over(column_window)).alias(
            "current_share"
        ),
    )


def _bin_edges(splits: Sequence[float]) -> list[float]:
    """Return edges that give each split point a single-value bin. Zero is added to ensure at least one split."""
    distinct = {0.0, *splits}
    return sorted(
        {-math.inf, math.inf}
        | distinct
        | {math.nextafter(split, math.inf) for split in distinct}
    )


def _max_cdf_gaps(counts: DataFrame, period: str) -> DataFrame:
    """Return the maximum CDF difference per period and column, checking both edges of the period's non-empty bins.

    Each column's window partition holds at most one row per bin and period.
    """
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    column_window = Window.partitionBy("column_name").orderBy("value")
    period_window = Window.partitionBy("column_name", period).orderBy("value")
    reference_count = F.sum(when(col("is_reference"), col("n")).otherwise(0))
    cumulative_counts = (
        counts.withColumns(
            {
                "reference_upto": reference_count.over(column_window),
                "reference_at": reference_count.over(
                    column_window.rangeBetween(Window.currentRow, Window.currentRow)
                ),
                "n_reference": reference_count.over(
                    column_window.rowsBetween(*full_frame)
                ),
            }
        )
        .filter(~col("is_reference"))
        .withColumns(
            {
                "current_upto": F.sum("n").over(period_window),
                "n_current": F.sum("n").over(period_window.rowsBetween(*full_frame)),
            }
        )
    )
    upper_edge_gap = expr(
        "abs(try_divide(reference_upto, n_reference) - try_divide(current_upto, n_current))"
    )
    lower_edge_gap = expr(
        "abs(try_divide(reference_upto - reference_at, n_reference) - try_divide(current_upto - n, n_current))"
    )
    return cumulative_counts.groupBy(
        period, "column_name", "n_reference", "n_current"
    ).agg(F.max(greatest(lower_edge_gap, upper_edge_gap)).alias("ks_statistic"))
