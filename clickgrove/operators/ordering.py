"""Exact row numbers and running totals over groups of any size.

A window function sorts each group in a single task. These helpers instead split the data into balanced range
partitions, process each independently, and propagate only per-range aggregates to later ranges as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from clickgrove.operators.joins import join_null_safe
from clickgrove.sources.scratch import materialize

RANGE_COLUMN = "_range"

_SOURCE_PARTITION_COLUMN = "_origin"
_POSITION_COLUMN = "_position"


def preceding_rows_window(
    by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def assign_range_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the ascending partition ID as ``RANGE_COLUMN``.

    Ties are broken by source partition ID, so even duplicate rows spread across ranges.
    Range boundaries are sampled, so materialize the result before using it more than once.
    """
    partitioned = df.withColumn(
        _SOURCE_PARTITION_COLUMN, spark_partition_id()
    ).repartitionByRange(*order_by, _SOURCE_PARTITION_COLUMN)
    return partitioned.withColumn(RANGE_COLUMN, spark_partition_id()).drop(
        _SOURCE_PARTITION_COLUMN
    )


def join_range_offsets(
    partitioned: DataFrame, offsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join offsets from earlier ranges to materialized ranges, ready for a window over ``RANGE_COLUMN`` and ``by``.

    ``offsets`` is broadcast, so it must contain only groups that span multiple ranges: at most two rows per range.
    Repartitioning by ID gives each range its own task, whereas hash partitioning would put some in the same task.
    """
    n_ranges = max(partitioned.rdd.getNumPartitions(), 1)
    if n_ranges == 1:
        offsets = offsets.filter(lit(False))
    return join_null_safe(
        partitioned.repartitionById(n_ranges, RANGE_COLUMN),
        broadcast(offsets),
        [RANGE_COLUMN, *by],
        "left",
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a consecutive, 1-based ``row_no`` and return the DataFrame with its row count."""
    sorted_df = assign_range_ids(df, order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        sorted_df.withColumn(_POSITION_COLUMN, monotonically_increasing_id())
    )
    # Safe to collect: one row per shuffle partition, regardless of input size.
    range_stats = (
        partitioned.groupBy(RANGE_COLUMN)
        .agg(count("*"), F.min(_POSITION_COLUMN))
        .collect()
    )
    offsets = [0] * (max((row[RANGE_COLUMN] for row in range_stats), default=0) + 1)
    n_rows = 0
    for range_id, size, first_position in sorted(range_stats):
        offsets[range_id] = n_rows + 1 - first_position
        n_rows += size
    row_no = expr(
        f"{_POSITION_COLUMN} + array({', '.join(f'{offset}L' for offset in offsets)})[{RANGE_COLUMN}]"
    )
    return (
        partitioned.withColumn("row_no", row_no).drop(RANGE_COLUMN, _POSITION_COLUMN),
        n_rows,
    )


def accumulate(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group. Null keys form their own group.

    For each column ``c`` in ``sums``, add ``c_before`` (sum of preceding rows) and ``c_total`` (group total),
    ignoring nulls. For each column ``c`` in ``maxima``, add ``c_before`` (maximum preceding value, or null if
    there is none). Ties in ``order_by`` are broken arbitrarily.
    """
    partitioned = materialize(assign_range_ids(df, [*by, *order_by]))
    preceding_window = preceding_rows_window([RANGE_COLUMN, *by], order_by)
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {}
    for name in sums:
        new_columns[f"{name}_before"] = _add_null_safe(
            F.sum(name).over(preceding_window), col(f"_carried_{name}")
        )
        new_columns[f"{name}_total"] = coalesce(
            f"_total_{name}", F.sum(name).over(full_window), lit(0)
        )
    for name in maxima:
        new_columns[f"{name}_before"] = greatest(
            F.max(name).over(preceding_window), f"_carried_{name}"
        )
    joined = join_range_offsets(
        partitioned, _compute_range_offsets(partitioned, by, sums, maxima), by
    )
    return joined.withColumns(new_columns).select(*df.columns, *new_columns)


def _compute_range_offsets(
    partitioned: DataFrame,
    by: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Compute per-range offsets and group totals for groups that span multiple ranges.

    Only a range's first and last groups can cross its boundaries, so there are at most two rows per range.
    """
    per_range = partitioned.groupBy(RANGE_COLUMN, *by).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    preceding_window = preceding_rows_window(by, [RANGE_COLUMN])
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = per_range.select(
        RANGE_COLUMN,
        *by,
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in sums
        ),
        *(F.sum(name).over(full_window).alias(f"_total_{name}") for name in sums),
        *(
            F.max(name).over(preceding_window).alias(f"_carried_{name}")
            for name in maxima
        ),
        count("*").over(full_window).alias("_n_ranges"),
    )
    return offsets.filter(col("_n_ranges") > 1)


def _add_null_safe(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))
