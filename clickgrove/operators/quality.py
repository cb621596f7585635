"""Data quality profiles: missing values, quartiles and outliers beyond Tukey's fences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    to_json,
    try_sum,
    when,
)
from pyspark.sql.types import StructField

from clickgrove.functions.names import as_column
from clickgrove.functions.numbers import FLOAT_TOLERANCE, finite_or_null, is_finite
from clickgrove.operators.joins import join_group_aggregates
from clickgrove.operators.ordering import accumulate
from clickgrove.operators.relational import melt, restore_column_names

IQR_MULTIPLIER = 1.5

_VALUE_KINDS = {
    **dict.fromkeys(["byte", "short", "integer", "long"], "integer"),
    **dict.fromkeys(["string", "varchar", "char"], "text"),
    "timestamp_ntz": "timestamp",
}


def exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, non-finite and finite counts, exact quartiles, and low and high outlier counts per column.

    Quartiles are derived from cumulative counts of distinct values, so no task holds an entire column.
    """
    counts = (
        melt(df, [], columns)
        .groupBy("column_no", "value")
        .agg(count("*").alias("n_cells"), count_if(is_finite("value")).alias("n"))
    )
    ranked = accumulate(
        restore_column_names(counts, columns), ["column_name"], ["value"], sums=["n"]
    )
    quartiles = ranked.groupBy("column_name").agg(
        _quantile(0.25).alias("q1"), _quantile(0.75).alias("q3")
    )
    is_low, is_high = _outlier_conditions(col("value"), col("q1"), col("q3"))

    def sum_if(count_column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(count_column)).otherwise(0))

    # Safe to broadcast: the quartiles have one row per profiled column.
    grouped = ranked.join(broadcast(quartiles), "column_name").groupBy("column_name")
    return grouped.agg(
        sum_if("n_cells", isnull("value")).alias("n_null"),
        sum_if("n_cells", ~is_finite("value")).alias("n_not_finite"),
        F.sum("n").alias("n_values"),
        F.max("q1").alias("q1"),
        F.max("q3").alias("q3"),
        sum_if("n", is_low).alias("n_low"),
        sum_if("n", is_high).alias("n_high"),
    )


def approximate_profile(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    max_rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact counts, approximate quartiles, and the exact outlier count they imply, per group and column."""
    values = df.select(
        *by, *(finite_or_null(name).cast("double").alias(name) for name in columns)
    )
    accuracy = round(4 / max_rank_error)
    sketches = [
        percentile_approx(name, [0.25, 0.5, 0.75], accuracy).alias(f"_{name}_quartiles")
        for name in columns
    ]
    with_quartiles = join_group_aggregates(
        values, values.groupBy(*by).agg(*sketches), by
    )

    def profile_column(name: str) -> Column:
        q1, median, q3 = (col(f"_{name}_quartiles")[position] for position in range(3))
        is_low, is_high = _outlier_conditions(col(name), q1, q3)
        return struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("n_missing"),
            count(name).alias("n_values"),
            F.max(q1).alias("q1"),
            F.max(median).alias("median"),
            F.max(q3).alias("q3"),
            count_if(is_low | is_high).alias("n_outliers"),
        )

    profiles = with_quartiles.groupBy(*by).agg(
        array(*map(profile_column, columns)).alias("profiles")
    )
    return profiles.select(*by, inline("profiles"))


def text_completeness(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute null, empty and non-empty counts and the fill rate for each group and string column."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("n_null"),
            count_if(col(name) == "").alias("n_empty"),
            count_if(col(name) != "").alias("n_filled"),
        )
        for name in columns
    ]
    per_column = (
        df.groupBy(*by)
        .agg(array(*counts).alias("counts"))
        .select(*by, inline("counts"))
    )
    return per_column.withColumn(
        "filled_share", expr("try_divide(n_filled, n_null + n_empty + n_filled)")
    )


def _quantile(quantile_level: float) -> Column:
    """Return the linearly interpolated quantile as an aggregate over distinct values and their cumulative counts."""

    def get_value_at(position: Column) -> Column:
        contains_position = (col("n_before") <= position) & (
            position < col("n_before") + col("n")
        )
        return F.max(when(contains_position, col("value")))

    position = quantile_level * (col("n_total") - 1)
    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def _outlier_conditions(value: Column, q1: Column, q3: Column) -> tuple[Column, Column]:
    margin = IQR_MULTIPLIER * (q3 - q1)
    return value < q1 - margin - FLOAT_TOLERANCE, value > q3 + margin + FLOAT_TOLERANCE


def column_profile(df: DataFrame) -> DataFrame:
    """Profile every column in a single scan: type category, exact counts and, for integers, the sum as ``total``."""

    def profile_field(field: StructField) -> Column:
        value = as_column(field.name)
        kind = _VALUE_KINDS.get(field.dataType.typeName(), field.dataType.typeName())
        comparable = (
            to_json(struct(value)) if "map<" in field.dataType.simpleString() else value
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(kind).alias("value_kind"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_null"),
            count_distinct(when(value.isNotNull(), comparable)).alias("n_distinct"),
            (try_sum(value) if kind == "integer" else lit(None))
            .cast("bigint")
            .alias("total"),
        )

    return df.agg(array(*map(profile_field, df.schema)).alias("columns")).select(
        inline("columns")
    )
