"""Feature encoding: one-hot indicators and feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, count, expr, isnotnull, lit, lower

from clickgrove.functions.names import (
    as_column,
    sanitize_unique_names,
    quoted,
    sanitize_name_values,
)
from clickgrove.operators.ordering import add_row_numbers
from clickgrove.sources.small import collect_bounded

MAX_LEVELS = 1_000


@dataclass(frozen=True)
class OneHotEncoding:
    """A fitted, reusable one-hot encoding of a string column. Null and unseen values encode as all zeros."""

    column: str
    levels: Sequence[str]

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, max_levels: int = MAX_LEVELS
    ) -> OneHotEncoding:
        """Fit on the distinct non-null values in code point order. Raise above ``max_levels`` rather than truncate."""
        levels = collect_bounded(
            df.select(column).dropna().distinct(), max_levels, f"levels of {column}"
        )
        return cls(column, sorted(row[0] for row in levels))

    @property
    def names(self) -> list[str]:
        """One sanitized column name per level. Names that would collide are made unique."""
        return sanitize_unique_names(f"{self.column}_{level}" for level in self.levels)

    def indicators(self) -> dict[str, Column]:
        input_col = as_column(self.column)
        return {
            name: input_col.eqNullSafe(level).cast("int")
            for name, level in zip(self.names, self.levels)
        }

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.indicators())


def level_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Return each level of ``column`` with its index, row count, sanitized column name and a name collision flag."""
    levels = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("n_rows"))
    )
    numbered, _ = add_row_numbers(levels, [column])
    sanitized_name = sanitize_name_values(concat(lit(f"{column}_"), column))
    return numbered.select(
        column,
        (col("row_no") - 1).cast("int").alias("level_no"),
        sanitized_name.alias("column_name"),
        "n_rows",
        (count("*").over(Window.partitionBy(lower(sanitized_name))) > 1).alias(
            "name_clash"
        ),
    )


def feature_array(columns: Sequence[str]) -> Column:
    """Combine ``columns`` into one array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into a ``features`` array, dropping rows where any of them is null or NaN."""
    return df.dropna(subset=[quoted(name) for name in columns]).withColumn(
        "features", feature_array(columns)
    )
