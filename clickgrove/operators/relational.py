"""Generic DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, get, lit, row_number

from clickgrove.functions.names import sanitize_unique_names, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed value, and block predicate pushdown on it.

    Spark pushes down a filter on a derived column by inlining its expression, which evaluates it again. It cannot
    do that through a generator, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, explode(array(expr)))


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered by ``rank_no``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per input partition.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Values from different rows are never mixed."""
    return top_per_key(df, keys, order_by, 1).drop("rank_no")


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    data_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, a zero-based ``column_no`` and ``value``.

    Grouping by index is much faster than by name, so aggregate first and call ``restore_column_names`` afterwards.
    """
    values_sql = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in columns)
    return df.selectExpr(
        *map(quoted, id_columns),
        f"posexplode(array({values_sql})) AS (column_no, value)",
    )


def restore_column_names(melted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``column_no`` index produced by ``melt`` with ``column_name``."""
    with_names = melted.withColumn("column_no", get(lit(list(columns)), "column_no"))
    return with_names.withColumnRenamed("column_no", "column_name")


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Make column names unique and valid in any table format."""
    return df.toDF(*sanitize_unique_names(df.columns))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stored input ahead of expensive per-row work if it has fewer partitions than there are cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores)


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Like ``spread``, but always shuffle. Use for skewed partitions, such as time-ordered data filtered by date."""
    return df.repartition(
        max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
    )
