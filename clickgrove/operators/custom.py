"""Apply scalar and vectorized Python UDFs to DataFrames. Data is transferred to Python in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, pandas_udf, udf

from clickgrove.session import ship_package


def apply_scalar_udf(
    df: DataFrame, name: str, func: Callable, column: Column | str, return_type: str
) -> DataFrame:
    """Add column ``name`` by applying ``func`` to each value of ``column``. Nulls are passed as None."""
    ship_package(df.sparkSession)
    return df.withColumn(name, udf(func, return_type, useArrow=True)(column))


def apply_pandas_udf(
    df: DataFrame,
    name: str,
    func: Callable[[pd.Series], pd.Series],
    column: Column | str,
    return_type: str,
) -> DataFrame:
    """Add column ``name`` by applying ``func`` to ``column`` as a Series-to-Series pandas UDF."""

    def process_batch(values: pd.Series) -> pd.Series:
        return func(values)

    ship_package(df.sparkSession)
    return df.withColumn(name, pandas_udf(process_batch, return_type)(column))


def apply_iterator_udf(
    df: DataFrame,
    name: str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    column: Column | str,
    return_type: str,
) -> DataFrame:
    """Add column ``name`` by applying ``func`` to an iterator of batches, so its setup runs once per partition.

    These UDFs are expensive, so they are marked nondeterministic to stop Spark re-evaluating them for later filters.
    """

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter(func(batches))

    ship_package(df.sparkSession)
    return df.withColumn(
        name, arrow_udf(process_partition, return_type).asNondeterministic()(column)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Transform the Arrow record batches of ``df`` with ``func``, which may change the row count."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
