"""Apply user-defined Python functions to each group of a DataFrame.

A plain function loads its entire group into one worker, so groups larger than ``max_rows`` are rejected. To process
groups of any size, pass a ``Sliceable`` or a ``Mergeable``, which defines how to split the work. No rows are skipped.
"""

from __future__ import annotations

import operator
import pickle
import statistics
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    isnotnull,
    pandas_udf,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickgrove.operators.joins import join_group_aggregates
from clickgrove.operators.ordering import accumulate
from clickgrove.session import ship_package
from clickgrove.sources.small import SizeLimitError

MAX_GROUP_ROWS = 1_000_000

# Maximum number of tasks that pre-merge a group's partial states before the final merge.
_MERGE_BRANCHES = 1_024

_GROUP_SIZE_COLUMN = "_group_size"
_SLICE_COLUMN = "_slice"
_STATE_COLUMN = "_state"


@dataclass(frozen=True)
class Sliceable:
    """A transform that depends on the full group only through the aggregates in ``statistics``.

    ``statistics`` maps names to SQL aggregates. Spark adds them as columns, then calls ``function`` on each slice.
    """

    function: Callable[[pa.Table], pa.Table]
    statistics: Mapping[str, str]


@dataclass(frozen=True)
class Mergeable:
    """An aggregate where ``partial`` builds a state, ``merge`` combines any two, and ``finish`` returns the result.

    ``partial`` receives a Series. If ``ranked`` is set, its index holds each value's 0-based rank in the group, and the
    group's value count is passed as a second argument. This requires a sort but keeps state small for order statistics.
    """

    partial: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    ranked: bool = False


def _middle_values(values: pd.Series, n_values: int) -> list[float]:
    return values[values.index.isin([(n_values - 1) // 2, n_values // 2])].tolist()


MEDIAN = Mergeable(_middle_values, operator.add, statistics.mean, ranked=True)


def transform_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table] | Sliceable,
    schema: str,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``function`` to each group. A ``Sliceable`` receives slices of up to roughly ``max_rows`` rows."""
    result_schema = to_arrow_schema(StructType.fromDDL(schema))
    transform = function.function if isinstance(function, Sliceable) else function

    def apply_transform(group: pa.Table) -> pa.Table:
        result = transform(
            group.select([name for name in group.column_names if name != _SLICE_COLUMN])
        )
        return result.select(result_schema.names).cast(result_schema)

    ship_package(df.sparkSession)
    if not isinstance(function, Sliceable):
        _require_small_groups(df, keys, max_rows)
        return df.groupBy(*keys).applyInArrow(apply_transform, schema)

    aggregates = [
        expr(sql).alias(name)
        for name, sql in {**function.statistics, _GROUP_SIZE_COLUMN: "count(*)"}.items()
    ]
    with_stats = join_group_aggregates(df, df.groupBy(*keys).agg(*aggregates), keys)
    slice_id = pmod(
        xxhash64(spark_partition_id(), *df.columns),
        ceil(col(_GROUP_SIZE_COLUMN) / max_rows),
    )
    slices = (
        with_stats.withColumn(_SLICE_COLUMN, slice_id)
        .drop(_GROUP_SIZE_COLUMN)
        .groupBy(*keys, _SLICE_COLUMN)
    )
    return slices.applyInArrow(apply_transform, schema)


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    output_column: str,
    function: Callable[[pd.Series], Any] | Mergeable,
    input_column: str,
    result_type: str,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Aggregate each group's non-null ``input_column`` values into ``output_column`` and count them as ``n_values``.

    The result is null for groups with only null values. ``max_rows`` applies only to plain functions.
    """
    ship_package(df.sparkSession)
    if isinstance(function, Mergeable):
        return _merge_states(
            _partial_states(df, keys, function, input_column),
            keys,
            output_column,
            function,
            result_type,
        )

    def count_non_null(values: pd.Series) -> int:
        return values.count()

    def aggregate_group(values: pd.Series) -> Any:
        return function(values.dropna()) if values.count() else None

    _require_small_groups(df, keys, max_rows)
    n_values = pandas_udf(count_non_null, "bigint")(input_column).alias("n_values")
    return df.groupBy(*keys).agg(
        n_values,
        pandas_udf(aggregate_group, result_type)(input_column).alias(output_column),
    )


def _partial_states(
    df: DataFrame, keys: Sequence[str], aggregate: Mergeable, input_column: str
) -> DataFrame:
    """Compute ``n_values`` and a pickled partial state for each group in each Arrow batch."""
    values = df.select(*keys, col(input_column).alias("_value"))
    if aggregate.ranked:
        values = accumulate(
            values.withColumn("_n", isnotnull("_value").cast("int")),
            keys,
            ["_value"],
            ["_n"],
        )
    list_aggs = [(name, "list") for name in values.columns if name not in keys]

    def compute_state(groups: pa.Table, group_idx: int) -> bytes | None:
        group_values = groups["_value_list"][group_idx].values
        non_null = group_values.drop_null().to_pandas()
        extra_args = ()
        if aggregate.ranked:
            non_null.index = (
                groups["_n_before_list"][group_idx]
                .values.filter(group_values.is_valid())
                .to_numpy()
            )
            extra_args = (groups["_n_total_list"][group_idx][0].as_py(),)
        return (
            cloudpickle.dumps(aggregate.partial(non_null, *extra_args))
            if len(non_null)
            else None
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([*list_aggs, ("_value", "count")])
            )
            states = pa.array(
                [compute_state(groups, group_idx) for group_idx in range(len(groups))],
                pa.binary(),
            )
            counts = groups.select(keys).append_column(
                "n_values", groups["_value_count"]
            )
            yield from counts.append_column(_STATE_COLUMN, states).to_batches()

    schema = (
        StructType(df.select(*keys).schema.fields[:])
        .add("n_values", "long")
        .add(_STATE_COLUMN, "binary")
    )
    return values.mapInArrow(aggregate_batches, schema)


def _merge_states(
    states: DataFrame,
    keys: Sequence[str],
    output_column: str,
    aggregate: Mergeable,
    result_type: str,
) -> DataFrame:
    def sum_counts(counts: pd.Series) -> int:
        return counts.sum()

    def make_merge_fn(finalize: Callable[[Any], Any]) -> Callable:
        def merge(pickled: pd.Series) -> Any:
            return (
                finalize(reduce(aggregate.merge, map(pickle.loads, pickled.dropna())))
                if pickled.count()
                else None
            )

        return merge

    n_values = pandas_udf(sum_counts, "bigint")("n_values").alias("n_values")
    branches = states.withColumn(
        _SLICE_COLUMN, spark_partition_id() % _MERGE_BRANCHES
    ).groupBy(*keys, _SLICE_COLUMN)
    merged = branches.agg(
        n_values,
        pandas_udf(make_merge_fn(cloudpickle.dumps), "binary")(_STATE_COLUMN).alias(
            _STATE_COLUMN
        ),
    )
    result = pandas_udf(make_merge_fn(aggregate.finish), result_type)(
        _STATE_COLUMN
    ).alias(output_column)
    return merged.groupBy(*keys).agg(n_values, result)


def _require_small_groups(df: DataFrame, keys: Sequence[str], max_rows: int) -> None:
    largest_size = (
        df.groupBy(*keys)
        .agg(count("*").alias(_GROUP_SIZE_COLUMN))
        .agg(F.max(_GROUP_SIZE_COLUMN))
        .first()[0]
        or 0
    )
    if largest_size > max_rows:
        raise SizeLimitError(
            f"A group has {largest_size:,} rows, over {max_rows:,}. Pass a Sliceable or Mergeable function."
        )
