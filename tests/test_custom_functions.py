"""Tests for scalar, batch and grouped user-defined functions (UDFs)."""

import operator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickgrove.operators import custom, groups
from clickgrove.plans import trips
from clickgrove.session import session_settings
from clickgrove.sources.small import SizeLimitError, from_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    records,
    collect_tuples,
)


@pytest.fixture
def amounts(spark):
    """Return a skewed DataFrame with a 900-row hot key, a small group and a null-key group."""
    key_expr = "CASE WHEN id < 900 THEN 'hot' WHEN id < 905 THEN 'small' END AS key"
    return spark.range(0, 1_000, numPartitions=4).selectExpr(
        key_expr, "double(id * id % 37) AS amount"
    )


def test_scalar_and_pandas_udfs_return_same_results(spark):
    df = from_rows(spark, [("a",), (None,)], "word string")
    df = custom.apply_scalar_udf(
        df, "one_by_one", lambda word: word and word.upper(), "word", "string"
    )
    df = custom.apply_pandas_udf(
        df, "at_once", lambda words: words.str.upper(), "word", "string"
    )
    assert collect_tuples(df) == [("a", "A", "A"), (None, None, None)]


def test_iterator_udf_is_initialized_and_evaluated_once(spark):
    def number_batches(batches):
        for batch_no, batch in enumerate(batches):
            yield pa.array([batch_no] * len(batch), pa.int32())

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        numbered_df = custom.apply_iterator_udf(
            spark.range(0, 6, numPartitions=1), "batch_no", number_batches, "id", "int"
        )
        filtered_df = numbered_df.where("batch_no > 0")
        assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
        assert collect_tuples(filtered_df) == [(2, 1), (3, 1), (4, 2), (5, 2)]


def test_map_batches_can_change_row_count(spark):
    def duplicate_odd_ids(batches):
        for batch in batches:
            yield from [batch.filter(pc.equal(pc.bit_wise_and(batch["id"], 1), 1))] * 2

    assert sorted(
        collect_tuples(
            custom.map_batches(spark.range(4), duplicate_odd_ids, "id bigint")
        )
    ) == [(1,), (1,), (3,), (3,)]


def test_transform_groups_passes_full_groups_and_enforces_max_rows(amounts):
    def count_rows(group):
        return pa.table({"n": [len(group)]})

    assert sorted(
        collect_tuples(
            groups.transform_groups(amounts, ["key"], count_rows, "n bigint")
        )
    ) == [(5,), (95,), (900,)]
    with pytest.raises(SizeLimitError, match="900 rows"):
        groups.transform_groups(amounts, ["key"], count_rows, "n bigint", max_rows=100)


def test_sliceable_transform_splits_hot_key_and_provides_group_statistics(amounts):
    def summarize_slice(group_slice):
        return pa.table(
            {
                "key": group_slice["key"][:1],
                "total": group_slice["total"][:1],
                "n": [len(group_slice)],
            }
        )

    sliceable = groups.Sliceable(summarize_slice, {"total": "count(*)"})
    slices_df = groups.transform_groups(
        amounts, ["key"], sliceable, "key string, total bigint, n bigint", max_rows=100
    )
    assert max(row["n"] for row in records(slices_df)) < 150
    group_sizes_df = slices_df.groupBy("key", "total").sum("n")
    assert_same_rows(
        collect_tuples(group_sizes_df),
        [("hot", 900, 900), ("small", 5, 5), (None, 95, 95)],
    )


def test_reduce_groups_aggregates_full_groups_and_enforces_max_rows(amounts):
    spans_df = groups.reduce_groups(
        amounts,
        ["key"],
        "span",
        lambda group: group.max() - group.min(),
        "amount",
        "double",
    )
    assert_same_rows(
        collect_tuples(spans_df),
        collect_tuples(
            amounts.groupBy("key").agg(count("*"), F.max("amount") - F.min("amount"))
        ),
    )
    with pytest.raises(SizeLimitError):
        groups.reduce_groups(
            amounts, ["key"], "span", pd.Series.max, "amount", "double", max_rows=100
        )


MAXIMUM = groups.Mergeable(pd.Series.max, max, float)
MEAN = groups.Mergeable(
    lambda batch: np.array([batch.sum(), len(batch)]),
    operator.add,
    lambda acc: acc[0] / acc[1],
)


@pytest.mark.parametrize(
    ("aggregate", "exact"),
    [(groups.MEDIAN, np.median), (MAXIMUM, np.max), (MEAN, np.mean)],
)
def test_mergeable_aggregate_is_exact_for_oversized_group(
    spark, as_if_large, aggregate, exact
):
    def aggregate_with_size_check(batch, *args):
        assert len(batch) <= 10_000
        return aggregate.partial(batch, *args)

    n_hot = groups.MAX_GROUP_ROWS + 2
    key_expr = (
        f"CASE WHEN id < {n_hot} THEN 'hot' WHEN id = {n_hot} THEN 'void' END AS key"
    )
    amount_expr = (
        f"if(id - {n_hot} IN (0, 1), NULL, double(id * id % 999983)) AS amount"
    )
    df = spark.range(n_hot + 7).selectExpr(key_expr, amount_expr)
    values = np.arange(n_hot + 7.0) ** 2 % 999983
    aggregated_df = groups.reduce_groups(
        df,
        ["key"],
        "x",
        replace(aggregate, partial=aggregate_with_size_check),
        "amount",
        "double",
    )
    expected = [
        ("hot", n_hot, float(exact(values[:n_hot]))),
        ("void", 0, None),
        (None, 5, float(exact(values[-5:]))),
    ]
    assert_same_rows(collect_tuples(aggregated_df), expected)


@pytest.mark.parametrize("function", [pd.Series.max, MAXIMUM])
def test_zone_median_fare_passes_all_fares_to_custom_aggregate(
    spark, medium_dir, function
):
    sql = """
        SELECT pickup_zip, count(fare) AS n_fares, max(fare) AS top
        FROM (SELECT pickup_zip, if(isfinite(fare_amount), fare_amount, NULL) AS fare FROM taxi_trips) GROUP BY 1
    """
    assert_matches_sql(
        trips.zone_median_fare(spark, medium_dir, function, "top"), medium_dir, sql
    )


def test_trip_fare_zscores_passes_full_zip_groups_to_custom_function(spark, small_dir):
    def count_rows(group):
        return pa.table({"pickup_zip": group["pickup_zip"][:1], "n": [len(group)]})

    sql = "SELECT pickup_zip, count(*) AS n FROM taxi_trips WHERE isfinite(fare_amount) GROUP BY 1"
    assert_matches_sql(
        trips.trip_fare_zscores(
            spark, small_dir, count_rows, "pickup_zip int, n bigint"
        ),
        small_dir,
        sql,
    )
