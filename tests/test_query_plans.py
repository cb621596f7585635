"""Tests that physical plans have the properties needed to scale to large inputs."""

import re

import pytest

from clickgrove.operators.clicks import TEXT_COLUMNS
from clickgrove.operators.sales import with_running_total
from clickgrove.operators.sessions import session_features
from clickgrove.plans import (
    biopsies,
    clickstream,
    explanations,
    flowers,
    ingest,
    monitoring,
    sales,
    trips,
)
from clickgrove.session import session_settings
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, small_dir, as_if_large):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda job: get_physical_plan(job(spark, small_dir))


@pytest.mark.parametrize(
    ("job", "filters"),
    [
        (
            trips.trip_categories,
            [
                "In(pickup_zip",
                "GreaterThan(fare_amount",
                "LessThan(tpep_pickup_datetime",
            ],
        ),
        (
            trips.zone_summary_views,
            [
                "In(pickup_zip, [10001,10002,10003]",
                "In(pickup_zip, [10004,10005,10006]",
            ],
        ),
        (trips.zone_extracts_union, ["Or(In(pickup_zip"]),
        (ingest.readings_above_threshold, ["GreaterThan(value,25.0)"]),
        (monitoring.performance_shift, ["EqualTo(snapshot_name,current)"]),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, filters):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: (.*?), ReadSchema", plan_of(job))
    )
    assert all(predicate in pushed_filters for predicate in filters)


def test_columns_are_pruned_and_timestamps_are_parsed_once(plan_of):
    plan = plan_of(clickstream.session_gap_sensitivity)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        read_schema == "profile_name:string,navigation_level:string,click_utc_ts:string"
    )
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "job",
    [
        trips.trip_area_join,
        trips.zone_extracts_union,
        sales.sales_random_split,
        flowers.flower_holdout_split,
        biopsies.biopsy_stratified_split,
        biopsies.biopsy_registered_scores,
    ],
)
def test_large_table_is_not_shuffled(plan_of, job):
    assert not re.search(r"\bExchange", plan_of(job))


def test_attribution_waterfall_evaluates_udf_once_and_uses_no_window(plan_of):
    plan = plan_of(explanations.attribution_waterfall)
    assert (plan.count("ArrowEvalPython"), plan.count("Window")) == (1, 0)


@pytest.mark.parametrize(
    "job",
    [
        clickstream.sessionize_clicks,
        clickstream.session_targets,
        clickstream.session_temporal_split,
        sales.sales_running_total,
        monitoring.precision_recall_curve,
        monitoring.weekly_dataset_drift,
        biopsies.biopsy_data_quality,
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(plan_of, job):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin", plan_of(job)
    )


def make_skewed_table(spark, *exprs):
    """Select ``exprs`` from skewed data where ``n`` is 0 in a third of the rows and unique in the rest."""
    skewed_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS n"
    )
    return skewed_df.selectExpr(*exprs)


def features_of_a_burst(spark):
    text_exprs = [f"string(n) AS {name}" for name in TEXT_COLUMNS]
    return session_features(
        make_skewed_table(spark, *text_exprs, "timestamp_seconds(n) AS click_ts")
    )


def running_totals_of_a_burst(spark):
    return with_running_total(
        make_skewed_table(
            spark, "n AS product_id", "timestamp_seconds(n) AS event_ts", "1 AS amount"
        )
    )


@pytest.mark.parametrize(
    "make_result", [features_of_a_burst, running_totals_of_a_burst]
)
def test_aqe_splits_skewed_join_partitions(spark, make_result):
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with session_settings(spark, scaled_down_conf):
        result_df = make_result(spark)
        result_df.toArrow()
        assert "SortMergeJoin(skew=true)" in get_physical_plan(result_df)
