"""Tests that results are unchanged after executor loss, despite relying on range partitions, salts and row numbers."""

import pytest

from clickgrove.plans import (
    biopsies,
    clickstream,
    experiments,
    monitoring,
    sales,
    trips,
)
from tests.support import assert_same_rows, collect_tuples


def simulate_executor_loss(spark):
    """Drop all cached blocks and every second map task's shuffle output. Return the number of outputs dropped."""
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffles = tracker.shuffleStatuses().iterator()
    n_lost = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        status = shuffle._2()
        n_before = status.numAvailableMapOutputs()
        for map_index in range(0, len(status.mapStatuses()), 2):
            status.removeMapOutput(map_index, block_manager_id)
        n_lost += n_before - status.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return n_lost


@pytest.mark.parametrize(
    "job",
    [
        clickstream.sessionize_clicks,
        experiments.search_history,
        monitoring.performance_shift,
        sales.sales_with_customer_features,
        biopsies.biopsy_inputs_payloads,
        trips.trip_fare_zscores,
    ],
)
def test_partial_recomputation_returns_same_rows(spark, awkward_dir, as_if_large, job):
    result_df = job(spark, awkward_dir)
    rows_before = collect_tuples(result_df)
    assert simulate_executor_loss(spark) > 0
    assert_same_rows(collect_tuples(result_df), rows_before)
