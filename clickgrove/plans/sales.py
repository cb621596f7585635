"""Batch jobs for sales events and customer features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from clickgrove.operators import merging, sales
from clickgrove.operators.joins import join_skewed
from clickgrove.operators.splits import split_at_random
from clickgrove.session import SHUFFLE_PARTITIONS
from clickgrove.sources.tables import read_table
from clickgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

SEED = 42
TRAIN_SHARE = 0.7

# Each customer row is under 500 bytes because its string column has a maximum length.
MAX_HASHED_ROWS_PER_PARTITION = 500_000

CUSTOMER_TABLE = "customer_features"
CUSTOMER_SCHEMA = merging.FeatureSchema(
    "customer_id bigint, feat1 bigint, feat2 string",
    key="customer_id",
    max_lengths={"feat2": 100},
)


def sale_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered sales events, keeping one record per sale."""
    return sales.deduplicate_sales(read_table(spark, data_dir, "sale_events"))


def sales_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running sales total per product, ordered by event time."""
    events_df = read_table(spark, data_dir, "sale_events")
    return sales.with_running_total(
        events_df.select("event_id", "event_ts", "product_id", "amount")
    )


def sales_trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill sales totals per minute and product, and label whether each increased from the previous window."""
    return sales.trend_labels(
        sales.windowed_sales(read_table(spark, data_dir, "sale_events"))
    )


def sales_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split sales 70/30, keeping records with the same ``event_id`` in the same split."""
    return split_at_random(
        read_table(spark, data_dir, "sale_events"), ["event_id"], TRAIN_SHARE, SEED
    )


def customer_feature_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each batch into the customer table, rejecting and logging batches that violate its constraints."""
    table = merging.FeatureTable(
        Workspace(spark, work_dir), CUSTOMER_TABLE, CUSTOMER_SCHEMA
    )
    for batch_no, violations in table.merge_batches(
        read_table(spark, data_dir, "customer_feature_writes")
    ).items():
        log.warning("Refused batch %d: %s", batch_no, violations)
    return table.stored.publish()


def feature_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch against the customer table's constraints and count the rows it would insert or update."""
    return merging.preview_merges(
        read_table(spark, data_dir, "customer_feature_writes"), CUSTOMER_SCHEMA
    )


def sales_with_customer_features(
    spark: SparkSession, data_dir: str, strategy: str | None = None
) -> DataFrame:
    """Left join sales to the latest customer features, using the 'merge' or 'shuffle_hash' strategy.

    Defaults to a shuffle hash join to avoid sorting the sales, or a sort-merge join if a feature partition
    may be too large to hash.
    """
    events_df = read_table(spark, data_dir, "sale_events").drop("arrived_at")
    updates_df = read_table(spark, data_dir, "customer_feature_writes")
    if strategy is None:
        fits_in_memory = updates_df.count() <= MAX_HASHED_ROWS_PER_PARTITION * int(
            spark.conf.get(SHUFFLE_PARTITIONS)
        )
        strategy = "shuffle_hash" if fits_in_memory else "merge"
    features_df = merging.merged_features(updates_df, CUSTOMER_SCHEMA)
    joined_df = join_skewed(
        events_df, features_df, "user_id", "customer_id", "left", strategy
    )
    return joined_df.select(
        *events_df.columns,
        isnotnull("customer_id").alias("has_features"),
        "feat1",
        "feat2",
    )
