"""Streaming sales operators with bounded state.

Late events are filtered on their own ``arrived_at`` before the watermark is applied. The watermark therefore only
evicts state and never drops rows, so results do not depend on micro-batch boundaries. Future-dated events from
producers with clock skew are also filtered out, since a single one would advance the watermark prematurely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, timestamp_seconds

from clickgrove.functions.times import MINUTE, minutes, period_index
from clickgrove.operators.joins import HotKeys
from clickgrove.operators.sales import windowed_sales

LATENESS_MINUTES = 10
FOLLOW_UP_MINUTES = 5


def sales_from_counter(counters: DataFrame) -> DataFrame:
    """Generate sales (10 users, 5 products, amounts up to 100) from a stream of ``event_ts`` and ``counter``."""
    return counters.selectExpr(
        "event_ts",
        "counter",
        "int(counter % 10) AS user_id",
        "int(counter % 5) AS product_id",
        "counter % 100 + 1 AS amount",
    )


def closed_windows(
    sales: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Aggregate sales by minute and product. Each window is appended once, after the watermark passes it."""
    window_end = timestamp_seconds((period_index("event_ts", MINUTE) + 1) * MINUTE)
    on_time_df = sales.filter(_arrived_within(window_end, lateness_minutes))
    return windowed_sales(
        on_time_df.withWatermark("event_ts", f"{lateness_minutes} minutes")
    )


def join_activity_to_sales(
    activity: DataFrame,
    sales: DataFrame,
    activity_hot_keys: HotKeys,
    sales_hot_keys: HotKeys,
    window_minutes: int = FOLLOW_UP_MINUTES,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Join each activity record to the same user's sales within ``window_minutes`` after its ``activity_ts``.

    Spark compares each row with all rows in state that share its join key. To limit comparisons, the key includes
    a time bucket as long as the join window and a salt for each side's hot users. The window and hot keys must not
    change for the lifetime of a checkpoint.
    """
    bucket_seconds = window_minutes * MINUTE
    first_bucket = period_index("activity_ts", bucket_seconds)
    # Add one second to each watermark delay, because Spark treats a row exactly at the watermark as late.
    salted_activity_df = (
        activity.withWatermark("activity_ts", "1 second")
        .withColumn("_slot", explode(array(first_bucket, first_bucket + 1)))
        .withColumn(
            "_record_salt", activity_hot_keys.salt("user_id", *activity.columns)
        )
        .withColumn("_for_sale_salt", sales_hot_keys.every_salt("user_id"))
    )
    salted_sales_df = (
        sales.filter(_arrived_within(col("event_ts"), lateness_minutes))
        .withWatermark("event_ts", f"{lateness_minutes} minutes 1 second")
        .select(
            col("user_id").alias("_buyer"),
            period_index("event_ts", bucket_seconds).alias("_sale_slot"),
            sales_hot_keys.salt("user_id", "event_id", "arrived_at").alias(
                "_sale_salt"
            ),
            activity_hot_keys.every_salt("user_id").alias("_for_record_salt"),
            "event_id",
            "event_ts",
            "amount",
        )
    )
    join_condition = expr(
        "user_id = _buyer AND _slot = _sale_slot AND _record_salt = _for_record_salt AND _for_sale_salt = _sale_salt "
        f"AND event_ts >= activity_ts AND event_ts <= activity_ts + INTERVAL {window_minutes:d} MINUTES"
    )
    return salted_activity_df.join(salted_sales_df, join_condition).select(
        *activity.columns, "event_id", "event_ts", "amount"
    )


def _arrived_within(start: Column, lateness_minutes: int) -> Column:
    """Match events that arrived at or after a non-null ``event_ts`` and before ``start`` plus the allowed lateness."""
    arrived_at = col("arrived_at")
    return (col("event_ts") <= arrived_at) & (
        arrived_at < start + minutes(lateness_minutes)
    )
