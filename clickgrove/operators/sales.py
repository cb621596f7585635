"""Operators on the sales event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, expr, isnotnull, lag, window

from clickgrove.operators.joins import join_null_safe
from clickgrove.operators.ordering import accumulate
from clickgrove.operators.relational import first_per_key

WINDOW_KEY = ("window_start", "product_id")
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, product_id bigint, total_sales bigint"


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep the earliest arrival per ``event_id``, breaking ties by the smallest values to stay deterministic."""
    tie_breakers = [
        asc_nulls_last(name) for name in ("event_ts", "user_id", "product_id", "amount")
    ]
    return first_per_key(sales, ["event_id"], ["arrived_at", *tie_breakers])


def windowed_sales(sales: DataFrame, window_duration: str = "1 minute") -> DataFrame:
    """Compute ``n_events`` and ``total_sales`` per product and tumbling event-time window, in batch or streaming."""
    windows = sales.groupBy(window("event_ts", window_duration), "product_id").agg(
        count("*").alias("n_events"), F.sum("amount").alias("total_sales")
    )
    return windows.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "product_id",
        "n_events",
        "total_sales",
    )


def trend_labels(windows: DataFrame) -> DataFrame:
    """Label a window 1 if its total exceeds that of the product's previous window with sales, otherwise 0.

    A product has at most one row per minute, so the window partition stays small even for a hot product.
    """
    prev_total = lag("total_sales").over(
        Window.partitionBy("product_id").orderBy("window_start")
    )
    with_prev_total = windows.select(
        *WINDOW_KEY, "total_sales", prev_total.alias("prev_total_sales")
    )
    return with_prev_total.withColumn(
        "label", expr("if(total_sales > prev_total_sales, 1, 0)")
    )


def with_running_total(sales: DataFrame) -> DataFrame:
    """Add the product's ``running_total`` up to and including each sale's timestamp; null until its first amount.

    Totals are computed per distinct timestamp and joined back, so sales with the same timestamp get the same total.
    """
    keys = ["product_id", "event_ts"]
    valid_sales = sales.filter(isnotnull("event_ts"))
    totals = (
        valid_sales.groupBy(*keys)
        .agg(F.sum("amount").alias("sold"))
        .withColumn("has_amount", isnotnull("sold"))
    )
    cumulative = accumulate(
        totals, ["product_id"], ["event_ts"], sums=["sold"], maxima=["has_amount"]
    )
    running_total = expr(
        "if(has_amount OR has_amount_before, sold_before + coalesce(sold, 0), NULL)"
    )
    return join_null_safe(
        valid_sales,
        cumulative.select(*keys, running_total.alias("running_total")),
        keys,
    )
