"""Clean and aggregate raw clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    nullif,
    upper,
    when,
)

from clickgrove.functions.times import parse_timestamp, utc_month
from clickgrove.operators.relational import with_column_no_pushdown

TEXT_COLUMNS = ("profile_name", "source", "navigation_level", "webpage_url")

# 2**14 registers per sketch: a standard error of 0.8% in 8 KB.
_SKETCH_LOG_SIZE = 14


def parse_clicks(raw_df: DataFrame) -> DataFrame:
    """Add ``click_ts`` (null for invalid timestamps) and convert empty strings to null, matching CSV behaviour."""
    text_columns = {name: nullif(name, lit("")) for name in TEXT_COLUMNS}
    return with_column_no_pushdown(
        raw_df, "click_ts", parse_timestamp("click_utc_ts")
    ).withColumns(text_columns)


def clean_clicks(
    raw_df: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Return the clicks with a valid timestamp, dropping the referrer column.

    If given, ``observation`` records ``n_dropped`` during the first action on the result, without an extra scan.
    """
    clicks = parse_clicks(raw_df).select(*TEXT_COLUMNS, "click_ts")
    if observation is not None:
        clicks = clicks.observe(
            observation, count_if(isnull("click_ts")).alias("n_dropped")
        )
    return clicks.filter(isnotnull("click_ts"))


def count_invalid_times(raw_df: DataFrame) -> int:
    """Count the clicks that cleaning drops for an invalid timestamp. Only the timestamp column is read."""
    return raw_df.filter(parse_timestamp("click_utc_ts").isNull()).count()


def audit_exports(raw_df: DataFrame) -> DataFrame:
    """Count total, invalid and valid rows per export, with the distinct profiles and time range of the valid rows."""
    is_valid = isnotnull("click_ts")
    return (
        parse_clicks(raw_df)
        .groupBy("export_no")
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_valid).alias("n_invalid_time"),
            count("click_ts").alias("n_kept"),
            count_distinct(when(is_valid, col("profile_name"))).alias("n_profiles"),
            F.min("click_ts").alias("first_click"),
            F.max("click_ts").alias("last_click"),
        )
    )


def summarize_profiles(clicks: DataFrame) -> DataFrame:
    """Return each profile's uppercase name, click count, exact distinct action and URL counts, and time range."""
    return clicks.groupBy("profile_name").agg(
        upper("profile_name").alias("profile_upper"),
        count("*").alias("n_clicks"),
        count_distinct("navigation_level").alias("n_distinct_actions"),
        count_distinct("webpage_url").alias("n_distinct_urls"),
        F.min("click_ts").alias("first_click"),
        F.max("click_ts").alias("last_click"),
    )


def monthly_action_reach(clicks: DataFrame) -> DataFrame:
    """Return exact click counts and HyperLogLog estimates of distinct profiles and URLs per month and action."""
    return clicks.groupBy(
        utc_month("click_ts").alias("month_start"), "navigation_level"
    ).agg(
        count("*").alias("n_clicks"),
        hll_sketch_estimate(hll_sketch_agg("profile_name", _SKETCH_LOG_SIZE)).alias(
            "approx_profiles"
        ),
        hll_sketch_estimate(hll_sketch_agg("webpage_url", _SKETCH_LOG_SIZE)).alias(
            "approx_urls"
        ),
    )
