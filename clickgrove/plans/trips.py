"""Reports on taxi trips."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from clickgrove.functions.numbers import finite_or_null, is_finite
from clickgrove.operators import custom, groups, trips
from clickgrove.operators.quality import approximate_profile
from clickgrove.operators.relational import top_per_key, union_all
from clickgrove.sources.sql_models import publish_view
from clickgrove.sources.tables import register_input_view, read_table

log = logging.getLogger(__name__)

# The busiest and next-busiest pickup ZIP codes.
FIRST_ZIPS = (10001, 10002, 10003)
SECOND_ZIPS = (10004, 10005, 10006)

ZONE_SUMMARY_MODEL = """
    SELECT pickup_zip,
           count(*) AS total_viajes,
           avg(trip_distance) FILTER (WHERE abs(trip_distance) < double('inf')) AS distancia_promedio
    FROM IDENTIFIER(:trips)
    WHERE pickup_zip IN (:zips)
    GROUP BY pickup_zip
    ORDER BY pickup_zip
"""


def trip_categories(
    spark: SparkSession,
    data_dir: str,
    zips: Sequence[int] = FIRST_ZIPS,
    year: int = 2025,
) -> DataFrame:
    """Select mid-distance, higher-fare trips for the given year and ZIP codes, and label each as long or short."""
    return trips.categorize_trips(
        spark.table(register_input_view(spark, data_dir, "taxi_trips")), zips, year
    )


def trip_area_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pickup area to categorized trips from a manually maintained lookup table with a string join key."""
    return trips.join_areas(
        trip_categories(spark, data_dir), read_table(spark, data_dir, "zip_areas")
    )


def first_trips_preview(
    spark: SparkSession, data_dir: str, n_rows: int = 100
) -> DataFrame:
    """Preview the earliest notable trips. Sorting by every column makes the result deterministic."""
    notable_df = trips.filter_notable_trips(
        read_table(spark, data_dir, "taxi_trips"), FIRST_ZIPS
    )
    sort_cols = [asc_nulls_last(name) for name in notable_df.columns]
    earliest_df = top_per_key(
        notable_df.orderBy(*sort_cols).limit(n_rows), [], sort_cols, n_rows
    )
    return earliest_df.select(col("rank_no").alias("row_no"), *notable_df.columns)


def zone_summary_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trip counts and mean distance per ZIP code as two views, one per ZIP list, and return their union."""
    source_view = register_input_view(spark, data_dir, "taxi_trips")
    views = {
        name: publish_view(
            spark, name, ZONE_SUMMARY_MODEL, trips=source_view, zips=zips
        )
        for name, zips in [("zones_first", FIRST_ZIPS), ("zones_second", SECOND_ZIPS)]
    }
    return union_all(
        df.select(lit(name).alias("view_name"), "*") for name, df in views.items()
    )


def zone_extracts_union(
    spark: SparkSession,
    data_dir: str,
    zips: Sequence[int] = (10001, 10002, 10003, 10004),
) -> DataFrame:
    """Union the trip extracts for the given ZIP codes, keeping duplicates, and log the total row count."""
    extracts_df = trips.zone_extracts(read_table(spark, data_dir, "taxi_trips"), zips)
    log.info(
        "The %d extracts hold %d rows together.", len(set(zips)), extracts_df.count()
    )
    return extracts_df


def trip_zip_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each trip into a pickup row and a drop-off row, so both can be processed the same way."""
    return trips.zip_visits(read_table(spark, data_dir, "taxi_trips"))


def trip_quality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile distances and fares per pickup ZIP code, using approximate quartiles to detect outliers."""
    trips_df = read_table(spark, data_dir, "taxi_trips")
    return approximate_profile(
        trips_df, ["pickup_zip"], ["trip_distance", "fare_amount"]
    )


def trip_distance_custom_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same function to the notable trips' distances as both a scalar UDF and a pandas UDF."""
    notable_df = trips.filter_notable_trips(
        read_table(spark, data_dir, "taxi_trips"), FIRST_ZIPS
    )
    df = notable_df.select(
        "tpep_pickup_datetime", "trip_distance", "fare_amount", "pickup_zip"
    )
    df = custom.apply_scalar_udf(
        df, "plus_one_by_value", _plus_one, "trip_distance", "double"
    )
    return custom.apply_pandas_udf(
        df, "plus_one_by_batch", _plus_one, "trip_distance", "double"
    )


def trip_fare_zscores(
    spark: SparkSession,
    data_dir: str,
    function: (
        Callable[[pa.Table], pa.Table] | groups.Sliceable
    ) = trips.STANDARDIZE_FARES,
    schema: str = "pickup_zip int, tpep_pickup_datetime timestamp, fare_amount double, fare_zscore double",
    max_rows: int = groups.MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply a grouped map function per pickup ZIP code to trips with finite fares. Defaults to fare z-scores."""
    fares_df = read_table(spark, data_dir, "taxi_trips").where(is_finite("fare_amount"))
    fares_df = fares_df.select("pickup_zip", "tpep_pickup_datetime", "fare_amount")
    return groups.transform_groups(fares_df, ["pickup_zip"], function, schema, max_rows)


def zone_median_fare(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[pd.Series], float] | groups.Mergeable = groups.MEDIAN,
    output_col: str = "median_fare",
    max_rows: int = groups.MAX_GROUP_ROWS,
) -> DataFrame:
    """Aggregate finite fares per pickup ZIP code with a Python function. Defaults to the exact median."""
    df = read_table(spark, data_dir, "taxi_trips").select(
        "pickup_zip", finite_or_null("fare_amount").alias("fare")
    )
    aggregated_df = groups.reduce_groups(
        df, ["pickup_zip"], output_col, function, "fare", "double", max_rows
    )
    return aggregated_df.withColumnRenamed("n_values", "n_fares")


def _plus_one(distance):
    return distance + 1
