"""Operators on taxi trips."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    month,
    struct,
    when,
)

from clickgrove.functions.numbers import FLOAT_TOLERANCE, digits_to_int, is_above
from clickgrove.functions.times import timestamp_literal, utc_date
from clickgrove.operators.groups import Sliceable
from clickgrove.operators.joins import broadcast_if_small

# Thresholds for notable trips: distance range in miles (inclusive) and minimum fare (exclusive).
DISTANCE_RANGE = (2, 10)
MIN_FARE = 15

# Trips over this many miles are long. The labels are in Spanish to match the downstream reports.
LONG_TRIP_MILES = 5
LONG, SHORT = "Largo", "Corto"


def filter_notable_trips(
    trips: DataFrame, zips: Sequence[int] | None = None
) -> DataFrame:
    """Filter to mid-distance, higher-fare trips and, optionally, by pickup zip. Supports batch and streaming input."""
    filtered = trips.filter(
        col("trip_distance").between(*DISTANCE_RANGE)
        & is_above("fare_amount", MIN_FARE)
    )
    return filtered if zips is None else filtered.filter(col("pickup_zip").isin(*zips))


def categorize_trips(trips: DataFrame, zips: Sequence[int], year: int) -> DataFrame:
    """Label one year's notable trips as long or short. Filters on a timestamp range to allow predicate pushdown."""
    pickup = col("tpep_pickup_datetime")
    in_year = (pickup >= timestamp_literal(date(year, 1, 1))) & (
        pickup < timestamp_literal(date(year + 1, 1, 1))
    )
    derived_columns = {
        "pickup_year": F.year(utc_date(pickup)),
        "pickup_month": month(utc_date(pickup)),
        "trip_category": when(col("trip_distance") > LONG_TRIP_MILES, LONG).otherwise(
            SHORT
        ),
    }
    return (
        filter_notable_trips(trips, zips).filter(in_year).withColumns(derived_columns)
    )


def join_areas(trips: DataFrame, zip_areas: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``zip`` and ``area`` from every lookup row whose manually entered zip parses to the trip's pickup zip."""
    return trips.join(
        broadcast_if_small(zip_areas), col("pickup_zip") == digits_to_int("zip"), how
    )


def zone_extracts(trips: DataFrame, zips: Sequence[int]) -> DataFrame:
    """Return the union of one extract per listed zip, each containing the trips that start or end there.

    Each trip is exploded by its distinct zips, so the table is scanned once regardless of the number of extracts.
    """
    matching_trips = trips.filter(
        col("pickup_zip").isin(*zips) | col("dropoff_zip").isin(*zips)
    )
    extract_zip = explode(array_distinct(array("pickup_zip", "dropoff_zip")))
    return matching_trips.select(extract_zip.alias("extract_zip"), "*").filter(
        col("extract_zip").isin(*zips)
    )


def zip_visits(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into a pickup row and a drop-off row."""
    visit_structs = [
        struct(
            lit(trip_end).alias("trip_end"),
            col(f"{trip_end}_zip").alias("zip"),
            col(f"tpep_{trip_end}_datetime").alias("visited_at"),
        )
        for trip_end in ("pickup", "dropoff")
    ]
    return trips.select(inline(array(*visit_structs)), "trip_distance")


def _standardize_fares(trips: pa.Table) -> pa.Table:
    """Compute ``fare_zscore`` for one group and drop its ``fare_mean`` and ``fare_spread`` columns."""
    zscore = pc.divide(
        pc.subtract(trips["fare_amount"], trips["fare_mean"]), trips["fare_spread"]
    )
    zscore = pc.if_else(pc.less(pc.abs(zscore), FLOAT_TOLERANCE), 0.0, zscore)
    return trips.drop_columns(["fare_mean", "fare_spread"]).append_column(
        "fare_zscore", zscore
    )


# The standard deviation (fare_spread) is null if all fares are equal.
STANDARDIZE_FARES = Sliceable(
    _standardize_fares,
    {
        "fare_mean": "avg(fare_amount)",
        "fare_spread": "if(min(fare_amount) < max(fare_amount), stddev_pop(fare_amount), NULL)",
    },
)
