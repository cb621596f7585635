"""DuckDB SQL equivalents of the taxi trip jobs."""

NOTABLE_TRIP_FILTER = (
    "trip_distance BETWEEN 2 AND 10 AND fare_amount > 15 AND NOT isnan(fare_amount)"
)
ZIP_JOIN_CONDITION = (
    "regexp_full_match(zip, ' *[0-9]+ *') AND try_cast(zip AS HUGEINT) = pickup_zip"
)

_SELECTED_TRIPS = f"(SELECT * FROM taxi_trips WHERE {NOTABLE_TRIP_FILTER} AND pickup_zip IN (10001, 10002, 10003))"

TRIP_CATEGORIES = f"""
    SELECT *, year(tpep_pickup_datetime AT TIME ZONE 'UTC')::INT AS pickup_year,
           month(tpep_pickup_datetime AT TIME ZONE 'UTC')::INT AS pickup_month,
           if(trip_distance > 5, 'Largo', 'Corto') AS trip_category
    FROM {_SELECTED_TRIPS}
    WHERE pickup_year = 2025
"""

TRIP_AREA_JOIN = (
    f"SELECT * FROM ({TRIP_CATEGORIES}) JOIN zip_areas ON {ZIP_JOIN_CONDITION}"
)

FIRST_TRIPS_PREVIEW = f"""
    SELECT (row_number() OVER (
               ORDER BY tpep_pickup_datetime NULLS LAST, tpep_dropoff_datetime NULLS LAST, trip_distance,
                        fare_amount, pickup_zip, dropoff_zip NULLS LAST))::INT AS row_no, *
    FROM {_SELECTED_TRIPS}
    QUALIFY row_no <= 100
"""

ZONE_SUMMARY_VIEWS = """
    SELECT if(pickup_zip <= 10003, 'zones_first', 'zones_second') AS view_name, pickup_zip,
           count(*) AS total_viajes, avg(trip_distance) FILTER (isfinite(trip_distance)) AS distancia_promedio
    FROM taxi_trips
    WHERE pickup_zip BETWEEN 10001 AND 10006
    GROUP BY pickup_zip
"""

ZONE_EXTRACTS_UNION = " UNION ALL ".join(
    f"SELECT {code} AS extract_zip, * FROM taxi_trips WHERE {code} IN (pickup_zip, dropoff_zip)"
    for code in (10001, 10002, 10003, 10004)
)

TRIP_ZIP_VISITS = """
    SELECT 'pickup' AS trip_end, pickup_zip AS zip, tpep_pickup_datetime AS visited_at, trip_distance FROM taxi_trips
    UNION ALL
    SELECT 'dropoff', dropoff_zip, tpep_dropoff_datetime, trip_distance FROM taxi_trips
"""

TRIP_DISTANCE_CUSTOM_FUNCTIONS = f"""
    SELECT tpep_pickup_datetime, trip_distance, fare_amount, pickup_zip,
           trip_distance + 1 AS plus_one_by_value, trip_distance + 1 AS plus_one_by_batch
    FROM {_SELECTED_TRIPS}
"""

TRIP_FARE_ZSCORES = """
    SELECT pickup_zip, tpep_pickup_datetime, fare_amount, if(abs(zscore) < 1e-9, 0, zscore) AS fare_zscore
    FROM (
        SELECT *, if(min(fare_amount) OVER same_zip < max(fare_amount) OVER same_zip,
                     (fare_amount - avg(fare_amount) OVER same_zip) / stddev_pop(fare_amount) OVER same_zip,
                     NULL) AS zscore
        FROM taxi_trips
        WHERE isfinite(fare_amount)
        WINDOW same_zip AS (PARTITION BY pickup_zip)
    )
"""

ZONE_MEDIAN_FARE = """
    SELECT pickup_zip, count(*) FILTER (isfinite(fare_amount)) AS n_fares,
           median(fare_amount) FILTER (isfinite(fare_amount)) AS median_fare
    FROM taxi_trips
    GROUP BY pickup_zip
"""
