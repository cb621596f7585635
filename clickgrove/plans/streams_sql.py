"""DuckDB SQL batch equivalents of each streaming job's output after all input has been processed."""

from clickgrove.plans.flowers_sql import (
    FLOWER_REQUEST_VALIDATION,
    MOST_PROBABLE_CLASS,
    SPECIES,
)
from clickgrove.plans.ingest_sql import JSON_DROPS_BACKFILL, PARSED_DOCUMENTS
from clickgrove.plans.monitoring_sql import CONFUSION_COUNTS, RATES
from clickgrove.plans.sales_sql import SALES_IN_WINDOWS
from clickgrove.plans.serving_sql import class_shares, forest
from clickgrove.plans.trips_sql import NOTABLE_TRIP_FILTER, ZIP_JOIN_CONDITION
from clickgrove.sources.tables import FLOWER_MEASUREMENTS

STREAM_JSON_INGEST = f"""
    SELECT user_id, category, value FROM ({JSON_DROPS_BACKFILL})
    UNION ALL
    SELECT NULL, NULL, NULL FROM {PARSED_DOCUMENTS} WHERE NOT is_readable
"""

STREAM_CATEGORY_TOTALS = f"""
    SELECT category, count(*) AS n_records, count(value) AS n_values, sum(value)::BIGINT AS total_value
    FROM ({JSON_DROPS_BACKFILL})
    GROUP BY category
"""

STREAM_SALES_ARCHIVE = "SELECT * FROM sale_events"

STREAM_SALES_PER_MINUTE = f"""
    SELECT window_start, window_end, product_id, sum(amount)::BIGINT AS total_sales FROM {SALES_IN_WINDOWS} GROUP BY ALL
"""

STREAM_SALES_CLOSED_WINDOWS = f"""
    WITH counted AS (
        SELECT * FROM {SALES_IN_WINDOWS} WHERE event_ts <= arrived_at AND arrived_at < window_end + INTERVAL 10 MINUTE
    )
    SELECT window_start, window_end, product_id, count(*) AS n_events, sum(amount)::BIGINT AS total_sales
    FROM counted
    WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(event_ts) FROM counted)
    GROUP BY ALL
"""

STREAM_ACTIVITY_SALES_JOIN = f"""
    SELECT drop_id, record_no, user_id, category, record.arrived_at AS activity_ts, event_id, event_ts, amount
    FROM ({JSON_DROPS_BACKFILL}) record JOIN sale_events sale USING (user_id)
    WHERE event_ts <= sale.arrived_at AND sale.arrived_at < event_ts + INTERVAL 10 MINUTE
      AND event_ts BETWEEN record.arrived_at AND record.arrived_at + INTERVAL 5 MINUTE
"""

STREAM_TRIP_ENRICHMENT = f"""
    SELECT taxi_trips.*, area, zip IS NOT NULL AS has_match
    FROM taxi_trips LEFT JOIN zip_areas ON {ZIP_JOIN_CONDITION}
    WHERE {NOTABLE_TRIP_FILTER}
"""

STREAM_FLOWER_SCORING = f"""
    WITH accepted AS (SELECT * FROM ({FLOWER_REQUEST_VALIDATION}) WHERE is_valid)
    SELECT request_id, {MOST_PROBABLE_CLASS} AS prediction, {SPECIES}[prediction + 1] AS prediction_label,
           greatest(p0, p1, p2) AS confidence, p0 AS p_setosa, p1 AS p_versicolor, p2 AS p_virginica, model_version
    FROM flower_requests
    JOIN ({class_shares("accepted", "request_id", FLOWER_MEASUREMENTS, forest("flower"))}) USING (request_id)
"""

STREAM_FEATURE_UPSERTS = """
    SELECT * FROM customer_feature_writes
    WHERE customer_id IS NOT NULL AND coalesce(length(feat2), 0) <= 100
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY batch_no DESC, feat1 DESC NULLS LAST, feat2 DESC NULLS LAST) = 1
"""

STREAM_DAILY_PERFORMANCE = f"""
    SELECT run_name, session_day, tp, fp, fn, tn, n_rows - tp - fp - fn - tn AS n_skipped, accuracy, f1
    FROM (
        SELECT run_name, (session_start AT TIME ZONE 'UTC')::DATE AS session_day, count(*) AS n_rows,
               {CONFUSION_COUNTS}, {RATES}
        FROM scored_sessions
        GROUP BY run_name, session_day
    )
"""
