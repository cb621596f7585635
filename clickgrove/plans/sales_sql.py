"""DuckDB SQL equivalents of the sales and customer feature batch jobs."""

SALE_EVENTS_DEDUP = """
    SELECT * FROM sale_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY arrived_at, event_ts NULLS LAST, user_id NULLS LAST, product_id NULLS LAST, amount NULLS LAST) = 1
"""

SALES_RUNNING_TOTAL = """
    SELECT event_id, event_ts, product_id, amount,
           (sum(amount) OVER (PARTITION BY product_id ORDER BY event_ts))::BIGINT AS running_total
    FROM sale_events
    WHERE event_ts IS NOT NULL
"""

SALES_IN_WINDOWS = """(
    SELECT *, date_trunc('minute', event_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
    FROM sale_events WHERE event_ts IS NOT NULL
)"""

SALES_TREND_LABELS = f"""
    SELECT window_start, product_id, sum(amount)::BIGINT AS total_sales,
           lag(total_sales) OVER (PARTITION BY product_id ORDER BY window_start) AS prev_total_sales,
           if(total_sales > prev_total_sales, 1, 0) AS label
    FROM {SALES_IN_WINDOWS}
    GROUP BY window_start, product_id
"""

_BATCH_CHECKS = """(
    SELECT batch_no, count(*) AS n_rows, count(*) - count(customer_id) AS n_null_keys,
           count(DISTINCT customer_id) FILTER (n_copies > 1) AS n_repeated_keys,
           count(*) FILTER (length(feat2) > 100) AS n_too_long,
           n_null_keys + n_repeated_keys + n_too_long = 0 AS accepted
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_no, customer_id) AS n_copies FROM customer_feature_writes)
    GROUP BY batch_no
)"""

_ACCEPTED_WRITES = f"""(
    SELECT * FROM customer_feature_writes WHERE batch_no IN (SELECT batch_no FROM {_BATCH_CHECKS} WHERE accepted)
)"""

CUSTOMER_FEATURE_MERGE = f"""
    SELECT customer_id, feat1, feat2 FROM {_ACCEPTED_WRITES}
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY customer_id)
"""

FEATURE_BATCH_VALIDATION = f"""
    WITH writes AS {_ACCEPTED_WRITES}, effects AS (
        SELECT batch_no,
               EXISTS (FROM writes earlier
                       WHERE earlier.customer_id = writes.customer_id AND earlier.batch_no < writes.batch_no) AS known
        FROM writes
    )
    SELECT checks.*, count(*) FILTER (NOT known) AS n_inserted, count(*) FILTER (known) AS n_replaced
    FROM {_BATCH_CHECKS} checks LEFT JOIN effects USING (batch_no)
    GROUP BY ALL
"""

SALES_WITH_CUSTOMER_FEATURES = f"""
    SELECT event_id, event_ts, user_id, product_id, amount, customer_id IS NOT NULL AS has_features, feat1, feat2
    FROM sale_events LEFT JOIN ({CUSTOMER_FEATURE_MERGE}) ON user_id = customer_id
"""
