"""DuckDB SQL equivalents of the ingestion jobs."""

PARSED_DOCUMENTS = r"""(
    SELECT *, coalesce(len([1 FOR element IN elements IF json_type(element) IS DISTINCT FROM 'OBJECT']) = 0, false)
                  AS is_readable
    FROM (
        SELECT *, CASE WHEN regexp_full_match(body, '[ \t\r\n]*') THEN []
                       WHEN NOT json_valid(body) THEN NULL
                       WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                       ELSE [body::JSON] END AS elements
        FROM json_drops
    )
)"""

JSON_DROPS_BACKFILL = f"""
    SELECT drop_id, record_no, arrived_at,
           if(json_type(record, '$.user_id') LIKE '%BIGINT', try_cast(record ->> 'user_id' AS BIGINT), NULL)
               AS user_id,
           record ->> 'category' AS category,
           if(json_type(record, '$.value') LIKE '%BIGINT', try_cast(record ->> 'value' AS INT), NULL) AS value
    FROM (
        SELECT drop_id, arrived_at, (generate_subscripts(elements, 1) - 1)::INT AS record_no,
               unnest(elements) AS record
        FROM {PARSED_DOCUMENTS} WHERE is_readable
    )
"""

READINGS_ABOVE_THRESHOLD = "SELECT * FROM events WHERE value > 25 AND NOT isnan(value)"
