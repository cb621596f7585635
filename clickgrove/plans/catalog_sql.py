"""DuckDB reference query for the catalog profiling job."""

from clickgrove.plans.sales_sql import CUSTOMER_FEATURE_MERGE
from clickgrove.plans.streams_sql import STREAM_SALES_PER_MINUTE

_PROFILED_TABLES = {
    "customer_features": (
        CUSTOMER_FEATURE_MERGE,
        {"customer_id": "integer", "feat1": "integer", "feat2": "text"},
    ),
    "streaming_sales_agg": (
        STREAM_SALES_PER_MINUTE,
        {
            "window_start": "timestamp",
            "window_end": "timestamp",
            "product_id": "integer",
            "total_sales": "integer",
        },
    ),
}

CATALOG_TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, '{column_type}' AS value_kind, count(*) AS n_rows,
           count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
           {f"sum({name})" if column_type == "integer" else "NULL"}::BIGINT AS total
    FROM ({query})
    """
    for table, (query, column_types) in _PROFILED_TABLES.items()
    for name, column_type in column_types.items()
)
