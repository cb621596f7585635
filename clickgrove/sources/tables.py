"""Input table schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickgrove.sources.catalog import read_catalog_table

CATALOG_PREFIX = "catalog:"

CLICK_COLUMNS = (
    "profile_name",
    "source",
    "navigation_level",
    "referrer_url",
    "webpage_url",
    "click_utc_ts",
)

SESSION_COUNTS = (
    "n_clicks",
    "n_distinct_actions",
    "n_distinct_urls",
    "n_search",
    "n_moviedetails",
    "n_browsetitles",
    "n_browsegallery",
    "n_postplay",
    "n_profilesgate",
)
SESSION_FEATURES = (
    *SESSION_COUNTS,
    "session_duration_sec",
    "hour_of_day",
    "day_of_week",
)

FOREST_PARAMETERS = (
    "n_estimators",
    "max_depth",
    "min_samples_split",
    "min_samples_leaf",
)

FLOWER_MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")

# Cell nucleus measurements from a biopsy. Each has a mean, an error and a worst-value feature.
BIOPSY_MEASURES = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
BIOPSY_FEATURES = tuple(
    f"{stat}_{name}" for stat in ("mean", "error", "worst") for name in BIOPSY_MEASURES
)

TREE_NODES = (
    "array<struct<feature_no int, threshold double, left_child int, right_child int, "
    "class_counts array<bigint>>>"
)


def columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


SCHEMAS = {
    "clickstream": f"{columns_ddl(CLICK_COLUMNS, 'string')}, export_no int",
    "scored_sessions": (
        "score_id bigint, snapshot_name string, run_name string, session_start timestamp, "
        f"{columns_ddl(SESSION_COUNTS, 'bigint')}, session_duration_sec bigint, hour_of_day int, day_of_week int, "
        "source string, target int, prediction int, proba double"
    ),
    "forest_trees": (
        f"tree_id bigint, model_name string, model_version int, feature_names array<string>, nodes {TREE_NODES}"
    ),
    "tuning_runs": (
        "run_id bigint, search_id bigint, trial_no int, started_at timestamp, status string, "
        f"{columns_ddl(FOREST_PARAMETERS, 'int')}, accuracy double, f1_score double, roc_auc double"
    ),
    "sale_events": (
        "event_id bigint, event_ts timestamp, user_id bigint, product_id bigint, amount bigint, "
        "arrived_at timestamp"
    ),
    "json_drops": "drop_id bigint, arrived_at timestamp, body string",
    "customer_feature_writes": "customer_id bigint, feat1 bigint, feat2 string, batch_no int",
    "taxi_trips": (
        "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
        "fare_amount double, pickup_zip int, dropoff_zip int"
    ),
    "zip_areas": "zip string, area string",
    "flower_samples": f"sample_id bigint, {columns_ddl(FLOWER_MEASUREMENTS, 'double')}, target int",
    "flower_requests": "request_id bigint, received_at timestamp, body string",
    "biopsy_samples": f"sample_id bigint, {columns_ddl(BIOPSY_FEATURES, 'double')}, target int",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema, skipping schema inference.

    If ``data_dir`` has the form ``catalog:<database>``, read the table from that database instead.
    """
    if not str(data_dir).startswith(CATALOG_PREFIX):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return read_catalog_table(
        spark, f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
    ).to(StructType.fromDDL(SCHEMAS[name]))


def register_input_view(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register an input table as a temp view and return its name, which is prefixed to avoid shadowing user tables."""
    view_name = f"clickgrove_input_{name}"
    read_table(spark, data_dir, name).createOrReplaceTempView(view_name)
    return view_name
