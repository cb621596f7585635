"""DuckDB SQL equivalents of the flower jobs that do not train a model."""

from clickgrove.plans.serving_sql import class_shares, forest
from clickgrove.sources.tables import FLOWER_MEASUREMENTS

SPECIES = "['setosa', 'versicolor', 'virginica']"
MOST_PROBABLE_CLASS = "(list_position([p0, p1, p2], greatest(p0, p1, p2)) - 1)::INT"

_JSON_NUMBER = r" *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *"

_PARSED_MEASUREMENTS = ", ".join(
    f"if(regexp_full_match(document ->> '{name}', '{_JSON_NUMBER}'), (document ->> '{name}')::DOUBLE, NULL) AS {name}"
    for name in FLOWER_MEASUREMENTS
)

_VALIDATION_ERRORS = ", ".join(
    f"""CASE WHEN (document ->> '{name}') IS NULL THEN '{name}:missing' WHEN {name} IS NULL THEN '{name}:not_number'
             WHEN {name} NOT BETWEEN 0 AND 10 THEN '{name}:out_of_range' END"""
    for name in FLOWER_MEASUREMENTS
)

FLOWER_REQUEST_VALIDATION = f"""
    WITH parsed AS (
        SELECT DISTINCT request_id, if(json_valid(body) AND regexp_matches(body, '^\\s*[{{]'), body, NULL) AS document
        FROM flower_requests
    ), checked AS (
        SELECT *, if(document IS NULL, 'body:malformed', concat_ws(',', {_VALIDATION_ERRORS})) AS reasons
        FROM (SELECT *, {_PARSED_MEASUREMENTS} FROM parsed)
    )
    SELECT request_id, {", ".join(FLOWER_MEASUREMENTS)}, reasons = '' AS is_valid, reasons FROM checked
"""

FLOWER_SPECIES_RANGES = " UNION ALL ".join(f"""
    SELECT {SPECIES}[class + 1] AS species, '{name}' AS measurement, count({name}) AS n_values,
           min({name}) AS min_value, max({name}) AS max_value, avg({name}) AS mean_value
    FROM range(3) classes(class) LEFT JOIN flower_samples ON target = class AND isfinite({name})
    GROUP BY class
    """ for name in FLOWER_MEASUREMENTS)

FLOWER_CLASSIFICATION_REPORT = f"""
    WITH scored AS (
        SELECT target, {MOST_PROBABLE_CLASS} AS prediction
        FROM ({class_shares("flower_samples", "sample_id", FLOWER_MEASUREMENTS, forest("flower"))})
        JOIN flower_samples USING (sample_id)
        WHERE target IN (0, 1, 2)
    ), per_class AS (
        SELECT {SPECIES}[class + 1] AS label,
               coalesce(avg((target = class)::INT) FILTER (prediction = class), 0) AS "precision",
               coalesce(avg((prediction = class)::INT) FILTER (target = class), 0) AS recall,
               coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
               count(*) FILTER (target = class) AS support
        FROM scored JOIN range(3) classes(class) ON class IN (target, prediction)
        GROUP BY class
    )
    SELECT *, (SELECT avg((target = prediction)::INT) FROM scored) AS accuracy
    FROM (
        SELECT * FROM per_class
        UNION ALL
        SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM per_class
        UNION ALL
        SELECT 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
               weighted_avg(f1, support), sum(support)::BIGINT
        FROM per_class
    )
"""
